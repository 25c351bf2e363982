"""Column expressions for timestamp arithmetic, missing values, forecast gating and distributions.

String arguments are Spark SQL expressions, usually plain column names.
"""
