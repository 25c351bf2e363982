"""Neural forecasting models. Spark handles data preparation, sharding and averaging; tasks run each batch in NumPy."""
