"""Helpers for the log of raw forecasts from external models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.gates import hard_gate
from rainshed.functions.values import finite_or_null

FORECAST_KEY = ("network_id", "model_name", "ts")


def get_latest_outputs(outputs_df: DataFrame) -> DataFrame:
    """Return the latest output per network, model and hour, with non-finite values set to null.

    There is no fallback to an older output when the latest one is invalid.
    """
    return outputs_df.groupBy(*FORECAST_KEY).agg(
        F.max("output_id").alias("output_id"),
        F.max_by(finite_or_null("amount"), "output_id").alias("amount"),
        F.max_by(finite_or_null("logit"), "output_id").alias("logit"),
    )


def prediction() -> Column:
    """Return the forecast for a `get_latest_outputs` row: `amount`, gated by `logit` if present. Null if `amount` is null."""
    should_gate = F.isnotnull("amount") & F.isnotnull("logit")
    return F.when(should_gate, hard_gate("amount", "logit > 0")).otherwise(
        F.col("amount")
    )
