"""Forecast evaluation metrics that can be aggregated over any grouping."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.gates import log_loss
from rainshed.functions.values import all_not_null, aliased_exprs


def mae(prediction: str, actual: str) -> Column:
    return F.expr(f"avg(abs({_error_sql(prediction, actual)}))")


def mse(prediction: str, actual: str) -> Column:
    return F.expr(f"avg(pow({_error_sql(prediction, actual)}, 2))")


def rmse(prediction: str, actual: str) -> Column:
    return F.sqrt(mse(prediction, actual))


def r2(prediction: str, actual: str) -> Column:
    """Return R-squared, or null for fewer than two rows. Constant actuals give 1 for a perfect forecast, else 0."""
    error = _error_sql(prediction, actual)
    return F.expr(f"""
        CASE WHEN count(*) < 2 THEN NULL
             WHEN min({actual}) = max({actual}) THEN double(every({error} = 0))
             ELSE 1 - try_divide(avg(pow({error}, 2)), var_pop({actual})) END
    """)


def accuracy(rain_predicted: str, actual: str) -> Column:
    """Return the fraction of correct rain/dry predictions, ignoring rows without a prediction."""
    return F.expr(f"avg(double(({rain_predicted}) = ({actual} > 0)))")


def mean_log_loss(logit: str, actual: str) -> Column:
    return F.avg(log_loss(logit, actual))


def pinball_loss(quantile: str, actual: str, level: float) -> Column:
    error = _error_sql(quantile, actual)
    return F.expr(f"avg(greatest(-{level} * {error}, (1 - {level}) * {error}))")


def error_summary(
    forecasts: DataFrame,
    keys: Sequence[str] = (),
    prediction: str = "prediction",
    actual: str = "actual",
    **extra_aggs: Column,
) -> DataFrame:
    """Compute `n_pairs`, `mae`, `mse`, `rmse`, `r2` and any extra aggregates per group.

    Rows with a null prediction or actual are excluded.
    """
    metrics = {"mae": mae, "mse": mse, "rmse": rmse, "r2": r2}
    aggregates = {
        name: metric(prediction, actual) for name, metric in metrics.items()
    } | extra_aggs
    return (
        forecasts.filter(all_not_null([prediction, actual]))
        .groupBy(*keys)
        .agg(
            *aliased_exprs(n_pairs="count(*)"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )


def occurrence_summary(
    predictions: DataFrame,
    keys: Sequence[str] = (),
    logit: str = "logit",
    actual: str = "actual",
) -> DataFrame:
    """Compute the confusion matrix, accuracy and log loss of a rain/dry classifier. A logit of 0 counts as dry."""
    counts = aliased_exprs(
        n_cases="count(*)",
        true_pos=f"count_if({logit} > 0 AND {actual} > 0)",
        false_pos=f"count_if({logit} > 0 AND {actual} <= 0)",
        true_neg=f"count_if({logit} <= 0 AND {actual} <= 0)",
        false_neg=f"count_if({logit} <= 0 AND {actual} > 0)",
    )
    return predictions.groupBy(*keys).agg(
        *counts,
        accuracy(f"{logit} > 0", actual).alias("accuracy"),
        mean_log_loss(logit, actual).alias("log_loss"),
    )


def _error_sql(prediction: str, actual: str) -> str:
    return f"(({prediction}) - ({actual}))"
