"""Quantile forecasts from a regression tree (after Meinshausen, 2006).

The tree groups rows with similar weather into leaves, and each leaf predicts the empirical quantiles of its targets.
The quantiles are non-crossing and non-negative by construction, and handle zero inflation (dry hours) naturally.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_DEPTH = 7
_MIN_LEAF_ROWS = 100


def fit_quantile_tree(train_df: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit the tree on the square root of `actual`, so that a few heavy-rain outliers do not dominate the splits."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    tree = DecisionTreeRegressor(
        leafCol="leaf", maxDepth=_MAX_DEPTH, minInstancesPerNode=_MIN_LEAF_ROWS, seed=0
    )
    labelled_df = assembler.transform(train_df).withColumn(
        "label", F.sqrt(F.greatest("actual", F.lit(0.0)))
    )
    return PipelineModel([assembler, tree.fit(labelled_df)])


def leaf_quantiles(
    tree: PipelineModel, train_df: DataFrame, levels: Sequence[float]
) -> DataFrame:
    target = F.greatest("actual", F.lit(0.0))
    return (
        tree.transform(train_df)
        .groupBy("leaf")
        .agg(F.percentile_approx(target, list(levels)).alias("quantiles"))
    )


def predict_quantiles(
    tree: PipelineModel, leaf_quantiles_df: DataFrame, df: DataFrame
) -> DataFrame:
    """Add the `quantiles` array column. The tree depth bounds the number of leaves, so the leaf table is broadcast."""
    return (
        tree.transform(df)
        .join(F.broadcast(leaf_quantiles_df), "leaf")
        .select(*df.columns, "quantiles")
    )
