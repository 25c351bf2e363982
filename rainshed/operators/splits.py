"""Chronological train/test splits, labelled 'train' or 'test' in the `split` column."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.clock import timestamp_ntz_sql, timestamp_ntz_lit
from rainshed.functions.values import with_sql_columns
from rainshed.operators.series import SeriesWindowFunction, mean, sample_stddev

TRAIN, TEST = "train", "test"


def split_at_time(
    df: DataFrame, cutoff: datetime | Column, shared_boundary: bool = True
) -> DataFrame:
    """Assign rows up to and including `cutoff` to the train split and later rows to the test split.

    With `shared_boundary`, a row exactly at `cutoff` appears in both splits.
    """
    with_cutoff_df = df.withColumn(
        "_at", timestamp_ntz_lit(cutoff) if isinstance(cutoff, datetime) else cutoff
    )
    disjoint_split_sql = f"if(ts <= _at, '{TRAIN}', '{TEST}')"
    shared_split_sql = f"explode(if(ts = _at, array('{TRAIN}', '{TEST}'), array({disjoint_split_sql})))"
    return with_sql_columns(
        with_cutoff_df,
        split=shared_split_sql if shared_boundary else disjoint_split_sql,
    ).drop("_at")


def split_by_test_share(indexed_df: DataFrame, test_share: float) -> DataFrame:
    """Assign the last floor(n * test_share) of each series' n indexed rows to the test split and the rest to train."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    # Use exact arithmetic: in floating point, 100 * 0.29 is slightly less than 29.
    test_fraction = Fraction(test_share).limit_denominator(10**6)
    n_test = f"length * {test_fraction.numerator} div {test_fraction.denominator}"
    return with_sql_columns(
        indexed_df, split=f"if(position < length - {n_test}, '{TRAIN}', '{TEST}')"
    )


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(F.col("split") == split_name)


def train_scaling_functions(
    value: str, cutoff: datetime
) -> dict[str, SeriesWindowFunction]:
    """Return window functions for `target_center` and `target_scale`, using only rows up to `cutoff`.

    The center is the mean. The scale is the sample standard deviation, or 1 if the values are constant.
    Both are null for a series that starts after `cutoff`.
    """
    train_value_sql = f"if(ts <= {timestamp_ntz_sql(cutoff)}, {value}, NULL)"
    return {
        "target_center": mean(train_value_sql),
        "target_scale": sample_stddev(train_value_sql, if_constant=1.0),
    }
