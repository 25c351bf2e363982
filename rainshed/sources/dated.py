"""Keyed time series tables, laid out so that incremental updates scan only the relevant data.

Tables are partitioned by month. Within each file, rows are sorted by day and by a hash bucket of the network,
so Parquet statistics let a scan skip the row groups and pages of other days and buckets.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.clock import month_start
from rainshed.operators.skew import repartition_large_input
from rainshed.sources.storage import JobFolder
from rainshed.sources.versioned import KeyedTable, newest

PARTITION_COLUMNS = ("month", "day", "bucket")
PARTITION_SCHEMA = "month date, day date, bucket int"
_NUM_BUCKETS = 32


def date_partitioned_table(
    folder: JobFolder,
    name: str,
    schema: str,
    keys: Sequence[str],
    merge: Callable[[str], Column] = newest,
) -> KeyedTable:
    """Return a keyed table partitioned by month.

    `keys` must include `network_id` and `ts`. Apply `with_partition_columns` to rows before writing them.
    """
    full_schema = f"{schema}, {PARTITION_SCHEMA}"
    month_col, *sort_cols = PARTITION_COLUMNS
    return KeyedTable(
        folder.spark,
        folder.path(name),
        full_schema,
        [month_col],
        keys=keys,
        merge=merge,
        sort_by=sort_cols,
    )


def with_partition_columns(df: DataFrame) -> DataFrame:
    bucket = F.pmod(F.hash("network_id"), F.lit(_NUM_BUCKETS))
    return df.withColumns(
        {"month": month_start("ts"), "day": F.col("ts").cast("date"), "bucket": bucket}
    )


def day_partition_filter(keys_df: DataFrame) -> Column:
    """Build a pushdown predicate matching all networks on the days of the given `ts` values."""
    (days,) = keys_df.agg(
        F.collect_set(F.col("ts").cast("date").cast("string"))
    ).first()
    return _build_day_predicate(days)


def bucket_partition_filter(keys_df: DataFrame) -> Column:
    """Build a pushdown predicate covering the buckets and days of the given `network_id` and `ts` values."""
    days_by_bucket = _collect_days_by_bucket(keys_df)
    bucket_predicates = (
        f"bucket = {bucket} AND day BETWEEN DATE '{min(days)}' AND DATE '{max(days)}'"
        for bucket, days in days_by_bucket.items()
    )
    return _build_day_predicate(set().union(*days_by_bucket.values())) & F.expr(
        " OR ".join(bucket_predicates) or "false"
    )


def _collect_days_by_bucket(keys_df: DataFrame) -> dict[int, list[str]]:
    """Collect each bucket's distinct days. The date range bounds the result size, regardless of row or network count."""
    return dict(
        with_partition_columns(keys_df)
        .groupBy("bucket")
        .agg(F.collect_set(F.col("day").cast("string")))
        .collect()
    )


def _build_day_predicate(days: Iterable[str]) -> Column:
    sorted_days = sorted(days)
    months = sorted({f"{day[:-2]}01" for day in sorted_days})
    in_lists = [
        ", ".join(f"DATE '{date}'" for date in dates) or "NULL"
        for dates in (months, sorted_days)
    ]
    return F.expr("month IN ({}) AND day IN ({})".format(*in_lists))


def affected_rows_filter(
    changes_df: DataFrame, **key_exprs: Column
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a date-partitioned table to the rows affected by `changes_df`.

    Rows are matched on `network_id` and `key_exprs`, which must define groups within a day, such as an hour.
    """
    partition_filter = bucket_partition_filter(changes_df)
    join_keys = ["network_id", *key_exprs]
    affected_keys_df = repartition_large_input(
        changes_df.withColumns(key_exprs).select(*join_keys), *join_keys
    ).distinct()
    return (
        lambda df: df.filter(partition_filter)
        .withColumns(key_exprs)
        .join(affected_keys_df, join_keys, "semi")
    )
