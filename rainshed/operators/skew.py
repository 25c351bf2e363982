"""Lookup joins, top-N selection and repartitioning that stay balanced under key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainshed.functions.values import all_not_null

# Lookup rows have only a few numeric columns, so this many fit in tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
NUM_SALT_BUCKETS = 128
# This much Parquet holds up to a million narrow rows, which take a few hundred megabytes of memory to group.
TASK_BYTES = 4 << 20
# Spark reports a very large default value when a size is unknown.
_UNKNOWN_SIZE_BYTES = 1 << 50


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "ts",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a large table to a narrow lookup table that has one row per join key.

    The lookup table is counted first. If it is small, it is broadcast and `df` is not shuffled.
    Otherwise the join is salted with a hash of `spread_by` to distribute each key across many tasks.
    """
    if lookup_df.count() <= broadcast_rows:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    replicated_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(
        replicated_lookup_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first `n` rows per key in the given order, numbered from 1 in `row_no`.

    Spark also pushes the limit (up to `spark.sql.optimizer.windowGroupLimitThreshold`) down to each
    map task, so only candidate rows are shuffled.
    """
    ranked_df = df.withColumn(
        "row_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col("row_no") <= n)


def has_file_per_core(scan_df: DataFrame) -> bool:
    """Check whether a scan has at least one input file per core.

    The split count is unreliable here because all of a file's rows may fall in a single split.
    """
    return (
        len(scan_df.inputFiles())
        >= scan_df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_to_cores(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer splits than cores, to parallelize expensive parsing.

    Text compresses well, so a few splits can hold a lot of data. A large scan is returned unchanged.
    """
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(n_cores)
        if scan_df.rdd.getNumPartitions() < n_cores
        else scan_df
    )


def repartition_evenly(df: DataFrame, *spread_by: str) -> DataFrame:
    """Repartition small but compute-heavy rows into a fixed number of partitions that AQE will not coalesce."""
    return df.repartition(get_shuffle_partitions(df), *spread_by)


def repartition_large_input(
    df: DataFrame, *keys: str, weight: float = 1, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a large input by `keys` into partitions of bounded size before grouping or caching it.

    A file split can hold tens of millions of compressed rows, and Spark would keep all their groups in one task.
    Size is estimated from the source tables of `df` (or `like`, if given) and multiplied by `weight`, the in-memory
    expansion factor relative to narrow rows. An input whose splits are already small enough is returned unchanged.
    """
    n_tasks = tasks_for(df if like is None else like, weight)
    return (
        df.repartition(n_tasks, *keys)
        if n_tasks > df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into the configured number of shuffle partitions, or more if the input size requires it.

    Large inputs get an explicit partition count. Otherwise AQE would coalesce partitions by compressed size, which
    is a poor estimate of the memory needed to sort them.
    """
    spark, n_tasks = df.sparkSession, tasks_for(df)
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(
        max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys
    )


def tasks_for(df: DataFrame, weight: float = 1) -> int:
    """Estimate the task count: one per `TASK_BYTES` of weighted source table size, and at least one per core."""
    return max(
        math.ceil(weight * _input_bytes(df) / TASK_BYTES),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _input_bytes(df: DataFrame) -> int:
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE_BYTES)


def enable_shuffle_reuse(shuffled_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Let the branches of a query reuse the upstream shuffle on `keys`, which must be non-null.

    Spark reuses an exchange only when branches read the same columns and rows from it, and otherwise
    recomputes everything upstream. The null filters of a later join are therefore applied here for all
    branches, and the non-key columns pass through a generator to prevent column pruning.
    """
    non_key_cols = [name for name in shuffled_df.columns if name not in keys]
    non_null_df = shuffled_df.filter(all_not_null(keys))
    return (
        non_null_df.select(*keys, F.inline(F.array(F.struct(*non_key_cols)))).select(
            *shuffled_df.columns
        )
        if non_key_cols
        else non_null_df
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return `spark.sql.shuffle.partitions`, capped at the number of cores in local mode."""
    spark = df.sparkSession
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sc = spark.sparkContext
    return (
        min(configured_partitions, sc.defaultParallelism)
        if sc.master.startswith("local")
        else configured_partitions
    )
