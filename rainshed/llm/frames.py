"""Helpers shared by the corpus operators. All of them use only the native DataFrame API."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.operators.skew import MAX_BROADCAST_ROWS
from rainshed.sources.tables import table_path

MAX_HOT_KEYS = 4096
_SALTS_PER_TASK = 4


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table such as `documents` or `pages`."""
    return spark.read.parquet(table_path(data_dir, name))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def uniform(*values: Column | str, seed: int) -> Column:
    """Hash the values and seed to a uniform number in [0, 1). The result is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(1 << 53)


def pack_row(df: DataFrame, /, **extra_columns: Column | str) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `extra_columns` alongside it."""
    columns = (
        F.col(value) if isinstance(value, str) else value
        for value in extra_columns.values()
    )
    return df.select(F.struct("*"), *columns).toDF("row", *extra_columns)


def unpack_row(packed: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the `row` struct and append `result_columns`, which replace any input columns with the same name."""
    input_columns = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return packed.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *result_columns
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same name."""
    expanded = pack_row(df, result=struct_column).select("row", "result.*")
    return unpack_row(expanded, *expanded.columns[1:])


def document_key(id_column: str, text: str) -> Column:
    """Build a non-null document join key. The text hash distinguishes different texts that share an id."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `MAX_BROADCAST_ROWS` rows; larger tables are left to a shuffle join.

    Size is measured with a row count, so `df` should be materialised and have only a few numeric columns.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def skew_join_groups(
    df: DataFrame, groups: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join `df` to `groups`, salting hot keys to mitigate skew.

    Both tables should be materialised and may be large. `groups` has one row per key, with that key's row count
    in `n_rows`. Up to `MAX_HOT_KEYS` of the largest groups are salted in proportion to their size, and only their
    keys are broadcast. Any group beyond that limit holds less than 1 / `MAX_HOT_KEYS` of the rows.
    """
    rows_per_salt = max(1, df.count() // (get_shuffle_partitions(df) * _SALTS_PER_TASK))
    largest_groups = (
        groups.filter(F.col("n_rows") > rows_per_salt)
        .orderBy(F.desc("n_rows"), key)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(
        largest_groups.select(
            key, F.ceil(F.col("n_rows") / rows_per_salt).alias("salts")
        )
    )
    n_salts = F.coalesce("salts", F.lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), n_salts)
    )
    replicated = groups.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("salts")
        .join(replicated.drop("salts").hint("merge"), [key, "salt"], "left")
        .drop("salt")
    )
