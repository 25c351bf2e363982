"""Range-partition records by key into shards of near-equal size."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainshed.llm.frames import (
    pack_row,
    read_corpus,
    get_shuffle_partitions,
    unpack_row,
)
from rainshed.llm.splitters import MAX_RANGES, choose_splitters
from rainshed.sources.storage import stage

_RANGES_PER_SHARD = 64


def assign_shards(
    records: DataFrame,
    shards: int,
    *,
    key: Column | str,
    size: Column | str,
    id_column: str = "doc_id",
    whole_group_share: float = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Add each record's `shard` and `slot`, its 0-based position within the shard when sorted by key and id.

    Splitters from a size-weighted sample divide the key space into many ranges per shard, and oversized ranges
    are subdivided. Consecutive ranges are then merged into shards based on their measured sizes, so sampling
    error does not affect the balance and no task has to hold an entire shard.

    Records with the same key share a shard unless their total size exceeds both the largest record and
    `whole_group_share` of a shard. Duplicate rows share a shard but get distinct slots. Null keys and ids
    sort first, and null or negative sizes count as 0. Some shards stay empty if there are too few records or
    a record is larger than a shard. Empty input returns no rows. Output columns overwrite input columns of
    the same name.
    """
    if not 1 <= shards <= MAX_RANGES:
        raise ValueError(
            f"the number of shards must be between 1 and {MAX_RANGES}, not {shards}"
        )
    packed = pack_row(
        records, key=key, tie=id_column, size=F.greatest(size, F.lit(0)).cast("bigint")
    )
    splitters, range_sizes = choose_splitters(
        packed,
        min(shards * _RANGES_PER_SHARD, MAX_RANGES),
        whole_key_share=whole_group_share / shards,
        seed=seed,
    )
    num_tasks = get_shuffle_partitions(records)
    range_window = Window.partitionBy("task", "range").orderBy("key", "tie")
    sharded = (
        packed.withColumn("range", splitters.range_of_row())
        .join(
            F.broadcast(_assign_ranges_to_shards(range_sizes, shards)), "range", "left"
        )
        .withColumn(
            "task", (F.col("range") / (splitters.count + 1) * num_tasks).cast("int")
        )
        .repartitionById(num_tasks, "task")
        .withColumn("slot", F.col("first_slot") + F.row_number().over(range_window) - 1)
    )
    return unpack_row(sharded, "shard", "slot")


def _assign_ranges_to_shards(range_sizes: DataFrame, shards: int) -> DataFrame:
    """Assign each range to the shard containing its midpoint by size, and compute the slot of its first row."""
    midpoint = F.sum("size").over(Window.orderBy("range")) - F.col("size") / 2
    fraction = F.zeroifnull(
        F.try_divide(midpoint, F.sum("size").over(Window.partitionBy()))
    )
    row_offset = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy("range")
    ) - F.col("n_rows")
    ranges = range_sizes.withColumn(
        "shard", F.least((fraction * shards).cast("int"), F.lit(shards - 1))
    )
    return ranges.select("range", "shard", row_offset.alias("first_slot"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write `assign_shards` output to a new folder, partitioned as `shard=<n>` with files and rows in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def stored_bytes(text: str) -> Column:
    """Return the UTF-8 byte length of the text plus one separator byte. Null text counts only the separator."""
    return F.zeroifnull(F.octet_length(text)).cast("bigint") + 1


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 16
) -> DataFrame:
    """Return a manifest of each document's shard and slot, with a size and checksum for verifying written shards.

    Documents are sorted by text hash, which randomises their order and colocates duplicates. Shards are
    balanced by bytes (see `law`), so `grown_shard` is null: changing the shard count requires a full reshard.
    Null text has the same size and checksum as an empty string.
    """
    manifest = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        stored_bytes("text").alias("size"),
        F.zeroifnull(F.crc32(F.col("text").cast("binary"))).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    sharded = assign_shards(
        stage(manifest, "document-listing"), shards, key="text_hash", size="size"
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )
