"""Range partitioning into ranges of roughly equal size, with splitters (boundaries) from size-weighted samples.

Unlike `repartitionByRange`, this weights rows by size, measures the resulting ranges and re-splits
oversized ones, and is deterministic regardless of how the input is partitioned.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from rainshed.llm.frames import uniform
from rainshed.sources.storage import stage

# Splitters and range sizes are sent to every task. There are at most a few per requested range.
MAX_RANGES = 1 << 17
_SAMPLES_PER_RANGE = 16
# Maximum number of subranges per range in one pass, which bounds the sample that a single task sorts.
_FAN_OUT = 1024
_MAX_LOAD_FACTOR = 2.0
# Minimum row weight as a fraction of the mean row size, so that large numbers of empty rows are also split.
_MIN_LOAD = 0.125
_BEFORE, _AMONG, _AFTER = -1, 0, 1
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Splitters:
    """Range boundaries in (`key`, `tie`) sort order. Range n holds the rows that sort after exactly n boundaries."""

    place_type: DataType
    as_json: str = "[]"
    count: int = 0

    def places(self) -> Column:
        return F.sort_array(
            F.from_json(
                F.lit(self.as_json),
                ArrayType(self.place_type),
                _LOSSLESS_TIMESTAMP_OPTIONS,
            )
        )

    def range_of_row(self) -> Column:
        """Return a row's range index, found by binary search on its `key` and `tie` columns."""

        def search_step(index: Column, step: Column) -> Column:
            return index + F.when(
                F.get(self.places(), index + step - 1) < _sort_key(_AMONG), step
            ).otherwise(0)

        steps = [1 << bit for bit in reversed(range(self.count.bit_length()))]
        return F.aggregate(F.lit(steps), F.lit(0), search_step) if steps else F.lit(0)

    def including(self, boundaries_df: DataFrame) -> "Splitters":
        merged = F.array_union(self.places(), F.collect_list("place"))
        as_json, count = boundaries_df.agg(
            F.to_json(merged, _LOSSLESS_TIMESTAMP_OPTIONS), F.size(merged)
        ).first()
        return replace(self, as_json=as_json, count=count)


def choose_splitters(
    df: DataFrame, num_ranges: int, *, whole_key_share: float = 0.0, seed: int = 42
) -> tuple[Splitters, DataFrame]:
    """Compute splitters that divide rows (`key`, `tie`, `size`) into about `num_ranges` ranges.

    Also returns the `n_rows` and `size` of each `range`. Ranges over twice the target size are resampled and
    split until none can be split further. Rows with the same key are split by `tie` only if their combined
    weight exceeds both the largest row and `whole_key_share` of the total. Rows with the same key and
    tiebreaker always stay in the same range. Nulls sort first.
    """
    if not 1 <= num_ranges <= MAX_RANGES:
        raise ValueError(
            f"the number of ranges must be between 1 and {MAX_RANGES}, not {num_ranges}"
        )
    keys = stage(df.select("key", "tie", "size"), "range-keys")
    n_rows, total, max_size = keys.agg(
        F.count("*"), F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
    ).first()
    min_load = max(1, int(_MIN_LOAD * total / max(n_rows, 1)))
    total = max(total, n_rows, 1)
    keys = keys.withColumn("load", F.greatest("size", F.lit(min_load)))
    is_splittable = ~F.col("one_key") | (
        F.col("load") > max(max_size, whole_key_share * total)
    )

    splitters = Splitters(keys.select(_sort_key(_AMONG)).schema[0].dataType)
    single_range_df = keys.withColumns(
        {"range": F.lit(0), "range_load": F.lit(total), "one_key": F.lit(False)}
    )
    splitters = splitters.including(
        _sampled_quantiles(single_range_df, total / num_ranges, seed)
    )
    while True:
        assigned_df = keys.withColumn("range", splitters.range_of_row())
        stats = stage(_compute_range_stats(assigned_df), "range-sizes")
        oversized = stats.filter(
            (F.col("load") > _MAX_LOAD_FACTOR * total / num_ranges)
            & (F.col("n_rows") > 1)
            & is_splittable
        )
        if oversized.isEmpty():
            break
        skewed_df = assigned_df.join(
            F.broadcast(oversized.selectExpr("range", "load AS range_load", "one_key")),
            "range",
        )
        refined = splitters.including(
            _sampled_quantiles(
                skewed_df, total / num_ranges, seed + 1 + splitters.count
            )
        )
        if refined.count <= splitters.count:
            break
        splitters = refined
    return splitters, stats.select("range", "n_rows", "size")


def _sort_key(side: int) -> Column:
    """Build a row's sort key, or a boundary that sorts before or after all rows with the same key."""
    return F.struct(
        "key",
        F.lit(side).alias("side"),
        F.when(F.lit(side == _AMONG), F.col("tie")).alias("tie"),
    )


def _compute_range_stats(assigned_df: DataFrame) -> DataFrame:
    return assigned_df.groupBy("range").agg(
        F.count("*").alias("n_rows"),
        F.sum("size").alias("size"),
        F.sum("load").alias("load"),
        (F.min(F.xxhash64("key")) == F.max(F.xxhash64("key"))).alias("one_key"),
    )


def _sampled_quantiles(df: DataFrame, target_load: float, seed: int) -> DataFrame:
    """Estimate from a sample the boundaries that split each range into subranges of the target load.

    Rows are sampled with probability proportional to their load, then weighted by the inverse probability.
    A hot key that fills a whole subrange also gets a boundary before it, so the next pass can split it.
    """
    subrange_load = F.greatest(F.lit(target_load), F.col("range_load") / _FAN_OUT)
    stride = subrange_load / _SAMPLES_PER_RANGE
    sample = (
        df.filter(uniform("key", "tie", seed=seed) * stride < F.col("load"))
        .groupBy(
            "range",
            "range_load",
            "one_key",
            "key",
            F.when(F.col("one_key"), F.col("tie")).alias("tie"),
        )
        .agg(F.sum(F.greatest("load", F.ceil(stride))).alias("weight"))
        .withColumn(
            "reached",
            F.sum("weight").over(Window.partitionBy("range").orderBy("key", "tie")),
        )
    )
    at_quantile = F.floor(F.col("reached") / subrange_load) > F.floor(
        (F.col("reached") - F.col("weight")) / subrange_load
    )
    boundaries = (
        F.when(F.col("one_key"), F.array(_sort_key(_AMONG)))
        .when(
            F.col("weight") >= subrange_load,
            F.array(_sort_key(_BEFORE), _sort_key(_AFTER)),
        )
        .otherwise(F.array(_sort_key(_AFTER)))
    )
    return sample.filter(at_quantile).select(F.explode(boundaries).alias("place"))
