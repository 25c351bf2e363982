"""Mix data sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

Each source's documents are concatenated in a seeded order, once per epoch, and the resulting stream is split
into equal-length blocks. The mix has a fixed number of output slots ("seats"), one per block, which are allocated
to sources by highest quotient, shard by shard. Seeded sampling then selects the blocks that fill each source's seats.
Single-task ranking is only applied to tables with a few rows per source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainshed.llm.frames import (
    pack_row,
    read_corpus,
    get_shuffle_partitions,
    uniform,
    unpack_row,
)
from rainshed.sources.storage import stage

BLOCK_TOKENS = 2048
_MIN_SEATS_PER_SOURCE = 1024


@dataclass(frozen=True)
class MixResult:
    """The token spans sampled for a mix and their shard assignments.

    `documents` holds the input rows plus `size`, the source's `source_size` and `target`, the number of tokens
    `taken` (including repeats), and `spans`. Each span maps tokens [`start`, `stop`) of an `epoch` to one `seat`
    of the source in a `shard`. `quotas` holds the number of `seats` and the `first_seat` per `shard` and `source`.
    """

    documents: DataFrame
    quotas: DataFrame
    block_tokens: int

    def whole_documents(self) -> DataFrame:
        """Return one row per sampled copy, rounding the few partial documents at the ends of a source's sample."""
        num_copies = F.zeroifnull(F.round(F.try_divide("taken", "size"))).cast("int")
        return self.documents.select(
            F.inline(F.array_repeat(F.struct("*"), num_copies))
        )

    def blocks(
        self, tokens: Column | str, *, source: str = "source", id_column: str = "doc_id"
    ) -> DataFrame:
        """Return one row per `shard`, `source` and `seat`, with the block's `tokens` and document `ids`.

        `tokens` is each document's token array, whose length must equal its size. A document continued from the
        previous block comes first, and one that continues into the next comes last. Only sampled tokens are shuffled.
        """
        docs = self.documents.select(source, id_column, "size", "spans", tokens)
        slice_expr = "slice(tokens, start + 1, stop - start)"
        piece_expr = f"struct(start = 0 AS begins, stop < size AS goes_on, id, {slice_expr} AS tokens) AS piece"
        return (
            docs.toDF("source", "id", "size", "spans", "tokens")
            .select("*", F.inline("spans"))
            .selectExpr("shard", "source", "seat", piece_expr)
            .groupBy("shard", "source", "seat")
            .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
            .selectExpr(
                "shard",
                "source",
                "seat",
                "pieces.id AS ids",
                "flatten(pieces.tokens) AS tokens",
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | str,
    source: str = "source",
    id_column: str = "doc_id",
    share: float = 1.0,
    max_epochs: int = 3,
    shards: int = 16,
    block_tokens: int | None = None,
    seed: int = 42,
) -> MixResult:
    """Sample a fraction `share` of all tokens, split across sources according to `weights` (`source`, `weight`).

    Each document is sampled at most `max_epochs` times, and a source's shortfall is redistributed to the others
    by weight. `block_tokens` defaults to 2048, or less if the mix is so small that whole blocks would miss the
    targets. Only the last block of a source's last epoch can be short.

    A null source is treated like any other. Sources without a positive weight are not sampled, and duplicate
    weights are summed. Null or negative sizes count as 0, and those documents are not sampled. Duplicate rows
    are treated as separate documents. Empty input returns no rows. Output columns overwrite input columns of
    the same name. The result depends on the seed but not on the input partitioning.
    """
    if (
        share < 0
        or min(max_epochs, shards) < 1
        or (block_tokens is not None and block_tokens < 1)
    ):
        raise ValueError(
            "share must not be negative, and max_epochs, shards and block_tokens must be positive"
        )
    # Bucket by contiguous ranges of the seeded order to distribute each source's cumulative sum across all tasks.
    packed = pack_row(
        docs,
        source=_source_key(source),
        id=id_column,
        size=F.greatest(size, F.lit(0)).cast("bigint"),
        draw=uniform(id_column, seed=seed),
    ).withColumn("bucket", F.floor(F.col("draw") * get_shuffle_partitions(docs)))
    buckets = stage(
        packed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")),
        "source-buckets",
    )
    targets = stage(
        _compute_capped_targets(buckets, weights, share, max_epochs), "source-targets"
    )

    budget, num_sources = targets.agg(
        F.zeroifnull(F.sum("target")), F.count_if(F.col("target") > 0)
    ).first()
    block_size = block_tokens or max(
        1,
        min(
            BLOCK_TOKENS, round(budget) // (max(num_sources, 1) * _MIN_SEATS_PER_SOURCE)
        ),
    )
    target_blocks = F.col("target") / block_size
    votes = F.when(F.col("target") == F.col("supply"), F.ceil(target_blocks)).otherwise(
        target_blocks
    )
    quotas = apportion_quotas(targets.select("source", votes.alias("votes")), shards)

    bucket_start = F.sum("bucket_size").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - F.col("bucket_size")
    quota_aggs = F.sum("seats").alias("seats"), F.collect_list("first_seat").alias(
        "first_seats"
    )
    bucket_plans = (
        buckets.withColumn("bucket_start", bucket_start)
        .join(targets, "source")
        .join(quotas.groupBy("source").agg(*quota_aggs), "source", "left")
    )
    bucket_window = Window.partitionBy("source", "bucket").orderBy("draw", "id", "size")
    mixed = (
        packed.withColumn(
            "reached",
            F.sum("size").over(bucket_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .join(bucket_plans, ["source", "bucket"])
        .withColumn("offset", F.col("bucket_start") + F.col("reached") - F.col("size"))
        .withColumn("spans", _sampled_spans(block_size, max_epochs, seed))
        .withColumn(
            "taken",
            F.expr(
                "aggregate(spans, 0L, (tokens, span) -> tokens + span.stop - span.start)"
            ),
        )
        .withColumn("spans", F.transform("spans", _with_shard))
    )
    documents = unpack_row(mixed, "size", "source_size", "target", "taken", "spans")
    return MixResult(
        documents, quotas.withColumn("source", F.col("source.name")), block_size
    )


def _source_key(source: str) -> Column:
    """Wrap the source column in a struct to make it a null-safe join key."""
    return F.struct(F.col(source).alias("name"))


def _compute_capped_targets(
    buckets: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, supply and target, redistributing all shortfalls in a single pass.

    Sources are sorted in the order they would be exhausted. If all sources before a given one are exhausted, the
    rest get (budget - used) / remaining weight tokens per unit of weight. The actual rate is the maximum of these.
    """
    source_weights = weights.groupBy(_source_key("source").alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    exhaustion_window = Window.orderBy(F.try_divide("supply", "weight"), "source")
    used = F.zeroifnull(
        F.sum("supply").over(
            exhaustion_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    full_window = exhaustion_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    desc_window = Window.orderBy(
        F.try_divide("supply", "weight").desc(), F.desc("source")
    )
    rate = F.try_divide(
        F.sum("source_size").over(full_window) * float(share) - used,
        F.sum("weight").over(desc_window),
    )
    return (
        buckets.groupBy("source")
        .agg(F.sum("bucket_size").alias("source_size"))
        .join(source_weights.filter(F.col("weight") > 0), "source", "left")
        .withColumn(
            "supply",
            F.when(F.isnull("weight"), 0).otherwise(F.col("source_size") * max_epochs),
        )
        .withColumn("rate", rate)
        .withColumn(
            "target",
            F.least(F.col("supply"), F.max("rate").over(full_window) * F.col("weight")),
        )
        .select("source", "source_size", "supply", "target")
    )


def apportion_quotas(votes: DataFrame, shards: int) -> DataFrame:
    """Compute Sainte-Laguë quotas per `shard` and `source`. The total seat count is the sum of `votes`.

    Each seat goes to the source with the highest votes / (2 * seats held + 1), with ties broken by source order,
    and shards are filled sequentially. This keeps every shard proportional without accumulating rounding error.

    Seats are not enumerated. With h seats and n sources, each source gets between its rounded share of h - n/2
    and of h + n/2, so only the few quotients in that interval need to be ranked.
    """
    eligible = votes.filter(F.col("votes") > 0)
    total_votes, num_sources = eligible.agg(
        F.sum(F.col("votes").cast("decimal(28, 9)")), F.count("*")
    ).first()
    total_votes = float(total_votes or 0)

    def rounded_share(seats: Column) -> Column:
        return F.floor(F.try_divide("votes", F.lit(total_votes)) * seats + 0.5)

    quotient_window = Window.partitionBy("shard").orderBy(
        F.desc(F.col("votes") / (2 * F.col("seat") + 1)), "source"
    )
    cumulative_seats = (
        eligible.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .withColumn(
            "house", F.expr(f"(shard + 1) * {round(total_votes)}L div {shards}")
        )
        .withColumn(
            "certain",
            F.greatest(rounded_share(F.col("house") - num_sources / 2) - 1, F.lit(0)),
        )
        .withColumn(
            "contested",
            F.col("house") - F.sum("certain").over(Window.partitionBy("shard")),
        )
        .withColumn(
            "seat",
            F.explode(
                F.sequence("certain", rounded_share(F.col("house") + num_sources / 2))
            ),
        )
        .withColumn("won", F.row_number().over(quotient_window) <= F.col("contested"))
        .groupBy("shard", "source")
        .agg((F.max("certain") + F.count_if("won")).alias("held"))
        .withColumn(
            "first_seat",
            F.lag("held", 1, 0).over(Window.partitionBy("source").orderBy("shard")),
        )
    )
    return cumulative_seats.selectExpr(
        "shard", "source", "first_seat", "held - first_seat AS seats"
    )


def _sampled_spans(block_size: int, max_epochs: int, seed: int) -> Column:
    """Return the token spans of a document that fall within sampled blocks.

    Blocks are assigned to seats epoch by epoch, starting at a seeded offset and wrapping around. Documents
    are already in random order, so a contiguous run of blocks is an unbiased sample that keeps them intact.
    """
    size = F.col("size")
    source_size = F.col("source_size")

    def get_block_index(token_offset: Column) -> Column:
        return F.call_function("div", token_offset, F.lit(block_size))

    def get_seat(block_index: Column) -> Column:
        epoch = F.call_function("div", block_index * block_size, source_size)
        start_block, end_block = (
            get_block_index(e * source_size + block_size - 1)
            for e in (epoch, epoch + 1)
        )
        rotation = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source", epoch), 2)
        return start_block + F.pmod(block_index + rotation, end_block - start_block)

    def get_epoch_spans(epoch: Column) -> Column:
        doc_start = epoch * source_size + F.col("offset")
        return F.transform(
            F.sequence(
                get_block_index(doc_start), get_block_index(doc_start + size - 1)
            ),
            lambda block_index: F.struct(
                epoch.alias("epoch"),
                get_seat(block_index).alias("seat"),
                F.greatest(block_index * block_size - doc_start, F.lit(0)).alias(
                    "start"
                ),
                F.least((block_index + 1) * block_size - doc_start, size).alias("stop"),
            ),
        )

    epochs = F.filter(F.sequence(F.lit(0), F.lit(max_epochs - 1)), lambda _: size > 0)
    return F.filter(
        F.flatten(F.transform(epochs, get_epoch_spans)),
        lambda span: span.seat < F.col("seats"),
    )


def _with_shard(span: Column) -> Column:
    return span.withField(
        "shard",
        F.size(F.filter("first_seats", lambda first_seat: first_seat <= span.seat)) - 1,
    )


def word_count(text: str) -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as 0."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))).cast("bigint")


def cyclic_weights(docs: DataFrame, pattern: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign weights by cycling through `pattern`, with sources sorted in code point order, nulls last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit([float(value) for value in pattern]), position % len(pattern))
    return docs.select("source").distinct().withColumn("weight", weight)


def source_mix(
    spark: SparkSession, data_dir: str, *, pattern: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with cyclic source weights."""
    docs = read_corpus(spark, data_dir, "documents")
    doc_sizes = stage(
        docs.select("doc_id", "source", word_count("text").alias("size")),
        "document-sizes",
    )
    mix = mix_sources(doc_sizes, cyclic_weights(doc_sizes, pattern), size="size")
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
