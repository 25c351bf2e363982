"""Approximate nearest neighbour search by inner product, using learned partitions.

A classifier assigns each vector to its most probable partition. Each query probes its most probable
partitions, and the vectors in them are reranked exactly. The number of probes is tuned from measured recall:
clustered embeddings need only a few, while unstructured ones need most of the partitions.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.llm.frames import read_corpus, uniform
from rainshed.llm.model_files import load_arrays, save_arrays
from rainshed.llm.partitions import Router
from rainshed.operators.skew import top_n_per_key, repartition_evenly
from rainshed.session import create_small_df
from rainshed.sources.storage import stage

logger = logging.getLogger(__name__)

# Per-task memory limits: vector components held from each side of the cogroup, and scores computed per batch.
BLOCK_VALUES = 1 << 20
_MAX_SCORES_PER_BATCH = 1 << 20
_NUM_RECALL_QUERIES = 256
_SAMPLE_PER_PARTITION = 32
_MODEL_KIND = "vector router"
_CANDIDATE_SCHEMA = "query_id bigint, id bigint, score double, partition int"
_NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """Indexed `vectors` (`id`, `vector`, `partition`), the `router` that partitioned them, and partition `sizes`."""

    vectors: DataFrame
    router: Router
    sizes: np.ndarray

    @property
    def width(self) -> int:
        return len(self.router.weights)

    def save(self, folder: str) -> None:
        """Write the index to a new folder. The router is written last, so a partial write cannot be loaded."""
        self.vectors.write.parquet(f"{folder}/vectors")
        save_arrays(
            self.vectors.sparkSession,
            f"{folder}/router.npz",
            _MODEL_KIND,
            sizes=self.sizes,
            **vars(self.router),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        arrays = load_arrays(spark, f"{folder}/router.npz", _MODEL_KIND)
        sizes = arrays.pop("sizes")
        return cls(spark.read.parquet(f"{folder}/vectors"), Router(**arrays), sizes)


def filter_valid_vectors(
    df: DataFrame, *, vector: str = "embedding", id_column: str = "vec_id"
) -> DataFrame:
    """Select `id` and `vector`, dropping null ids and vectors that are null, all zero or have non-finite values."""
    vectors = df.select(F.col(id_column).cast("bigint"), vector).toDF("id", "vector")
    return vectors.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )


def build_index(
    vectors: DataFrame,
    *,
    partitions: int | None = None,
    max_sample: int = 8192,
    seed: int = 42,
) -> VectorIndex:
    """Train a router on up to `max_sample` rows from `filter_valid_vectors` and assign each vector to a partition.

    The partition count defaults to the cube root of the row count, capped by what the sample size can
    support. The sample is deduplicated, and short vectors are treated as zero-padded.
    """
    row_count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = _to_padded_matrix(
        _sample_vectors(vectors, row_count, max_sample, seed)["vector"], width or 1
    )
    num_partitions = partitions or min(
        round(row_count ** (1 / 3)), len(sample) // _SAMPLE_PER_PARTITION
    )
    if min(num_partitions, len(sample)) > 1:
        router = Router.fit(sample, min(num_partitions, len(sample)), seed)
    else:
        router = Router(np.zeros((sample.shape[1], 1)), np.zeros(1))

    @F.arrow_udf("int")
    def assign_partition(column: pa.Array) -> pa.Array:
        return pa.array(
            router.logits(_to_padded_matrix(column, width)).argmax(axis=1), pa.int32()
        )

    indexed = stage(
        vectors.withColumn("partition", assign_partition("vector")), "vector-index"
    )
    return VectorIndex(indexed, router, _count_per_partition(indexed, len(router.bias)))


def _sample_vectors(
    vectors: DataFrame, row_count: int, sample_size: int, seed: int
) -> pa.Table:
    sampled = vectors.filter(
        uniform("id", seed=seed) < 2 * sample_size / max(row_count, 1)
    )
    deduplicated = sampled.groupBy("vector").agg(F.min("id").alias("id"))
    return (
        deduplicated.orderBy(uniform("vector", seed=seed), "id")
        .limit(sample_size)
        .toArrow()
    )


def _count_per_partition(df: DataFrame, partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(partitions)])


def recall_by_probes(index: VectorIndex, k: int, *, seed: int = 7) -> np.ndarray:
    """Estimate recall@k for 1, 2, ... probes, using brute-force search on 256 sampled queries as ground truth."""
    queries = _sample_vectors(
        index.vectors, int(index.sizes.sum()), _NUM_RECALL_QUERIES, seed
    )
    width = index.width

    def exact_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(queries, pa.table(batch), k=k, width=width).to_batches()

    ground_truth = (
        _top_k_per_query(index.vectors.mapInArrow(exact_search, _CANDIDATE_SCHEMA), k)
        .select("query_id", "partition")
        .collect()
    )
    probe_ranks = np.argsort(
        index.router.ranking(_to_padded_matrix(queries["vector"], width)), axis=1
    )
    ranks_by_query = dict(zip(queries["id"].to_pylist(), probe_ranks, strict=True))
    hits = np.bincount(
        [ranks_by_query[query_id][partition] for query_id, partition in ground_truth],
        minlength=len(index.sizes),
    )
    return (
        hits.cumsum() / len(ground_truth) if ground_truth else np.ones(len(index.sizes))
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    probes: int | None = None,
    recall: float = 0.96,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    `queries` should come from `filter_valid_vectors`. The score is the double-precision inner product, with ties
    broken by the smaller id. Self-matches are excluded. `probes` defaults to the number of partitions that sampled
    queries need to reach `recall`. A query probes additional partitions until it has `k` candidates, so it returns
    fewer only if the index is too small.

    To handle skew, large partitions are salted into slices and the queries of hot partitions into lanes, so a task
    holds about `block_values` vector components from each side. Duplicate index rows are separate candidates, while
    queries are deduplicated by id. An empty index or query set returns no rows.
    """
    if k < 1 or not 0 < recall <= 1 or (probes is not None and probes < 1):
        raise ValueError(
            "k and probes must be positive, and recall must be above 0 and at most 1"
        )
    if not index.sizes.any():
        return create_small_df(queries.sparkSession, [], _NEIGHBOUR_SCHEMA)
    if probes is None:
        recall_curve = recall_by_probes(index, k)
        probes = int(np.searchsorted(recall_curve, recall)) + 1
        logger.info(
            "%d of %d partitions reach a recall of %.3f",
            probes,
            len(recall_curve),
            recall_curve[probes - 1],
        )

    unique_queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    routed = stage(
        unique_queries.withColumn("route", _route_queries(index, probes, k)),
        "routed-queries",
    )
    query_probes = routed.select("id", "vector", F.explode("route").alias("partition"))

    def count_blocks(sizes: np.ndarray) -> Column:
        counts = ", ".join(
            str(max(1, math.ceil(size * index.width / block_values))) for size in sizes
        )
        return F.expr(f"array({counts})[partition]")

    def salt_and_replicate(
        df: DataFrame,
        salt_col: str,
        num_salts: Column,
        replica_col: str,
        num_replicas: Column,
    ) -> DataFrame:
        salted = df.withColumn(salt_col, F.pmod(F.hash("id"), num_salts))
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), num_replicas - 1))
        )
        return repartition_evenly(replicated, "partition", "slice", "lane")

    num_slices = count_blocks(index.sizes)
    num_lanes = count_blocks(_count_per_partition(query_probes, len(index.sizes)))
    query_groups = salt_and_replicate(
        query_probes, "lane", num_lanes, "slice", num_slices
    ).groupBy("partition", "slice", "lane")
    index_groups = salt_and_replicate(
        index.vectors, "slice", num_slices, "lane", num_lanes
    ).groupBy("partition", "slice", "lane")
    rerank = partial(_rerank, k=k, width=index.width)
    candidates = query_groups.cogroup(index_groups).applyInArrow(
        lambda left, right: rerank(left, right), _CANDIDATE_SCHEMA
    )
    return _top_k_per_query(candidates, k).selectExpr(
        "query_id", "row_no AS rank", "id AS vec_id", "score"
    )


def _route_queries(index: VectorIndex, probes: int, k: int) -> Column:
    router = index.router
    sizes = index.sizes
    width = index.width

    @F.arrow_udf("array<int>")
    def select_partitions(column: pa.Array) -> pa.Array:
        ranking = router.ranking(_to_padded_matrix(column, width))
        prior_candidates = sizes[ranking].cumsum(axis=1) - sizes[ranking]
        probe_mask = (np.arange(len(sizes)) < probes) | (prior_candidates <= k)
        offsets = np.concatenate([[0], probe_mask.sum(axis=1).cumsum()]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, ranking[probe_mask].astype(np.int32))

    return select_partitions("vector")


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(candidates, ["query_id"], k, F.desc("score"), "id")


def _rerank(queries: pa.Table, stored: pa.Table, *, k: int, width: int) -> pa.Table:
    """Return the top `k` stored vectors for each query by exact inner product."""
    stored = stored.sort_by("id")
    ids = stored["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    query_vectors = _to_padded_matrix(queries["vector"], width)
    vectors = _to_padded_matrix(stored["vector"], width)
    # Deduplicate first: matrix multiplication may round identical vectors differently, so they would no longer tie.
    unique_vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
    rows = [np.zeros(0, np.intp)]
    columns = [np.zeros(0, np.intp)]
    scores = [np.zeros(0)]
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(len(ids), k * width))
    for start in range(0, len(query_vectors) if len(ids) else 0, batch_size):
        not_self = query_ids[start : start + batch_size, None] != ids
        products = np.where(
            not_self,
            (query_vectors[start : start + batch_size] @ unique_vectors.T)[:, inverse],
            -np.inf,
        )
        row, column = np.nonzero(_top_k_mask(products, min(k, len(ids))) & not_self)
        rows.append(row + start)
        columns.append(column)
        scores.append((query_vectors[row + start] * vectors[column]).sum(axis=1))
    row = np.concatenate(rows)
    column = np.concatenate(columns)
    result_arrays = [
        query_ids[row],
        ids[column],
        np.concatenate(scores),
        stored["partition"].take(column),
    ]
    return pa.table(result_arrays, names=["query_id", "id", "score", "partition"])


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of the top `k` scores in each row, breaking ties by lowest column index."""
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > threshold
    tied = scores == threshold
    return above | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True))
    )


def _to_padded_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix. Components past `width` cannot affect scores and are dropped."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix[:, :width]


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Index all embeddings and find the `k` nearest neighbours of those whose id is divisible by `query_every`."""
    vectors = filter_valid_vectors(read_corpus(spark, data_dir, "embeddings"))
    return search(
        build_index(vectors), vectors.filter(F.col("id") % query_every == 0), k
    )
