import numpy as np
import pytest

from rainshed.llm.neighbours import (
    build_index,
    nearest_embeddings,
    recall_by_probes,
    search,
    filter_valid_vectors,
)
from rainshed.llm.partitions import partition_graph, build_knn_graph
from rainshed.session import create_small_df
from tests.llm.corpus import read_arrow_table, with_clashing_columns, write_table

pytestmark = pytest.mark.together
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def create_vectors_df(spark, matrix):
    return filter_valid_vectors(
        create_small_df(spark, enumerate(matrix.tolist()), EMBEDDINGS_SCHEMA)
    )


def brute_force_neighbours(matrix, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        scores = (matrix.astype(float) * matrix[query_id]).sum(axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, start=1)
        ]
    return neighbours


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def generate_clustered_vectors(n_vectors: int, n_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(n_clusters, 24))[
        np.arange(n_vectors) % n_clusters
    ] + 0.3 * rng.normal(size=(n_vectors, 24))
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def test_sample_embeddings_meet_recall_target_with_exact_scores(spark, sample_dir):
    matrix = np.array(
        read_arrow_table(sample_dir, "embeddings")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    actual = sorted(nearest_embeddings(spark, sample_dir).collect())
    expected = brute_force_neighbours(matrix, range(0, len(matrix), 20), 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.9
    assert [row.score for row in actual] == pytest.approx(
        [matrix[row[0]] @ matrix[row[2]] for row in actual], abs=1e-14
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(generate_clustered_vectors(1200, 12))
    partition_ids = partition_graph(graph, 6, seed=1)
    assert (
        np.bincount(partition_ids).tolist() == [200] * 6
        and (partition_ids[graph] != partition_ids[:, None]).mean() < 0.05
    )


def test_clustered_vectors_need_few_probes(spark):
    matrix = generate_clustered_vectors(4000, 40) * np.random.default_rng(2).uniform(
        0.9, 1.1, (4000, 1)
    ).astype(np.float32)
    vectors_df = create_vectors_df(spark, matrix)
    index = build_index(vectors_df, max_sample=2000)
    assert (
        len(index.sizes) == 16
        and index.sizes.sum() == 4000
        and index.sizes.max() < 2 * 250
    )
    assert recall_by_probes(index, 10)[2] > 0.96
    actual = search(index, vectors_df.filter("id % 50 = 0"), 10).collect()
    assert recall(actual, brute_force_neighbours(matrix, range(0, 4000, 50), 10)) >= 0.9


def test_exhaustive_search_in_small_blocks_is_exact_with_skew_and_ties(spark):
    matrix = np.random.default_rng(3).integers(1, 4, (600, 6)).astype(np.float32) * [
        1,
        -1,
        1,
        -1,
        1,
        -1,
    ]
    matrix[::3] = np.float32([3.1, -2.7, 2.9, -3.3, 0.1, -0.7])
    vectors_df = create_vectors_df(spark, matrix)
    result_df = search(
        build_index(vectors_df, partitions=4),
        vectors_df.filter("id % 5 = 0"),
        7,
        probes=4,
        block_values=300,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_neighbours(
        matrix, range(0, 600, 5), 7
    )


def test_search_probes_more_partitions_until_it_has_enough_candidates(spark):
    vectors_df = create_vectors_df(spark, generate_clustered_vectors(64, 8))
    assert (
        search(build_index(vectors_df, partitions=8), vectors_df, 20, probes=1).count()
        == 64 * 20
    )


def test_excludes_invalid_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [1.0, 1.0, 5.0]),
        (3, [-3e38, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [(20 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)]
    embeddings_df = with_clashing_columns(
        create_small_df(spark, rows, EMBEDDINGS_SCHEMA), "id", "vector"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 3, float(np.float32(-3e38)))]
    assert sorted(nearest_embeddings(spark, str(tmp_path)).collect()) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, tmp_path, rows):
    result_df = nearest_embeddings(
        spark, write_table(spark, tmp_path, "embeddings", rows, EMBEDDINGS_SCHEMA)
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.collect() == []


def test_deduplicates_queries_but_not_candidates(spark):
    vectors_df = create_vectors_df(spark, np.float32([[1], [2]]))
    duplicated_df = vectors_df.union(vectors_df)
    assert sorted(
        search(build_index(duplicated_df), duplicated_df.filter("id = 0"), 5).collect()
    ) == [(0, 1, 1, 2.0), (0, 2, 1, 2.0)]
