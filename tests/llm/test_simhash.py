import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rainshed.llm.components import connected_components
from rainshed.llm.frames import skew_join_groups
from rainshed.llm.simhash import (
    fingerprint,
    keep_one_per_group,
    build_similarity_edges,
    near_duplicate_groups,
    near_duplicates,
)
from rainshed.session import create_small_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_text,
    create_texts_df,
    with_clashing_columns,
    write_table,
)

pytestmark = pytest.mark.together


def reference_simhash(text) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def classes_of(edges) -> set[frozenset]:
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int = 3) -> list[tuple]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one  TWO",
        "a b c d",
        "É é x\x0by\x1cz w",
        "x y z " * 5,
        generate_text(1, 300_000),
    ]
    rows = (
        create_texts_df(spark, texts)
        .select("doc_id", fingerprint("text"), F.xxhash64(F.lit("one two")))
        .collect()
    )
    assert [row[1] % 2**64 for row in sorted(rows)] == [
        reference_simhash(text) for text in texts
    ]
    assert rows[4][1] == rows[4][2]


@pytest.mark.parametrize(
    ("distance", "segments", "tile"), [(3, 2, 512), (3, 2, 4), (5, 3, 16), (4, 2, 512)]
)
def test_multi_index_search_matches_brute_force(spark, distance, segments, tile):
    rng = random.Random(distance)
    fingerprints = {0, 1 << 63, 2**64 - 1}
    for centre in [0, *(rng.getrandbits(64) for _ in range(40))]:
        for _ in range(200 if centre == 0 else 8):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            )
    signed_to_unsigned = {value - (value >> 63 << 64): value for value in fingerprints}
    fingerprints_df = create_small_df(
        spark, [(value,) for value in signed_to_unsigned], "fingerprint bigint"
    )
    actual = classes_of(
        build_similarity_edges(fingerprints_df, distance, segments, tile).collect()
    )
    assert actual == {
        group
        for group in classes_of(find_near_duplicate_pairs(signed_to_unsigned, distance))
        if len(group) > 1
    }


def test_contraction_finds_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(-5, node) for node in range(100, 300)]
        + [(500, 501), (501, 500), (9, 9)]
    )
    roots = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint"), task_links=20
    ).collect()
    assert len(roots) == 264 and len({row.root for row in roots}) == 3
    assert classes_of(roots) == classes_of(edges)


def test_skew_join_handles_hot_key(spark):
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    groups_df = (
        skewed_df.filter("key < 3000").groupBy("key").agg(F.count("*").alias("n_rows"))
    )
    joined_df = skew_join_groups(skewed_df, groups_df, "key", spread_by="id")
    assert dict(joined_df.groupBy("n_rows").count().collect()) == {
        2000: 2000,
        1: 2000,
        None: 2000,
    }


def test_group_id_is_min_doc_id_of_connected_component(spark, tmp_path):
    base_words = generate_text(2, 600).split()
    edited_texts = [
        " ".join(["changed"] * n_edits + base_words[n_edits:])
        for n_edits in range(0, 24, 2)
    ]
    texts = [
        *edited_texts,
        *[generate_text(3, 40)] * 60,
        generate_text(3, 40).upper(),
        None,
        "",
        *(generate_text(seed, 30) for seed in range(10, 90)),
    ]
    docs = [(1000 - i, text, None, None) for i, text in enumerate(texts)]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text, *_ in docs}
    expected_groups = classes_of(find_near_duplicate_pairs(fingerprints))
    assert any(
        len({fingerprints[doc_id] for doc_id in group}) > 1 for group in expected_groups
    )
    actual = near_duplicates(
        spark, write_table(spark, tmp_path, "documents", docs, DOCUMENTS_SCHEMA)
    ).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in expected_groups
        for doc_id in group
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b c"),
        (2, "a b c"),
        (5, "A  b c"),
        (None, "a b c"),
        (None, "x"),
        (7, None),
        (8, ""),
        (2, "other"),
    ]
    input_df = create_small_df(spark, rows, "doc_id bigint, text string")
    docs_df = with_clashing_columns(input_df, "fingerprint", "document", "row")
    deduplicated_df = keep_one_per_group(docs_df, near_duplicate_groups(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == [
        (2, "a b c"),
        (2, "other"),
        (7, None),
        (None, "x"),
    ]


def test_handles_empty_input_and_rejects_excessive_hamming_radius(spark):
    assert near_duplicate_groups(create_texts_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="segments"):
        build_similarity_edges(
            create_small_df(spark, [], "fingerprint bigint"), max_distance=12
        )
