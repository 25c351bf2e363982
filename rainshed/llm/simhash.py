"""Detect near-duplicate documents using 64-bit SimHash fingerprints and multi-index hashing.

Two fingerprints within Hamming distance d differ by at most d // m bits in at least one of m segments
(Norouzi, Punjani and Fleet, 2012). Each segment is therefore indexed and probed with every value in a small
Hamming ball around it. Two 32-bit segments keep random collisions rare even across billions of documents.
"""

import math
import re
from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from rainshed.llm.frames import (
    broadcast_if_small,
    document_key,
    skew_join_groups,
    pack_row,
    read_corpus,
    unpack_row,
)
from rainshed.operators.skew import lookup_join
from rainshed.sources.storage import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_FINGERPRINTS = 512
_HASH_SEED = 42
_MAX_PROBES = 4096
# Matches about 1 MB, ending on a word boundary. Long texts are hashed in chunks to bound memory usage.
_CHUNK_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a `bigint`. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    A-Z is lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts, and text
    shorter than a shingle is treated as a single shingle. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(value.as_py() or b"", shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return simhash(F.col(text).cast("binary"))


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    words, num_words = [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        chunk_words = chunk[0].lower().split()
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk_words
        num_words += len(chunk_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if 0 < num_words < shingle_words:
        yield iter([b" ".join(words)])


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segments: int = 2,
    tile_size: int = TILE_FINGERPRINTS,
) -> DataFrame:
    """Build edges (`a`, `b`) connecting distinct `fingerprint` values within Hamming distance `max_distance`.

    Each index entry lists the fingerprints that share a segment value. To spread skewed entries across tasks, they
    are salted into tiles of about `tile_size` fingerprints, and their lookups into the same number of lanes. Matches
    are verified on all 64 bits and immediately reduced to star edges, so dense groups never materialise all pairs.
    """
    hamming_balls = _hamming_balls(max_distance, segments)
    value = F.col("fingerprint")
    flips = F.col("flips")
    # Probe each pair in one direction only, from the value that has the highest differing bit set.
    lookups = (
        fingerprints.select(value, F.inline(hamming_balls))
        .filter(value.bitwiseAND(F.col("highest")) == F.col("highest"))
        .select(
            value,
            flips,
            F.xxhash64("mask", value.bitwiseXOR(flips).bitwiseAND(F.col("mask"))).alias(
                "entry"
            ),
        )
    )
    indexed = lookups.filter(flips == 0)
    tile_counts = indexed.groupBy("entry").agg(
        F.ceil(F.count("*") / tile_size).cast("int").alias("tiles")
    )
    skewed_entries = stage(tile_counts.filter("tiles > 1"), "crowded-entries")
    num_tiles = F.coalesce("tiles", F.lit(1))
    salt = F.pmod(F.hash(value), num_tiles)
    all_salts = F.explode(F.sequence(F.lit(0), num_tiles - 1))

    index = (
        lookup_join(indexed, skewed_entries, ["entry"], "left", spread_by="fingerprint")
        .groupBy("entry", "tiles", salt.alias("tile"))
        .agg(F.collect_list(value).alias("listed"))
        .select("entry", "tile", all_salts.alias("lane"), "listed")
    )
    probes = lookup_join(
        lookups, skewed_entries, ["entry"], "left", spread_by="fingerprint"
    ).select("entry", all_salts.alias("tile"), salt.alias("lane"), value)
    neighbours = F.filter(
        "listed",
        lambda other: F.bit_count(other.bitwiseXOR(value)).between(1, max_distance),
    )
    matches = probes.join(index.hint("merge"), ["entry", "tile", "lane"]).select(
        value, neighbours.alias("near")
    )
    return matches.mapInArrow(_sparsify_edges, EDGE_SCHEMA).distinct()


def _hamming_balls(max_distance: int, segments: int) -> Column:
    """Enumerate each segment's `mask` with every bit-flip pattern within its radius and that pattern's highest bit."""
    if max_distance < 0 or not 1 <= segments <= 64:
        raise ValueError(
            "max_distance must not be negative, and segments must be between 1 and 64"
        )
    radii = range(max_distance // segments + 1)
    bit_ranges = [
        range(low, high)
        for low, high in pairwise(64 * i // segments for i in range(segments + 1))
    ]
    if (
        sum(math.comb(len(bits), radius) for bits in bit_ranges for radius in radii)
        > _MAX_PROBES
    ):
        raise ValueError(
            f"a distance of {max_distance} needs more than {segments} segments"
        )

    def to_sql_mask(bits: range | tuple[int, ...]) -> str:
        return f"{np.uint64(sum(1 << bit for bit in bits)).view(np.int64)}L"

    struct_exprs = (
        f"named_struct('mask', {to_sql_mask(bits)}, 'flips', {to_sql_mask(flips)}, 'highest', {to_sql_mask(flips[-1:])})"
        for bits in bit_ranges
        for radius in radii
        for flips in combinations(bits, radius)
    )
    return F.expr(f"array({', '.join(struct_exprs)})")


def _sparsify_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        src = np.repeat(
            batch["fingerprint"].to_numpy(), batch["near"].value_lengths().to_numpy()
        )
        nodes, roots = to_star_edges(src, batch["near"].flatten().to_numpy())
        yield pa.record_batch([nodes, roots], names=["a", "b"]).filter(nodes != roots)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    text: str = "text",
    id_column: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = 2,
) -> DataFrame:
    """Return each input row's `document` key (`id` and text hash), `fingerprint` and group `keeper`.

    A group is a connected component of fingerprints within Hamming distance `max_distance`. Its canonical document
    (`keeper`) has the smallest id, nulls last. Fingerprints are deduplicated first, so copies add no search cost.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate input rows each produce an
    output row. Empty input returns no rows. Other columns are ignored.
    """
    fingerprints = docs.select(
        document_key(id_column, text).alias("document"),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    fingerprints = stage(fingerprints, "fingerprints")
    first_doc = F.min(
        F.struct(F.isnull("document.id").alias("nameless"), "document")
    ).alias("first")
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(
            first_doc, F.count("*").alias("n_rows")
        ),
        "distinct-fingerprints",
    )

    roots = connected_components(
        build_similarity_edges(distinct, max_distance, segments)
    ).toDF("fingerprint", "root")
    duplicates = distinct.join(roots.hint("merge"), "fingerprint", "left").filter(
        "n_rows > 1 OR root IS NOT NULL"
    )
    duplicates = stage(
        duplicates.withColumn("root", F.coalesce("root", "fingerprint")),
        "shared-fingerprints",
    )
    groups = duplicates.groupBy("root").agg(
        F.min("first")["document"].alias("keeper"), F.count("*").alias("n_rows")
    )
    members = duplicates.selectExpr("fingerprint", "root", "n_rows AS copies")
    canonical_docs = skew_join_groups(
        members, stage(groups, "groups"), "root", spread_by="fingerprint"
    )
    canonical_docs = stage(
        canonical_docs.selectExpr("fingerprint", "keeper", "copies AS n_rows"),
        "keepers",
    )
    return skew_join_groups(
        fingerprints, canonical_docs, "fingerprint", spread_by="document"
    ).select(
        "document", "fingerprint", F.coalesce("keeper", "document").alias("keeper")
    )


def keep_one_per_group(
    docs: DataFrame, groups: DataFrame, *, text: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Deduplicate `docs` to the canonical document of each group from `near_duplicate_groups`, keeping all columns.

    If several rows share a canonical document's id and text, only one is kept.
    """
    doc_status = groups.groupBy("document").agg(
        F.bool_and(F.col("document") == F.col("keeper")).alias("stays"),
        F.count("*").alias("n_rows"),
    )
    duplicates = stage(
        doc_status.filter("NOT stays OR n_rows > 1"), "surplus-documents"
    )
    packed = pack_row(docs, document=document_key(id_column, text))
    deduplicated = packed.join(broadcast_if_small(duplicates), "document", "anti")
    repeated_keys = duplicates.filter("stays")
    if not repeated_keys.isEmpty():
        repeated_rows = packed.join(
            broadcast_if_small(repeated_keys), "document", "semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_rows.groupBy("document").agg(
                F.min_by("row", F.to_json("row")).alias("row")
            )
        )
    return unpack_row(deduplicated)


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = read_corpus(spark, data_dir, "documents")
    return near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    ).selectExpr(
        "document.id AS doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "keeper.id AS component_id",
    )
