"""Detect and remove benchmark contamination in training documents using a broadcast hash join on word n-grams.

Texts are tokenised into words by lower-casing A-Z and splitting on non-alphanumeric ASCII characters.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.llm.frames import (
    broadcast_if_small,
    document_key,
    pack_row,
    read_corpus,
    unpack_row,
)
from rainshed.sources.storage import stage

NGRAM_WORDS = 13
BROADCAST_THRESHOLD_BYTES = 64 << 20
# Enumerate the characters: Java regex matches such a class by table lookup, several times faster than a union of ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# Broadcast size overhead per array element (word or item id, excluding its characters) and per row.
_ENTRY_BYTES, _ROW_BYTES = 16, 96


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = NGRAM_WORDS,
    min_percent: float = 5,
    text: str = "text",
    id_column: str = "doc_id",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Compute each document's n-gram overlap with the items in `benchmark` (`item_id`, `text`).

    Items are split into n-grams of `window` words; a shorter item forms a single n-gram. A document word
    matches if it lies within an occurrence of one of these n-grams. The result contains the `document` key
    (`id` and text hash), `n_words`, the matched word count `n_hit`, the matched `spans` as word positions
    [`start`, `stop`), the sorted ids of the matched `items`, and `contaminated`, which is true if any words
    match and they make up at least `min_percent` of the document.

    Document n-grams are looked up by hash map-side and verified word by word, so document text is never
    shuffled. Benchmark n-grams exceeding `broadcast_bytes` are split into buckets, with one scan per bucket.

    Documents that are null or have no words are clean, and such items match nothing. Items with a null id
    match but are not listed. Duplicate items count once, and duplicate documents produce one row. With an
    empty benchmark, all documents are clean. Other columns are ignored.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    ngrams = stage(_build_benchmark_ngrams(benchmark, window), "benchmark-grams")
    n_entries = F.size("gram") + F.size("items")
    row_bytes = (
        F.octet_length(F.to_json(F.struct("gram", "items")))
        + n_entries * _ENTRY_BYTES
        + _ROW_BYTES
    )
    n_buckets = math.ceil(
        (ngrams.agg(F.sum(row_bytes)).first()[0] or 1) / broadcast_bytes
    )

    doc_words = docs.select(
        document_key(id_column, text).alias("document"),
        normalised_words(text).alias("words"),
    )
    if n_buckets == 1:
        matches = _find_ngram_matches(doc_words, ngrams)
    else:
        scans = (
            _find_ngram_matches(
                doc_words,
                ngrams.filter(F.pmod("gram_hash", F.lit(n_buckets)) == bucket),
            )
            for bucket in range(n_buckets)
        )
        matches = reduce(
            DataFrame.unionByName, (stage(scan, "benchmark-hits") for scan in scans)
        )

    doc_matches = matches.groupBy("document", "n_words").agg(
        F.collect_set("hit").alias("hits"), F.collect_set("items").alias("items")
    )
    coverage = doc_matches.select(
        "document",
        "n_words",
        _sorted_union(
            F.transform("hits", lambda span: F.sequence(span.start, span.stop - 1))
        ).alias("covered"),
        _sorted_union(F.col("items")).alias("items"),
    )
    n_hit = F.size("covered").cast("bigint")
    return coverage.select(
        "document",
        "n_words",
        n_hit.alias("n_hit"),
        _positions_to_spans(F.col("covered")).alias("spans"),
        "items",
        ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * min_percent)).alias(
            "contaminated"
        ),
    )


def normalised_words(text: str) -> Column:
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct n-gram with its hash and the ids of the items that contain it."""
    items = benchmark.select("item_id", normalised_words("text").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        items.select(
            "item_id",
            F.explode(
                F.transform(starts, lambda pos: F.slice("words", pos, window))
            ).alias("gram"),
        )
        .filter(F.size("gram") > 0)
        .groupBy("gram")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        .withColumn("gram_hash", F.xxhash64("gram"))
    )


def _find_ngram_matches(doc_words: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return one row per verified match, plus a row for each document's first word to retain clean documents.

    At each position, only the lengths of benchmark n-grams that start with that word are hashed.
    """
    lengths_by_first_word = ngrams.groupBy(
        F.xxhash64(F.col("gram")[0]).alias("opening")
    ).agg(F.collect_set(F.size("gram")).alias("lengths"))
    start, length = F.col("start"), F.col("length")
    window = F.slice("words", start + 1, length)
    match_span = F.when(
        F.isnotnull("gram_hash"),
        F.struct(start, (start + F.size("gram")).alias("stop")),
    )
    return (
        doc_words.select("*", F.posexplode_outer("words").alias("start", "word"))
        .join(
            F.broadcast(lengths_by_first_word),
            F.xxhash64("word") == F.col("opening"),
            "left",
        )
        .withColumn("length", F.explode_outer("lengths"))
        .join(
            F.broadcast(ngrams),
            (F.xxhash64(window) == F.col("gram_hash")) & _words_match(window),
            "left",
        )
        .filter(F.isnotnull("gram_hash") | (F.zeroifnull(start) == 0))
        .select(
            "document",
            F.size("words").cast("bigint").alias("n_words"),
            match_span.alias("hit"),
            "items",
        )
    )


def _words_match(window: Column) -> Column:
    """Check that `window` equals `gram`.

    A plain equality would make the words part of the join key and copy them for every window.
    """
    return F.array_contains(F.array("gram"), window)


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous [`start`, `stop`) spans."""
    starts = F.filter(
        positions, lambda pos, index: ~F.get(positions, index - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, index: ~F.get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("stop")),
    )


def remove_contaminated_documents(
    docs: DataFrame,
    overlaps: DataFrame,
    *,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Drop the documents that `find_overlaps` flagged as contaminated. Other rows, including duplicates, are unchanged."""
    contaminated = stage(
        overlaps.filter("contaminated").select("document"), "contaminated"
    )
    packed = pack_row(docs, document=document_key(id_column, text))
    return unpack_row(packed.join(broadcast_if_small(contaminated), "document", "anti"))


def remove_contaminated_spans(
    docs: DataFrame,
    overlaps: DataFrame,
    *,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Remove matched words and their trailing separators from each text, keeping all rows of `docs`.

    The remaining text keeps its case and punctuation. Nulls stay null, and a fully matched text is left with no words.
    """
    matched_spans = overlaps.filter(F.col("n_hit") > 0).select("document", "spans")
    packed = pack_row(docs, document=document_key(id_column, text)).join(
        matched_spans, "document", "left"
    )
    original_text = F.col("row")[text]
    has_match = F.isnotnull("spans")
    tokens = F.regexp_extract_all(
        original_text, F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    clean_segments = F.zip_with(
        F.array_prepend("spans.stop", 0),
        F.array_append("spans.start", F.size("pieces")),
        lambda start, stop: F.array_join(
            F.slice("pieces", start + 1, stop - start), ""
        ),
    )
    clean_text = F.concat(
        F.regexp_extract(original_text, f"^[{_SEPARATORS}]*", 0),
        F.array_join(clean_segments, ""),
    )
    clean_row = F.col("row").withField(
        text, F.when(has_match, clean_text).otherwise(original_text)
    )
    return unpack_row(
        packed.withColumn("pieces", F.when(has_match, tokens)).withColumn(
            "row", clean_row
        )
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, window: int = NGRAM_WORDS
) -> DataFrame:
    """Report how many words of each document match benchmark n-grams, with a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return find_overlaps(docs, benchmark, window=window).select(
        F.col("document.id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
