"""Compute document lengths in flat token files, which contain only token ids with a separator after each document.

Files are split into blocks at fixed offsets, so that even a single huge file is processed in parallel. Each
block is scanned for separators independently. A prefix scan over the block summaries then gives each block
the number of preceding documents and the start offset of the document that continues into it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainshed.llm.files import resolve_filesystem
from rainshed.llm.frames import get_shuffle_partitions
from rainshed.sources.storage import stage

BLOCK_TOKENS = 1 << 22
_SCAN_SCHEMA = "path string, block_start bigint, file_tokens bigint, is_last boolean, separators array<int>"


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the `path` and `length` in bytes of matching files, without reading their content."""
    files = spark.read.load(
        folder, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select("path", "length")


def count_tokens(
    files: DataFrame,
    separator: int,
    *,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in `files` (`path`, `length`), reading token ids as the NumPy type `dtype`.

    The output columns are `path`, `doc_no` (index within the file) and `first_token` (both zero-based),
    `n_tokens` (excluding the separator), and `terminated` (whether the document ends with a separator).

    Consecutive separators delimit a document of 0 tokens. A document may span any number of blocks. Tokens
    after a file's last separator form an unterminated document; a trailing partial token is ignored. Empty
    files and entries with a null produce no rows. Files are deduplicated by path. Other columns are ignored.
    """
    token_dtype = np.dtype(dtype)
    if (
        not 1 <= block_tokens < 1 << 31
        or not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max
    ):
        raise ValueError(
            f"block_tokens must be a positive int, and the separator must fit the type {dtype}"
        )
    blocks = (
        files.groupBy("path")
        .agg(F.expr(f"max(length) div {token_dtype.itemsize} AS file_tokens"))
        .filter("path IS NOT NULL AND file_tokens > 0")
        .withColumn(
            "block_start",
            F.expr(f"explode(sequence(0L, file_tokens - 1, {block_tokens}L))"),
        )
        .withColumn(
            "is_last", F.col("block_start") + block_tokens >= F.col("file_tokens")
        )
        .select("path", "block_start", "file_tokens", "is_last")
        .repartition(get_shuffle_partitions(files))
    )
    scan = partial(
        _scan_blocks, separator=separator, kind=token_dtype, block_tokens=block_tokens
    )
    return _stitch_blocks(stage(blocks.mapInArrow(scan, _SCAN_SCHEMA), "token-blocks"))


def _scan_blocks(
    batches: Iterator[pa.RecordBatch], separator: int, kind: np.dtype, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, block in enumerate(batch.to_pylist()):
            file_system, path = resolve_filesystem(block["path"])
            n_tokens = min(block_tokens, block["file_tokens"] - block["block_start"])
            with file_system.open_input_file(path) as file:
                content = file.read_at(
                    n_tokens * kind.itemsize, block["block_start"] * kind.itemsize
                )
            offsets = np.flatnonzero(
                np.frombuffer(content, kind, n_tokens) == separator
            ).astype(np.int32)
            yield batch.slice(i, 1).append_column(
                "separators", pa.ListArray.from_arrays([0, len(offsets)], offsets)
            )


def _stitch_blocks(blocks: DataFrame) -> DataFrame:
    prior_blocks = (
        Window.partitionBy("path")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_start = F.expr("block_start + try_element_at(separators, -1) + 1")
    summaries = blocks.select(
        "path",
        "block_start",
        F.size("separators").alias("count"),
        next_start.alias("next"),
    )
    prefix_scan_df = summaries.select(
        "path",
        "block_start",
        F.zeroifnull(F.sum("count").over(prior_blocks)).alias("docs_before"),
        F.zeroifnull(F.max("next").over(prior_blocks)).alias("open_since"),
    )
    # Each document spans two consecutive boundaries. The end of the file acts as a final separator.
    boundaries_sql = """concat(
        array(open_since),
        transform(separators, at -> block_start + at + 1),
        if(is_last, array(file_tokens + 1), array()))"""
    return (
        blocks.join(prefix_scan_df, ["path", "block_start"])
        .withColumn("start", F.expr(boundaries_sql))
        .withColumn("next", F.expr("slice(start, 2, size(start))"))
        .selectExpr("*", "posexplode(arrays_zip(start, next)) AS (index, document)")
        .filter("document.next IS NOT NULL AND document.start < file_tokens")
        .selectExpr(
            "path",
            "docs_before + index AS doc_no",
            "document.start AS first_token",
            "document.next - document.start - 1 AS n_tokens",
            "document.next <= file_tokens AS terminated",
        )
    )


def token_file_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    separator: int = 50256,
    dtype: str = "<u2",
    pattern: str = "*.bin",
) -> DataFrame:
    """Index the flat token files under `data_dir`, returning each document's start offset and token count."""
    return count_tokens(
        list_token_files(spark, data_dir, pattern), separator, dtype=dtype
    )
