"""Write web pages to byte-for-byte reproducible WARC archives, and read them back.

Pages are range-partitioned and sorted by URL. Each task writes its files under temporary names, rolling over
to a new file at the compressed size limit. Spark keeps the file list of one successful attempt per task; only
those files are committed to their final names, and the manifest is written last. Readers rely on the manifest.
"""

import hashlib
import io
import math
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rainshed.llm.files import resolve_filesystem, commit_file, make_temp_name
from rainshed.llm.frames import (
    broadcast_if_small,
    skew_join_groups,
    read_corpus,
    get_shuffle_partitions,
)
from rainshed.llm.splitters import MAX_RANGES, choose_splitters
from rainshed.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from rainshed.sources.storage import JobFolder, qualify_path, is_committed, stage, store

_FILES_PER_RANGE = 4
_READ_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 512
_MANIFEST_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_STAGED_FILE_SCHEMA = _MANIFEST_SCHEMA.append(pa.field("temporary", pa.string()))
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    max_file_bytes: int = 1_000_000_000,
    min_ranges: int = 16,
    revisit_bytes: int = 1000,
    prefix: str = "pages",
) -> DataFrame:
    """Archive pages (`page_id`, `url`, `html`) as `<prefix>-<range>-<number>.warc.gz`, and return the manifest.

    Identical payloads of at least `revisit_bytes` are deduplicated: the page with the largest id is written as
    a response record and the others as revisit records. No file exceeds `max_file_bytes` unless it holds a
    single page. All headers are derived from the rows and `captured_at` (UTC if naive), so the output is
    independent of run time and input partitioning.

    Null html becomes an empty payload, a null or empty URL becomes `about:blank`, and invalid URI characters are
    percent-encoded. A null id is omitted from its record. Duplicate rows produce duplicate records. Empty input
    produces an empty manifest. Other columns are ignored. Raises ValueError if the folder holds a committed
    archive; an incomplete one is rewritten. Failed attempts may leave hidden `.tmp` files, which are never read.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    if is_committed(spark, f"{folder}/manifest"):
        raise ValueError(f"{folder} already holds an archive")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    keyed_df = pages.select(
        F.col("url").alias("key"),
        F.col("page_id").alias("tie"),
        payload.alias("payload"),
    )
    keyed_df = keyed_df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    index = stage(
        keyed_df.select(
            "key", "tie", "digest", F.octet_length("payload").alias("length")
        ),
        "page-index",
    )

    sizes = index.withColumn("size", F.col("length").cast("bigint") + _HEADER_BYTES)
    required_ranges = math.ceil(
        (sizes.agg(F.sum("size")).first()[0] or 0) / (_FILES_PER_RANGE * max_file_bytes)
    )
    splitters, _ = choose_splitters(
        sizes, min(max(min_ranges, required_ranges), MAX_RANGES)
    )

    # Union the revisit markers with the pages and sort them together, so payloads are shuffled only once.
    page_key_cols = ("range", "key", "tie", "digest")
    sorted_df = (
        keyed_df.unionByName(
            _find_revisits(index, revisit_bytes), allowMissingColumns=True
        )
        .withColumn("range", splitters.range_of_row())
        .repartitionById(splitters.count + 1, "range")
        .withColumn(
            "original", F.max("original").over(Window.partitionBy(*page_key_cols))
        )
        .where(F.isnotnull("payload"))
        .sortWithinPartitions(*page_key_cols)
        .drop("digest")
    )
    date = (
        captured_at.replace(tzinfo=captured_at.tzinfo or UTC)
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_files,
        folder=folder,
        prefix=prefix,
        date=date,
        max_file_bytes=max_file_bytes,
    )
    staged_files = stage(
        sorted_df.mapInArrow(write, from_arrow_schema(_STAGED_FILE_SCHEMA)),
        "written-archives",
    )
    manifest = staged_files.mapInArrow(
        partial(_commit_files, folder=folder), from_arrow_schema(_MANIFEST_SCHEMA)
    )
    return store(manifest, f"{folder}/manifest")


def _find_revisits(index: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return the pages with a duplicate payload, each with the `original` page that stores the payload."""
    eligible = index.where(F.col("length") >= revisit_bytes).withColumn(
        "page", F.expr("struct(tie AS id, key AS url)")
    )
    groups = eligible.groupBy("digest").agg(
        F.max("page").alias("original"), F.count("*").alias("n_rows")
    )
    matched = skew_join_groups(
        eligible,
        stage(groups.where("n_rows > 1"), "equal-payloads"),
        "digest",
        spread_by="page",
    )
    return matched.where("page != original").select("key", "tie", "digest", "original")


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    prefix: str,
    date: str,
    max_file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    file_system, dir_path = resolve_filesystem(folder)
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 256)
        for page in batch[i : i + 256].to_pylist()
    )
    for name, records in groupby(
        _iter_rolling_records(pages, prefix, date, max_file_bytes), key=itemgetter(0)
    ):
        temp_name = make_temp_name(name)
        checksum = hashlib.sha256()
        count = 0
        file_system.create_dir(dir_path)
        with file_system.open_output_stream(
            f"{dir_path}/{temp_name}", compression=None, buffer_size=1 << 20
        ) as file:
            for _, record in records:
                file.write(record)
                checksum.update(record)
                count += 1
            entry = {
                "name": name,
                "n_records": count - 1,
                "n_bytes": file.tell(),
                "sha256": checksum.hexdigest(),
            }
        yield pa.RecordBatch.from_pylist(
            [entry | {"temporary": temp_name}], _STAGED_FILE_SCHEMA
        )


def _iter_rolling_records(
    pages: Iterable[dict[str, Any]], prefix: str, date: str, max_file_bytes: int
) -> Iterator[tuple[str, bytes]]:
    """Yield (file name, compressed record) pairs. Every file starts with a `warcinfo` record."""
    for range_id, range_pages in groupby(pages, key=itemgetter("range")):
        file_index, remaining_bytes = 0, 0
        for page in range_pages:
            record = build_page_record(
                page["tie"], page["key"], page["payload"], page["original"], date
            )
            if len(record) > remaining_bytes:
                name = f"{prefix}-{range_id:06d}-{file_index:05d}.warc.gz"
                warcinfo = build_warcinfo_record(name, date)
                file_index = file_index + 1
                remaining_bytes = max_file_bytes - len(warcinfo)
                yield name, warcinfo
            remaining_bytes -= len(record)
            yield name, record


def _commit_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            commit_file(folder, entry["temporary"], entry["name"])
        yield batch.select(_MANIFEST_SCHEMA.names)


def read_warc(spark: SparkSession, folder: str, *, payloads: bool = True) -> DataFrame:
    """Read an archive committed by `write_warc` into one row per page. Each file is streamed by a single task.

    `payload_bytes` and `payload_digest` (hex SHA-1) describe the full payload, even for a revisit record, whose
    `payload` is null because it is stored with the `refers_to` page. All digests and record counts are verified,
    and corruption fails the job. Files not listed in the manifest are ignored.
    """
    folder = qualify_path(spark, folder)
    if not is_committed(spark, f"{folder}/manifest"):
        raise ValueError(f"{folder} holds no finished archive")
    manifest = spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/manifest"
    )
    schema = (
        _PAGE_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else _PAGE_SCHEMA
    )
    read = partial(_read_files, folder=folder, schema=schema)
    return manifest.repartition(get_shuffle_partitions(manifest)).mapInArrow(
        read, from_arrow_schema(schema)
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    file_system, dir_path = resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        pending, pending_bytes, count = [], 0, 0
        with file_system.open_input_stream(
            f"{dir_path}/{entry['name']}", compression="gzip"
        ) as stream:
            for count, page in enumerate(
                read_pages(io.BufferedReader(stream, 1 << 20)), start=1
            ):
                pending.append(page)
                pending_bytes += page["payload_bytes"] + _HEADER_BYTES
                if pending_bytes >= _READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pending, schema)
                    pending, pending_bytes = [], 0
        if count != entry["n_records"]:
            raise ValueError(
                f"{entry['name']} holds {count} pages, but the manifest lists {entry['n_records']}"
            )
        yield pa.RecordBatch.from_pylist(pending, schema)


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Restore pages (`page_id`, `url`, `html`) from an archive, resolving each revisit to its original's html.

    Values are returned as archived: null html is empty, and the URL is the record's target URI. Duplicates are kept.
    """
    payload_key = F.expr(
        "struct(if(record_type = 'revisit', refers_to, page_id) AS id, payload_digest)"
    )
    records = stage(
        read_warc(spark, folder).withColumn("holder", payload_key), "archived-pages"
    )
    responses, revisits = (
        records.where(F.col("record_type") == warc_type)
        for warc_type in ("response", "revisit")
    )
    revisit_counts = stage(
        revisits.groupBy("holder").agg(F.count("*").alias("n_rows")), "revisited-pages"
    )
    originals = responses.select("holder", "payload").join(
        broadcast_if_small(revisit_counts), "holder"
    )
    originals = stage(originals.dropDuplicates(["holder"]), "shared-payloads")
    resolved = skew_join_groups(
        revisits.drop("payload"), originals, "holder", spread_by="page_id"
    ).drop("n_rows")
    return responses.unionByName(resolved).select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all crawled pages to the `warc` archive, then read it back and return the record metadata."""
    folder = JobFolder.open(spark, output_dir, "archive-pages").path("warc")
    write_warc(read_corpus(spark, data_dir, "pages"), folder)
    records = read_warc(spark, folder, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
