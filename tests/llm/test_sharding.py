import random
import zlib
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rainshed.llm.sharding import assign_shards, document_shards, write_shards
from rainshed.llm.splitters import choose_splitters
from rainshed.session import create_small_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_no_python_in_plan,
    read_arrow_table,
    with_clashing_columns,
    write_table,
)

pytestmark = pytest.mark.together
RECORDS_SCHEMA = "doc_id bigint, name string, weight bigint"


def assert_contiguous_slots(sharded_pdf) -> None:
    for _, slots in sharded_pdf.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_document_shards_are_balanced_and_include_checksums(spark, sample_dir):
    result_df = document_shards(spark, sample_dir)
    assert_no_python_in_plan(result_df)
    result_pdf = result_df.toPandas().merge(
        read_arrow_table(sample_dir, "documents").to_pandas(), on="doc_id", how="outer"
    )
    assert result_pdf["size"].tolist() == [
        len(text.encode()) + 1 for text in result_pdf.text
    ]
    assert result_pdf.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in result_pdf.text
    ]
    shard_sizes = result_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(16))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= result_pdf["size"].max()
    stats_by_text = result_pdf.groupby("text").agg(
        size=("size", "sum"), shards=("shard", "nunique")
    )
    assert (
        stats_by_text.shards[stats_by_text["size"] <= result_pdf["size"].max()] == 1
    ).all()
    assert_contiguous_slots(result_pdf)


def test_splits_hot_key_across_shards_and_preserves_sort_order(spark):
    rng = random.Random(1)
    records = [
        (
            doc_id,
            f"{rng.getrandbits(30):x}z" if doc_id % 3 else "hot",
            rng.randint(1, 99),
        )
        for doc_id in range(30_000)
    ]
    records_df = create_small_df(spark, records, RECORDS_SCHEMA)
    result_pdf, repartitioned_pdf = (
        assign_shards(input_df, 7, key="name", size="weight")
        .toPandas()
        .sort_values(["shard", "slot"], ignore_index=True)
        for input_df in (records_df, records_df.repartition(5))
    )
    assert result_pdf.equals(repartitioned_pdf)
    assert list(zip(result_pdf.name, result_pdf.doc_id, strict=True)) == sorted(
        (name, doc_id) for doc_id, name, _ in records
    )
    shard_sizes = result_pdf.groupby("shard").weight.sum()
    assert (
        len(shard_sizes) == 7
        and (shard_sizes / shard_sizes.mean()).between(0.96, 1.04).all()
    )
    assert_contiguous_slots(result_pdf)


def test_range_sizes_stay_bounded_with_many_zero_size_rows(spark):
    start = datetime(2024, 1, 1)
    records = [
        (start + timedelta(microseconds=i % 2 * i), i, i % 2 * 400)
        for i in range(20_000)
    ]
    records_df = create_small_df(
        spark, records, "key timestamp_ntz, tie bigint, size bigint"
    )
    splitters, range_sizes_df = choose_splitters(records_df, 50)
    actual_sizes = (
        records_df.groupBy(splitters.range_of_row())
        .agg(F.count("*"), F.sum("size"))
        .collect()
    )
    assert sorted(map(tuple, actual_sizes)) == sorted(
        map(tuple, range_sizes_df.collect())
    )
    assert max(size for *_, size in actual_sizes) <= 2 * 4_000_000 / 50
    assert max(count for _, count, _ in actual_sizes) < 20_000 / 3


def test_handles_nulls_duplicates_and_column_name_collisions(spark, tmp_path):
    records = [
        (None, None, None),
        (1, None, 5),
        (2, "a", -3),
        *[(3, "b", 10)] * 3,
        (4, "c", 10**12),
        (None, "d", 1),
    ]
    records_df = with_clashing_columns(
        create_small_df(spark, records, RECORDS_SCHEMA),
        "key",
        "range",
        "row",
        "size",
        "Shard",
    )
    sharded_df = assign_shards(records_df, 4, key="name", size="weight")
    assert sharded_df.columns == [
        "doc_id",
        "name",
        "weight",
        "key",
        "range",
        "row",
        "size",
        "a.b",
        "shard",
        "slot",
    ]
    write_shards(sharded_df, str(tmp_path / "shards"))
    result_pdf = spark.read.parquet(str(tmp_path / "shards")).toPandas()
    assert (
        len(result_pdf) == len(records)
        and set(result_pdf["size"]) == {"mine"}
        and result_pdf.shard.between(0, 3).all()
    )
    assert result_pdf[result_pdf.doc_id == 3].shard.nunique() == 1
    assert_contiguous_slots(result_pdf)


def test_null_and_empty_texts_have_size_one(spark, tmp_path):
    data_dir = write_table(
        spark,
        tmp_path,
        "documents",
        [(1, None, None, None), (2, "", "en", "web")],
        DOCUMENTS_SCHEMA,
    )
    rows = (
        document_shards(spark, data_dir)
        .select("doc_id", "size", "text_crc32", "law", "grown_shard")
        .collect()
    )
    assert sorted(map(tuple, rows)) == [
        (1, 1, 0, "bytes", None),
        (2, 1, 0, "bytes", None),
    ]


def test_handles_empty_input_and_rejects_zero_shards(spark):
    empty_df = create_small_df(spark, [], RECORDS_SCHEMA)
    assert assign_shards(empty_df, 3, key="name", size="weight").collect() == []
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(empty_df, 0, key="name", size="weight")
