"""Build training shards from raw documents: `python corpus_pipeline.py DATA_DIR OUTPUT_DIR`.

Each stage reads the output of the previous stage and is written to Parquet before the next one
starts. All stages except the last preserve the input schema. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.llm.decontamination import find_overlaps, remove_contaminated_documents
from rainshed.llm.frames import pack_row, read_corpus, unpack_row
from rainshed.llm.language import fit_language_model, has_letter, keep_identified
from rainshed.llm.mixing import mix_sources, cyclic_weights, word_count
from rainshed.llm.sharding import assign_shards, stored_bytes
from rainshed.llm.simhash import keep_one_per_group, near_duplicate_groups
from rainshed.session import build_session
from rainshed.sources.storage import (
    JobFolder,
    is_committed,
    temporary_staging,
    write_table,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on `lang` and drop texts that are null, have no letters or match no known language.

    Unlabelled documents are classified too. If no document has a `lang`, all texts containing a letter are kept.
    """
    model = fit_language_model(docs)
    return (
        keep_identified(docs, model)
        if model.families
        else docs.filter(has_letter("text"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash of 3-word shingles, keeping the row with the smallest id in each group.

    Groups are connected components of hashes within Hamming distance 3. Null texts and texts with no words
    form a single group.
    """
    return keep_one_per_group(docs, near_duplicate_groups(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 13-grams from `benchmark` cover at least 5% of the words. Null texts are kept."""
    return remove_contaminated_documents(
        docs, find_overlaps(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents (up to 3x) so per-source word counts match the weights 1, 2, 3, 1, ...

    Repeated documents keep their id. A null source is ordered last, and documents with no words are never sampled.
    """
    packed = pack_row(docs, doc_id="doc_id", source="source", words=word_count("text"))
    return unpack_row(
        mix_sources(packed, cyclic_weights(docs), size="words").whole_documents()
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and `slot` across 16 shards of similar byte size, shuffled by text hash."""
    return assign_shards(docs, 16, key=F.xxhash64("text"), size=stored_bytes("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. A rerun with the same output directory resumes after the last committed stage.

    Each stage's staging tables are deleted as soon as its output is written.
    """
    job_folder = JobFolder.open(spark, output_dir, "corpus-pipeline")
    job_folder.pin_settings(data_dir=sf_dir, stages=[name for name, _ in STAGES])
    docs = read_corpus(spark, sf_dir, "documents")
    for name, transform in STAGES:
        if not is_committed(spark, job_folder.path(name)):
            with temporary_staging(spark):
                write_table(transform(spark, docs, sf_dir), job_folder.path(name))
        docs = spark.read.parquet(job_folder.path(name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="the folder that gets one table per stage")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output_dir).groupBy(
        "shard"
    ).count().orderBy("shard").show()


if __name__ == "__main__":
    main()
