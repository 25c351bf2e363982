"""Command-line entry point: `python -m rainshed.llm JOB DATA_DIR [--output DIR] [--set NAME=VALUE ...]`."""

from rainshed.__main__ import main
from rainshed.llm import (
    decontamination,
    html_text,
    language,
    mixing,
    neighbours,
    sharding,
    simhash,
    token_counts,
    toxicity,
    warc,
)

JOBS = {
    job.__name__: job
    for job in (
        warc.archive_pages,
        html_text.page_texts,
        language.document_languages,
        toxicity.document_toxicity,
        simhash.near_duplicates,
        decontamination.benchmark_contamination,
        neighbours.nearest_embeddings,
        mixing.source_mix,
        sharding.document_shards,
        token_counts.token_file_documents,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS, program="rainshed.llm")
