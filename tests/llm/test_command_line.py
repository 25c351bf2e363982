import numpy as np
import pandas as pd

from rainshed import __main__ as command_line
from rainshed.llm.__main__ import JOBS
from tests.llm.corpus import DOCUMENTS_SCHEMA, write_table


def test_runs_corpus_job_by_name_with_settings(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    data_dir = write_table(
        spark,
        tmp_path,
        "documents",
        [(1, "a b", None, "x"), (2, "c d", None, "y")],
        DOCUMENTS_SCHEMA,
    )
    command_line.main(
        [
            "source_mix",
            data_dir,
            "--output",
            f"{tmp_path}/out",
            "--set",
            "pattern=[3, 1]",
        ],
        JOBS,
    )
    assert pd.read_parquet(tmp_path / "out/source_mix").sort_values(
        "doc_id"
    ).taken.tolist() == [3, 1]


def test_indexes_token_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    np.array([5, 6, 0, 0, 7], "<u4").tofile(tmp_path / "tokens.bin")
    settings = ["--set", "separator=0", "--set", "dtype=<u4"]
    command_line.main(
        [
            "token_file_documents",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
            *settings,
        ],
        JOBS,
    )
    assert list(
        pd.read_parquet(tmp_path / "out/token_file_documents")
        .sort_values("doc_no")
        .n_tokens
    ) == [2, 0, 1]
