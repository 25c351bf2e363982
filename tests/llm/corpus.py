"""Small corpus tables for the tests. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rainshed.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Syllables of four synthetic languages. The `north_*` pair shares most of its syllables, as does the `south_*` pair.
SYLLABLES = {
    "north_a": "kra sto vik bru hel grim tho".split(),
    "north_b": "kra sto vik bru hel grøn sjæ".split(),
    "south_a": "la mi no pe ra ción ña".split(),
    "south_b": "la mi no pe ra ção nhe".split(),
}


def generate_text(seed, n_words: int, language: str = "north_a") -> str:
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def create_texts_df(spark, texts):
    return create_small_df(spark, enumerate(texts), "doc_id bigint, text string")


def write_table(spark, data_dir, name: str, rows, schema: str) -> str:
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_small_df(spark, rows, schema).toArrow(),
        Path(data_dir) / f"{name}.parquet",
    )
    return str(data_dir)


def read_arrow_table(data_dir, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def with_clashing_columns(df, *names: str):
    """Add columns whose names collide with an operator's temporary columns, plus one with a dot in its name."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_in_plan(df) -> None:
    assert not [
        marker
        for marker in ("Python", "Pandas", "Arrow", "ExistingRDD")
        if marker in get_executed_plan(df)
    ]
