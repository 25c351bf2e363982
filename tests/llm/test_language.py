import zlib

import numpy as np
import pyarrow as pa
import pytest

from rainshed.llm.fitting import collect_texts, sample_per_label, minimise_lbfgs
from rainshed.llm.language import (
    document_languages,
    fit_language_model,
    identify_languages,
    keep_identified,
)
from rainshed.llm.subwords import SubwordHasher
from rainshed.session import create_small_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    get_executed_plan,
    generate_text,
    read_arrow_table,
    create_texts_df,
    with_clashing_columns,
    write_table,
)

pytestmark = pytest.mark.together
LABELLED_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 40, lang), lang, None)
    for doc_id, lang in enumerate([*SYLLABLES] * 40)
]


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [(-1, "no label", None, None), (-2, "42", "x", None)]
    return fit_language_model(
        create_small_df(spark, LABELLED_DOCUMENTS + unusable_rows, DOCUMENTS_SCHEMA)
    )


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    result_pdf = (
        document_languages(spark, sample_dir)
        .toPandas()
        .merge(read_arrow_table(sample_dir, "documents").to_pandas())
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result_pdf.doc_id
    ]
    assert (
        len(result_pdf) == read_arrow_table(sample_dir, "documents").num_rows
        and result_pdf.score.between(0, 1).all()
    )
    assert (result_pdf.lang == result_pdf.lang_pred)[result_pdf.held_out].mean() > 0.98


def test_groups_related_languages_into_families_and_distinguishes_them(spark, model):
    assert model.families == [["north_a", "north_b"], ["south_a", "south_b"]]
    languages = [*SYLLABLES] * 25
    unseen_df = create_texts_df(
        spark,
        [generate_text(-i, 25, lang) for i, lang in enumerate(languages, start=1)],
    )
    assert [
        row.lang_pred for row in sorted(identify_languages(unseen_df, model).collect())
    ] == languages


def test_explicit_families_support_one_or_three_languages(spark):
    families = dict.fromkeys(["north_a", "north_b", "south_a"], "most")
    model = fit_language_model(
        create_small_df(spark, LABELLED_DOCUMENTS, DOCUMENTS_SCHEMA), families=families
    )
    assert model.families == [["north_a", "north_b", "south_a"], ["south_b"]]
    predictions = model.predict(
        pa.array([generate_text(-1, 40, lang) for lang in SYLLABLES])
    )
    assert predictions.field("lang_pred").to_pylist() == list(SYLLABLES)


def test_handles_edge_case_texts(spark, model):
    mixed_language_text = (
        generate_text(1, 150_000, "north_a")
        + " "
        + generate_text(2, 400_000, "south_b")
    )
    texts = [
        None,
        "",
        "12 + 34 = …",
        "́",
        mixed_language_text,
        generate_text(3, 30, "south_a").upper(),
        "漢字" * 700_000,
    ]
    docs_df = with_clashing_columns(
        create_texts_df(spark, texts), "score", "result", "verdict"
    )
    rows = sorted(
        identify_languages(docs_df, model)
        .select("doc_id", "lang_pred", "score", "result")
        .collect()
    )
    assert [tuple(row[1:]) for row in rows[:4]] == [("und", 0.0, "mine")] * 4
    assert [row.lang_pred for row in rows[4:6]] == ["south_b", "south_a"] and rows[
        6
    ].score < 0.3
    identified_df = keep_identified(docs_df.union(docs_df), model)
    assert identified_df.columns == docs_df.columns and sorted(
        identified_df.select("doc_id").toPandas().doc_id
    ) == [4, 4, 5, 5]
    assert keep_identified(docs_df, model, languages=["south_a"]).select(
        "doc_id"
    ).collect() == [(5,)]


def test_plan_has_one_udf_evaluation_and_no_shuffle(spark, model):
    for transform in (identify_languages, keep_identified):
        plan = get_executed_plan(transform(create_texts_df(spark, ["kra"]), model))
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = {
        doc_id
        for doc_id, *_ in LABELLED_DOCUMENTS
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    docs = [
        (doc_id, text, "secret" if doc_id in held_out_ids else lang, None)
        for doc_id, text, lang, _ in LABELLED_DOCUMENTS
    ]
    rows = document_languages(
        spark, write_table(spark, tmp_path, "documents", docs, DOCUMENTS_SCHEMA)
    ).collect()
    assert [row.lang_pred for row in sorted(rows)] == [
        lang for _, _, lang, _ in LABELLED_DOCUMENTS
    ]


@pytest.mark.parametrize(
    ("docs", "expected"),
    [
        ([], []),
        ([(1, "word", None, None)], [("und", 0.0)]),
        ([(1, "word", "only", None)], [("only", 1.0)]),
    ],
)
def test_handles_zero_or_one_language(spark, tmp_path, docs, expected):
    result_df = document_languages(
        spark, write_table(spark, tmp_path, "documents", docs, DOCUMENTS_SCHEMA)
    )
    assert result_df.select("lang_pred", "score").collect() == expected


def test_training_sample_respects_size_limits(spark):
    rows = [
        (i, "rare" if i % 500 == 0 else "common", f"{i:020}") for i in range(3000)
    ] + [(-1, "long", "x" * 9999)]
    sample_df = sample_per_label(
        create_small_df(spark, rows, "id bigint, label string, text string"), 90, seed=1
    )
    assert dict(sample_df.groupBy("label").count().collect()) == {
        "common": 30,
        "rare": 6,
        "long": 1,
    }
    texts, labels = collect_texts(sample_df, 600)
    assert (
        labels == ["common"] * 10 + ["long"] + ["rare"] * 6
        and sum(map(len, texts.to_pylist())) <= 600
    )


def test_subword_bags_count_ngrams_per_word():
    bags = SubwordHasher(shortest=2, longest=3, bits=20).bags(
        pa.array(["Ab, ab", "a-b", None, "?"])
    )
    assert bags.sizes.tolist() == [10, 6, 0, 0]
    assert [len(set(buckets)) for buckets in bags.buckets_by_text()] == [5, 6, 0, 0]
    weights = np.random.default_rng(1).normal(size=1 << 20)
    output_grads = np.arange(4.0)
    assert bags.gradient(output_grads, len(weights)) @ weights == pytest.approx(
        bags.means(weights[None])[0] @ output_grads
    )


def test_lbfgs_minimises_rosenbrock_function():
    def rosenbrock(x, y):
        return ((1 - x) ** 2 + 10 * (y - x * x) ** 2).sum(), [
            2 * (x - 1) - 40 * x * (y - x * x),
            20 * (y - x * x),
        ]

    assert np.concatenate(
        minimise_lbfgs(rosenbrock, [np.zeros(1), np.zeros(1)], 100)
    ) == pytest.approx([1, 1], abs=1e-4)
