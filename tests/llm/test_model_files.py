import pyarrow as pa
import pytest
from numpy.random import default_rng

from rainshed.llm.language import LanguageModel, fit_language_model
from rainshed.llm.neighbours import VectorIndex, build_index, search
from rainshed.llm.toxicity import ToxicityModel, fit_toxicity_model
from rainshed.session import create_small_df
from rainshed.sources.storage import temporary_staging
from tests.llm.corpus import DOCUMENTS_SCHEMA, SYLLABLES, generate_text, create_texts_df

pytestmark = pytest.mark.together


@pytest.mark.parametrize("languages", [0, 1, 3])
def test_language_model_round_trip_preserves_predictions(spark, tmp_path, languages):
    rows = [
        (doc_id, generate_text(doc_id, 30, lang), lang, None)
        for doc_id, lang in enumerate([*SYLLABLES][:languages] * 10)
    ]
    model = fit_language_model(create_small_df(spark, rows, DOCUMENTS_SCHEMA))
    path = str(tmp_path / "model.npz")
    model.save(spark, path)
    unseen_texts = pa.array([generate_text(-1, 20, lang) for lang in SYLLABLES])
    assert LanguageModel.load(spark, path).predict(unseen_texts) == model.predict(
        unseen_texts
    )


def test_toxicity_model_round_trips_and_rejects_overwrite_and_wrong_model_type(
    spark, tmp_path
):
    # "blockhead" is a stand-in for toxic language in this test.
    texts = [
        generate_text(doc_id, 30) + " blockhead" * (doc_id % 2) for doc_id in range(40)
    ]
    labels_df = create_small_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(40)],
        "doc_id bigint, toxic int",
    )
    model = fit_toxicity_model(create_texts_df(spark, texts), labels_df)
    path = str(tmp_path / "model.npz")
    model.save(spark, path)
    scores = ToxicityModel.load(spark, path).scores(pa.array(texts))
    assert (
        list(scores) == list(model.scores(pa.array(texts)))
        and scores[0] < 0.5 < scores[1]
    )
    with pytest.raises(ValueError, match="exists already"):
        model.save(spark, path)
    with pytest.raises(ValueError, match="holds a toxicity model"):
        LanguageModel.load(spark, path)


def test_saved_index_is_usable_after_staging_cleanup(spark, tmp_path):
    rows = enumerate(default_rng(0).normal(size=(200, 8)).tolist())
    vectors_df = create_small_df(spark, rows, "id bigint, vector array<double>")
    with temporary_staging(spark):
        index = build_index(vectors_df, partitions=4)
        index.save(str(tmp_path))
        expected = sorted(search(index, vectors_df, 3, probes=2).collect())
    assert (
        sorted(
            search(
                VectorIndex.load(spark, str(tmp_path)), vectors_df, 3, probes=2
            ).collect()
        )
        == expected
    )
