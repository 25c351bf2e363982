"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on character n-grams.
Each within-family SVM is trained on only two languages, so its weights focus on the features that separate them.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.llm.fitting import (
    collect_texts,
    sample_per_label,
    dot_product,
    minimise_lbfgs,
)
from rainshed.llm.frames import pack_row, read_corpus, unpack_row, with_struct_fields
from rainshed.llm.model_files import load_arrays, save_arrays
from rainshed.llm.subwords import Bags, ChunkedBag, SubwordHasher

UNDETERMINED = "und"
_SUBWORD_HASHER = SubwordHasher(shortest=1, longest=4, bits=16)
_NUM_BUCKETS = 1 << _SUBWORD_HASHER.bits
_MODEL_KIND = f"language model on {_SUBWORD_HASHER}"
_L2_PENALTY = 1e-5
_MAX_ITERATIONS = 40
# Scales an SVM margin to log-odds, so that a margin of 1 gives a probability of 95%.
_LOGIT_SCALE = 3.0


@dataclass(frozen=True)
class Contest:
    """One-vs-one classifier with a linear SVM per class pair. A positive margin favours the pair's first class."""

    classes: int
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[pa.Array]) -> "Contest":
        pair_weights = [
            _fit_linear_svm(positives, negatives)
            for positives, negatives in combinations(examples, 2)
        ]
        return cls(
            len(examples), np.array(pair_weights, np.float32).reshape(-1, _NUM_BUCKETS)
        )

    def decide(self, bags: Bags | ChunkedBag) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-voted class and that class's minimum pairwise probability, which also breaks ties."""
        probs = (1 + np.tanh(bags.means(self.weights) * _LOGIT_SCALE / 2)) / 2
        votes = np.zeros((self.classes, probs.shape[1]))
        min_probs = np.ones((self.classes, probs.shape[1]))
        for pair, positive_prob in zip(
            combinations(range(self.classes), 2), probs, strict=True
        ):
            for class_idx, prob in zip(
                pair, (positive_prob, 1 - positive_prob), strict=True
            ):
                votes[class_idx] += prob > 0.5
                min_probs[class_idx] = np.minimum(min_probs[class_idx], prob)
        predicted = np.argmax(votes + min_probs / 2, axis=0)
        return predicted, min_probs[predicted, np.arange(len(predicted))]


def _fit_linear_svm(positives: pa.Array, negatives: pa.Array) -> np.ndarray:
    """Fit a linear SVM by minimising the class-balanced squared hinge loss with an L2 penalty.

    The features are relative frequencies that sum to 1, so the weights absorb the intercept.
    """
    bags = _SUBWORD_HASHER.bags(pa.concat_arrays([positives, negatives]))
    counts = [len(positives), len(negatives)]
    labels = np.repeat([1.0, -1.0], counts)
    sample_weights = np.repeat(0.5 / np.array(counts), counts)

    def objective(weights: np.ndarray) -> tuple[float, list[np.ndarray]]:
        slack = np.maximum(1 - labels * bags.means(weights[None])[0], 0)
        gradient = (
            bags.gradient(-2 * sample_weights * slack * labels, _NUM_BUCKETS)
            + 2 * _L2_PENALTY * weights
        )
        return dot_product(sample_weights, slack**2) + _L2_PENALTY * dot_product(
            weights, weights
        ), [gradient]

    return minimise_lbfgs(objective, [np.zeros(_NUM_BUCKETS)], _MAX_ITERATIONS)[0]


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with one classifier `between` families and one `within` each family."""

    families: list[list[str]]
    between: Contest
    within: list[Contest]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for rows, bags in _SUBWORD_HASHER.batches(texts) if self.families else ():
            family_ids, family_probs = self.between.decide(bags)
            for family_id in np.unique(family_ids):
                mask = family_ids == family_id
                classifier = self.within[family_id]
                # Filtering to one family's texts costs about as much as running one SVM on the whole batch.
                lang_ids, lang_probs = classifier.decide(
                    bags
                    if mask.all() or classifier.classes < 3
                    else bags.of_texts(mask)
                )
                predictions[rows][mask] = np.array(self.families[family_id], object)[
                    lang_ids[mask]
                ]
                scores[rows][mask] = (family_probs * lang_probs)[mask]
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )

    def verdict(self, text: str) -> Column:
        """Return a struct column of `lang_pred` and `score` for the given text column."""

        @F.arrow_udf("lang_pred string, score double")
        def predict_udf(texts: pa.Array) -> pa.Array:
            return self.predict(texts)

        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        return F.when(has_letter(text), predict_udf(F.make_valid_utf8(text))).otherwise(
            undetermined
        )

    def save(self, spark: SparkSession, path: str) -> None:
        within = {
            f"within_{family_id}": classifier.weights
            for family_id, classifier in enumerate(self.within)
        }
        save_arrays(
            spark,
            path,
            _MODEL_KIND,
            families=json.dumps(self.families),
            between=self.between.weights,
            **within,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        arrays = load_arrays(spark, path, _MODEL_KIND)
        families = json.loads(arrays["families"].item())
        within = [
            Contest(len(family), arrays[f"within_{family_id}"])
            for family_id, family in enumerate(families)
        ]
        return cls(families, Contest(len(families), arrays["between"]), within)


def has_letter(text: str) -> Column:
    return F.col(text).rlike(r"\p{L}")


def fit_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    id_column: str = "doc_id",
    families: Mapping[str, str] | None = None,
    max_rows: int = 8000,
    max_bytes: int = 3_000_000,
    seed: int = 42,
) -> LanguageModel:
    """Fit a model on a seeded sample of at most `max_rows` texts and `max_bytes`, split evenly across languages.

    `families` maps languages to family names, and each unmapped language forms its own family. If it is None,
    languages are clustered by n-gram similarity. Rows with a null language or no letters in their text
    are ignored. If no rows remain, the model predicts `und` for every text.
    """
    valid_df = docs.filter(has_letter(text))
    labelled_df = valid_df.select(
        id_column, F.col(language).cast("string"), F.make_valid_utf8(text)
    )
    texts, labels = collect_texts(
        sample_per_label(labelled_df.toDF("id", "label", "text"), max_rows, seed),
        max_bytes,
    )
    examples = {
        lang: texts.filter([label == lang for label in labels])
        for lang in sorted(set(labels))
    }
    groups = (
        _cluster_languages(examples)
        if families is None
        else _group_by_family(examples, families)
    )
    return LanguageModel(
        groups,
        Contest.fit(
            [pa.concat_arrays([examples[lang] for lang in group]) for group in groups]
        ),
        [Contest.fit([examples[lang] for lang in group]) for group in groups],
    )


def _group_by_family(
    examples: Mapping[str, pa.Array], families: Mapping[str, str]
) -> list[list[str]]:
    groups: dict[tuple[bool, str], list[str]] = {}
    for lang in examples:
        groups.setdefault((lang in families, families.get(lang, lang)), []).append(lang)
    return list(groups.values())


def _cluster_languages(examples: Mapping[str, pa.Array]) -> list[list[str]]:
    """Group n languages into sqrt(n) families by agglomerative clustering, to minimise SVM evaluations per text.

    Family size is capped at twice the average, since the number of SVMs grows quadratically with it.
    """
    profiles = [
        _SUBWORD_HASHER.bags(texts).gradient(
            np.ones(len(texts)) / len(texts), _NUM_BUCKETS
        )
        for texts in examples.values()
    ]
    sqrt_profiles = np.sqrt(np.reshape(profiles, (-1, _NUM_BUCKETS)))
    similarity = sqrt_profiles @ sqrt_profiles.T
    languages = list(examples)
    clusters = [[i] for i in range(len(languages))]
    num_families = round(math.sqrt(len(languages)))
    while len(clusters) > num_families:
        pairs = (
            (a, b)
            for a, b in combinations(clusters, 2)
            if len(a + b) * num_families <= 2 * len(languages)
        )
        first, second = max(pairs, key=lambda pair: similarity[np.ix_(*pair)].mean())
        first += second
        clusters.remove(second)
    return [[languages[i] for i in sorted(cluster)] for cluster in clusters]


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, based only on each row's full text. Does not shuffle.

    Null texts and texts without letters get `und` with score 0. A text with no informative n-grams gets the first
    language, with a score of at most 0.5 unless the model has only one language. Duplicate rows are preserved,
    empty input gives empty output, and existing `lang_pred` and `score` columns are overwritten.
    """
    return with_struct_fields(docs, model.verdict(text))


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    min_score: float = 0.3,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Filter to rows whose language is identified, scores at least `min_score`, and is in `languages` if given.

    Rows are returned unchanged. A probability of 0.5 in both stages scores 0.25, so the default threshold
    rejects texts in languages the model was not trained on.
    """
    lang_pred = F.col("verdict.lang_pred")
    score = F.col("verdict.score")
    is_allowed = (
        lang_pred != UNDETERMINED if languages is None else lang_pred.isin(*languages)
    )
    return unpack_row(
        pack_row(docs, verdict=model.verdict(text)).filter(
            is_allowed & (score >= min_score)
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% marked `held_out` from training."""
    docs = read_corpus(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(CAST(doc_id AS STRING)) % 4 = 2 AS held_out"
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
