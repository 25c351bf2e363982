"""fastText-style toxicity classifier on subword embeddings (after Joulin, Grave, Bojanowski and Mikolov, 2017).

A text is represented by the mean of its character n-gram embeddings, which a linear softmax layer maps to
the probability of being toxic. The embeddings and the softmax layer are trained jointly. A misspelling unseen
in training still shares most of its n-grams, and therefore their embeddings, with the intended word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.llm.fitting import (
    collect_texts,
    sample_per_label,
    dot_product,
    minimise_lbfgs,
    softmax,
)
from rainshed.llm.frames import pack_row, read_corpus, unpack_row
from rainshed.llm.model_files import load_arrays, save_arrays
from rainshed.llm.subwords import Bags, SubwordHasher

THRESHOLD = 0.7
_SUBWORD_HASHER = SubwordHasher(shortest=3, longest=6, bits=21)
_NUM_BUCKETS = 1 << _SUBWORD_HASHER.bits
_MODEL_KIND = f"toxicity model on {_SUBWORD_HASHER}"
_EMBEDDING_DIM = 8
_L2_PENALTY = 2e-3
_MAX_ITERATIONS = 80
# A few percent of its words can make a text toxic, so their embeddings must be scaled up to shift the mean.
_GAIN = 300.0
# The G-test critical value at p = 0.01, and the pseudocount that smooths the ratios of rare n-grams.
_SIGNIFICANT, _PRIOR_TEXTS = 6.63, 8


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram `embeddings` for `buckets` (zero for all other buckets) and a softmax layer over (clean, toxic)."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        # The output layer is linear, so it can be applied to the embeddings before they are averaged.
        tables = np.zeros((2, _NUM_BUCKETS), np.float32)
        scores = np.empty(len(texts))
        tables[:, self.buckets] = self.output @ self.embeddings.T
        for rows, bags in _SUBWORD_HASHER.batches(texts):
            scores[rows] = softmax(bags.means(tables) + self.bias, axis=0)[1]
        return scores

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, _MODEL_KIND, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls(**load_arrays(spark, path, _MODEL_KIND))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    text: str = "text",
    label: str = "toxic",
    id_column: str = "doc_id",
    max_rows: int = 8000,
    max_bytes: int = 6_000_000,
    seed: int = 42,
) -> ToxicityModel:
    """Fit on a seeded sample of at most `max_rows` labelled texts and `max_bytes`, with half of each limit per class.

    Classes are weighted equally, so scores do not depend on class imbalance. Labels other than 0 and 1, labels
    without a matching document, and null or empty texts are ignored; duplicates count once. If either class
    has no examples, every text gets the same score: the toxic fraction with add-one smoothing.
    """
    valid_labels = (
        labels.select(id_column, F.col(label).try_cast("int"))
        .toDF("id", "label")
        .filter("label IN (0, 1)")
    )
    sampled_labels = F.broadcast(sample_per_label(valid_labels, max_rows, seed))
    candidates = docs.select(id_column, F.make_valid_utf8(text)).toDF("id", "text")
    texts, classes = collect_texts(candidates.join(sampled_labels, "id"), max_bytes)
    return _train(_SUBWORD_HASHER.bags(texts), np.array(classes, np.intp), seed)


def _train(bags: Bags, classes: np.ndarray, seed: int) -> ToxicityModel:
    """Minimise the cross-entropy plus an L2 penalty that is weaker for more discriminative n-grams."""
    counts = np.bincount(classes, minlength=2)
    rng = np.random.default_rng(seed)
    if not counts.all():
        return ToxicityModel(
            np.zeros(0, np.intp),
            np.zeros((0, 1)),
            np.zeros((2, 1)),
            np.log(counts[:, None] + 1.0),
        )
    buckets, log_ratios = _select_toxic_ngrams(bags, classes)
    bags, scale = bags.only(buckets), _GAIN * log_ratios[:, None]
    targets = np.eye(2)[:, classes]
    sample_weights = 0.5 / counts[classes]

    def objective(
        raw_embeddings: np.ndarray, output: np.ndarray, bias: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        probs = softmax(bags.means(output @ (scale * raw_embeddings).T) + bias, axis=0)
        grad_logits = sample_weights * (probs - targets)
        grad_tables = np.array(
            [bags.gradient(grad, len(buckets)) for grad in grad_logits]
        )
        penalty = _L2_PENALTY * (
            dot_product(raw_embeddings, raw_embeddings) + dot_product(output, output)
        )
        return penalty - dot_product(sample_weights * targets, np.log(probs + 1e-30)), [
            scale * (grad_tables.T @ output) + 2 * _L2_PENALTY * raw_embeddings,
            grad_tables @ (scale * raw_embeddings) + 2 * _L2_PENALTY * output,
            grad_logits.sum(axis=1, keepdims=True),
        ]

    init_params = [
        np.zeros((len(buckets), _EMBEDDING_DIM)),
        rng.normal(0, 0.5, (2, _EMBEDDING_DIM)),
        np.zeros((2, 1)),
    ]
    raw_embeddings, output, bias = minimise_lbfgs(
        objective, init_params, _MAX_ITERATIONS
    )
    return ToxicityModel(buckets, scale * raw_embeddings, output, bias)


def _select_toxic_ngrams(
    bags: Bags, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets significantly overrepresented in toxic texts, and their log-ratios (Wang and Manning, 2012).

    Without feature selection, thousands of harmless n-grams would dominate the few informative ones in the mean.
    """
    doc_freq = np.zeros((2, _NUM_BUCKETS), np.int32)
    for buckets, label in zip(bags.buckets_by_text(), classes, strict=True):
        doc_freq[label, buckets] += 1
    buckets = np.flatnonzero(doc_freq[1])
    class_shares = (doc_freq.sum(axis=1, keepdims=True) + 1) / (doc_freq.sum() + 2)
    doc_freq = doc_freq[:, buckets]
    g_statistic = 2 * (
        doc_freq
        * np.log(np.maximum(doc_freq, 1) / (doc_freq.sum(axis=0) * class_shares))
    ).sum(axis=0)
    clean_rate, toxic_rate = doc_freq / class_shares + _PRIOR_TEXTS
    selected = (g_statistic > _SIGNIFICANT) & (toxic_rate > clean_rate)
    return buckets[selected], np.log(toxic_rate / clean_rate)[selected]


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a `score` from 0 to 1 for each full text, and `predicted`, which is 1 if the score is at least `threshold`.

    Requires no shuffle. Null, empty or letterless texts score the same as texts with no toxic n-grams. Duplicate
    rows are kept, empty input gives empty output, and existing `score` and `predicted` columns are overwritten.
    """

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    scored = pack_row(docs, score=toxicity(F.make_valid_utf8(text)))
    return unpack_row(
        scored.withColumn("predicted", (F.col("score") >= threshold).cast("int")),
        "score",
        "predicted",
    )


def document_toxicity(
    spark: SparkSession, data_dir: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Score every document. One third of the documents are marked `held_out` and excluded from training."""
    held_out = F.expr("crc32(CAST(doc_id AS STRING)) % 3 = 1")
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model, threshold=threshold)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
