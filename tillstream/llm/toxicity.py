"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. A window's gain is the
number of bytes saved by compressing it with the toxic dictionary instead of the non-toxic one. A
document's score is derived from the number of windows whose gain reaches a calibrated threshold.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, octet_length, xxhash64

from tillstream.llm.characters import TextNormalizer
from tillstream.llm.dictionaries import (
    STRETCH_WORDS,
    THRESHOLDS,
    CompressionGainScorer,
    build_stem_index,
    train_dictionaries,
)
from tillstream.llm.frames import (
    sample_by_hash,
    prepare_skew_join_side,
    stage,
    sanitize_text,
)
from tillstream.llm.tasks import (
    iter_bounded_slices,
    cache_per_worker,
    limit_arrow_batch_size,
)

# Per-class limits on the training sample: number of labelled documents and total bytes of text.
SAMPLE_DOCUMENTS = 2000
SAMPLE_BYTES = 5 * 2**20
CUTOFF = 0.5

_FOLDS = 3
_RIDGE = 0.1
# Sign constraints: hits may only raise a score, length only lower it. Violating features are dropped.
_WEIGHT_SIGNS = np.array([0, 1, 1, 1, -1])


def _build_features(profiles: np.ndarray, threshold: int) -> np.ndarray:
    """Build features from hits at `threshold` and the next two, plus length to offset chance hits."""
    hits = profiles[:, threshold : threshold + 3]
    lengths = profiles[:, 0].clip(max=4 * STRETCH_WORDS)
    return np.column_stack(
        [np.ones(len(profiles)), np.log1p(hits), np.log1p(lengths / 100)]
    )


def _predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(features @ weights / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries, a window gain threshold and logistic regression weights."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    threshold: int
    weights: tuple[float, ...]

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null is treated as an empty string."""
        get_scorer = cache_per_worker(
            spark,
            CompressionGainScorer,
            self.toxic_dictionary,
            self.ordinary_dictionary,
        )
        threshold = self.threshold
        weights = np.array(self.weights)
        limit_arrow_batch_size(spark)

        def toxicity(texts: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for chunk in iter_bounded_slices(texts):
                profiles = get_scorer().profiles(
                    get_scorer().plain(texts[chunk].to_pylist())
                )
                scores[chunk] = _predict_probabilities(
                    _build_features(profiles, threshold), weights
                )
            return pa.array(scores)

        return arrow_udf(toxicity, "double")(sanitize_text(text))


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[list[str], np.ndarray, float]:
    """Hash-sample distinct labelled texts. Return the texts, labels and overall toxic rate."""
    any_toxic = F.max(col("toxic").cast("boolean")).alias("toxic")
    by_document = labels.filter("toxic IS NOT NULL").groupBy("doc_id")
    doc_labels = stage(by_document.agg(any_toxic), toxic=count_if("toxic"))
    toxic_rate = doc_labels.figures["toxic"] / (doc_labels.count + 1)
    text = sanitize_text("text")
    texts = docs.select("doc_id", text.alias("text"), xxhash64(text).alias("lot"))
    sizes = texts.select("doc_id", "lot", octet_length("text").alias("size"))
    labelled = (
        sizes.join(prepare_skew_join_side(doc_labels), "doc_id")
        .groupBy("lot", "size")
        .agg(any_toxic)
    )
    eligible = stage(
        labelled.filter(col("size") <= max_bytes // 8), toxic=count_if("toxic")
    )
    class_counts = {
        "toxic": eligible.figures["toxic"],
        "NOT toxic": eligible.count - eligible.figures["toxic"],
    }
    class_samples = (
        sample_by_hash(eligible.rows.filter(predicate), n, col("lot"), max_documents)
        for predicate, n in class_counts.items()
    )
    sampled_hashes = (
        reduce(DataFrame.union, class_samples)
        .withColumn(
            "filled", F.sum("size").over(Window.partitionBy("toxic").orderBy("lot"))
        )
        .filter(col("filled") <= max_bytes)
        .select("lot", "toxic")
    )
    sample = (
        texts.join(prepare_skew_join_side(sampled_hashes), "lot")
        .drop("doc_id")
        .distinct()
        .toArrow()
        .sort_by("lot")
    )
    return (
        sample["text"].to_pylist(),
        np.array(sample["toxic"].to_pylist(), bool),
        toxic_rate,
    )


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, toxic_rate: float
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with classes reweighted to `toxic_rate`; return (loss, weights)."""
    class_counts = np.bincount(is_toxic, minlength=2)
    sample_weights = (
        len(is_toxic) * np.array([1 - toxic_rate, toxic_rate]) / class_counts.clip(1)
    )[is_toxic.astype(int)]
    prior = np.zeros(features.shape[1])
    prior[0] = math.log(max(toxic_rate, 1e-6) / (1 - toxic_rate))
    weights = prior
    for _ in range(50):
        scores = _predict_probabilities(features, weights)
        gradient = features.T @ (sample_weights * (scores - is_toxic)) + _RIDGE * (
            weights - prior
        )
        hessian = features.T * (sample_weights * scores * (1 - scores)) @ features
        step = np.linalg.solve(hessian + _RIDGE * np.eye(len(prior)), gradient)
        weights = weights - step / max(1, abs(step).max())
    if (wrong_sign := weights * _WEIGHT_SIGNS < 0).any():
        return _fit_logistic_regression(features * ~wrong_sign, is_toxic, toxic_rate)
    margins = np.where(is_toxic, 1, -1) * (features @ weights)
    return sample_weights @ np.logaddexp(0, -margins), weights


def _calibrate_threshold(
    profiles: np.ndarray, is_toxic: np.ndarray, toxic_rate: float
) -> tuple[int, tuple]:
    """Return the highest threshold whose loss is within 1 of the minimum, and its weights."""
    fits = {
        x: _fit_logistic_regression(_build_features(profiles, x), is_toxic, toxic_rate)
        for x in THRESHOLDS[:-2].tolist()
    }
    min_loss = min(loss for loss, _ in fits.values())
    threshold = max(x for x, (loss, _) in fits.items() if loss <= min_loss + 1)
    return threshold, tuple(fits[threshold][1].tolist())


def fit_texts(
    texts: Sequence[str], is_toxic: np.ndarray, toxic_rate: float
) -> ToxicityModel:
    """Fit a model on a sample from a corpus whose fraction of toxic documents is `toxic_rate`.

    The threshold and weights are calibrated on out-of-fold compression gains. The final
    dictionaries are then trained on all texts.
    """
    normalizer = TextNormalizer()
    normalized = [normalizer([text])[0] for text in texts]
    stem_index = build_stem_index(normalized, is_toxic)
    profiles = np.zeros((len(normalized), len(THRESHOLDS) + 1))
    for fold in range(min(_FOLDS, len(normalized))):
        held_out = np.arange(len(normalized)) % _FOLDS == fold
        scorer = CompressionGainScorer(
            *train_dictionaries(
                normalized, stem_index, is_toxic & ~held_out, ~is_toxic & ~held_out
            )
        )
        profiles[held_out] = scorer.profiles([*compress(normalized, held_out)])
    dictionaries = train_dictionaries(normalized, stem_index, is_toxic, ~is_toxic)
    return ToxicityModel(
        *dictionaries, *_calibrate_threshold(profiles, is_toxic, toxic_rate)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on documents joined to their `toxic` labels by `doc_id`.

    Trains on untruncated texts, up to `sample_documents` and `sample_bytes` per class, skipping any
    over an eighth of `sample_bytes`. Null labels are ignored, texts are deduplicated, and label
    conflicts resolve to toxic. If there are no toxic labels, every text scores close to 0.
    """
    return fit_texts(
        *_sample_labelled_texts(docs, labels, sample_documents, sample_bytes)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if the score is at least `CUTOFF`, else 0).

    Every window is scored, regardless of text length. Null or empty text scores as having no toxic
    windows. The output has exactly one row per input row, including null or duplicate ids.
    Other columns are ignored.
    """
    scored = docs.select(
        "doc_id", model.score(docs.sparkSession, "text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= CUTOFF).cast("int"))
