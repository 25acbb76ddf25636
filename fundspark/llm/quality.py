"""Text quality classification with a naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features, scaled by their log-count ratio between
high- and low-quality texts. A linear hinge-loss model is fitted to these vectors by dual coordinate
descent (Hsieh et al., 2008). Scoring takes one pass over the corpus, with no shuffle.

Besides word unigrams and bigrams, the features include word-shape n-grams that capture case,
digits, punctuation and repetition. These generalize to vocabulary and languages not in the sample.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from fundspark.llm.batches import make_row_udf
from fundspark.llm.text import as_bytes, rolling_hashes, hash_tokens
from fundspark.llm.training import (
    Calibration,
    Examples,
    SampleLimit,
    calibrate,
    predict_out_of_fold,
    sample_examples,
)

# Words and shapes hash into separate feature spaces of 2**20 buckets each.
_HASH_BITS = 20
_NUM_FEATURES = 2 << _HASH_BITS
_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2, 3, 4)
_MAX_EPOCHS = 30
_TOLERANCE = 0.05

_NON_ASCII = bytes(range(0x80, 0x100))
_CHARACTER_CLASSES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + _NON_ASCII,
    b"A" * 26 + b"0" * 10 + b"a" * (26 + len(_NON_ASCII)),
)


def _extract_word_shapes(text: bytes) -> list[bytes]:
    """Map each word to its character classes, collapsing repeats: `Hello!!` becomes `Aa!`."""
    classes = np.frombuffer(b" " + text.translate(_CHARACTER_CLASSES), np.uint8)
    return classes[1:][classes[1:] != classes[:-1]].tobytes().split()


def _extract_ngram_features(text: bytes) -> np.ndarray:
    """Return the distinct feature indices of a text's word and shape n-grams."""
    words = hash_tokens(text.split())
    shapes = hash_tokens(_extract_word_shapes(text))
    # Use a reserved shape for a word that repeats the previous word.
    shapes[1:][words[1:] == words[:-1]] = 1
    hashed = [
        rolling_hashes(words, n) >> 64 - _HASH_BITS for n in _WORD_NGRAM_SIZES
    ] + [
        rolling_hashes(shapes, n) >> 64 - _HASH_BITS | 1 << _HASH_BITS
        for n in _SHAPE_NGRAM_SIZES
    ]
    features = np.sort(np.concatenate(hashed).astype(np.int32))
    return features[np.diff(features, prepend=-1) > 0]


def log_count_ratios(examples: Examples, size: int) -> np.ndarray:
    """Compute each feature's log ratio of smoothed document frequency in class 1 to class 0."""

    def log_frequency(label: int) -> np.ndarray:
        features = examples.where(examples.labels == label).features
        counts = np.bincount(
            np.concatenate([np.empty(0, np.int32), *features]), minlength=size
        )
        # Use the same smoothing term for both classes, so unseen features are neutral.
        return np.log(counts / max(len(features), 1) + 2 / max(len(examples.labels), 1))

    return log_frequency(1) - log_frequency(0)


def fit_linear_svm(
    examples: Examples, values: list[np.ndarray], size: int, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimize half their squared norm plus `cost` times hinge loss.

    `values` holds each example's feature values. Each step solves the dual problem for one example.
    """
    weights, bias = np.zeros(size), 0.0
    signs = (2 * examples.labels - 1).tolist()
    hessian_diag = [float(vector @ vector) + 1 for vector in values]
    duals = [0.0] * len(signs)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(signs)).tolist():
            features, sign = examples.features[i], signs[i]
            gradient = sign * (weights.take(features) @ values[i] + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[features] += step * sign * values[i]
                bias += step * sign
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights, bias


def _scale_features(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Weight binary features by their ratios, then L2-normalize so long texts don't dominate."""
    vector = ratios.take(features)
    return vector / (np.sqrt(vector @ vector) or 1)


@dataclass(frozen=True)
class _Separator:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, examples: Examples, cost: float) -> "_Separator":
        ratios = log_count_ratios(examples, _NUM_FEATURES).astype(np.float32)
        values = [_scale_features(ratios, features) for features in examples.features]
        weights, bias = fit_linear_svm(examples, values, _NUM_FEATURES, cost)
        return cls(ratios, weights.astype(np.float32), bias)

    def margins(self, feature_sets: Iterable[np.ndarray]) -> np.ndarray:
        dot_products = [
            self.weights.take(idx) @ _scale_features(self.ratios, idx)
            for idx in feature_sets
        ]
        return np.array(dot_products, float).reshape(-1, 1) + self.bias


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier with a fixed size of 16 MB."""

    separator: _Separator
    calibration: Calibration

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 encoded text is high quality."""
        return self.calibration.probability(
            self.separator.margins(map(_extract_ngram_features, texts))
        )


def _fit(examples: Examples, cost: float) -> QualityModel:
    fit = partial(_Separator.fit, cost=cost)
    margins = predict_out_of_fold(examples, fit, _Separator.margins)
    return QualityModel(fit(examples), calibrate(margins, examples.labels))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    cost: float = 1.0,
    bound: SampleLimit = SampleLimit(),
) -> QualityModel:
    """Train on a sample of the labelled `(doc_id, text)` rows, with its size limited by `bound`.

    `labels` has columns `(doc_id, label)`, where 1 means high quality. With no valid labels every
    score is 0.5. If only one class is present, every text is predicted as that class.
    """
    ngrams = make_row_udf(_extract_ngram_features, pa.list_(pa.int32()))(
        as_bytes("text")
    )
    return _fit(sample_examples(documents, labels, ngrams, bound), cost)


def _quality_score(model: QualityModel) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(text.as_py() for text in texts))

    return arrow_udf(score, "double")(as_bytes("text"))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `quality` column with the probability that each row's full `text` is high quality.

    Any existing `quality` column is replaced and no rows are dropped. The score depends only on the
    text. Null or empty text has no n-grams, so it is scored from the model's bias alone.
    """
    return documents.withColumn("quality", _quality_score(model))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_quality: float
) -> DataFrame:
    """Keep the rows that score at least `min_quality`, leaving their columns unchanged."""
    return documents.filter(_quality_score(model) >= min_quality)
