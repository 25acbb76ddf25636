"""Toxicity classification based on compression distance.

One zstandard dictionary is trained per class (toxic and non-toxic). Each text window is compressed
with both and flagged as toxic if the toxic dictionary saves enough bytes. That threshold, and the
mapping from toxic window count to probability, are calibrated on out-of-fold predictions.

Most of a toxic text is benign, so two steps reduce noise in the compressed size difference. Words
are encoded as fixed-width codes, so every match is a whole word or stem and has equal weight. Each
dictionary is also trained only on the words that discriminate its class from the other.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fundspark.llm.batches import make_row_udf
from fundspark.llm.terms import Terms
from fundspark.llm.training import (
    Calibration,
    Examples,
    SampleLimit,
    calibrate,
    predict_out_of_fold,
    sample_examples,
)

_STEM_LENGTH = 5
_BYTES_PER_WORD = 16
_WINDOW_BYTES = 32 * _BYTES_PER_WORD
_DICTIONARY_BYTES = 32_768
_MIN_TRAINING_SAMPLES = 16
# A code is discriminative if it is this many times as frequent in one class as in the other.
# Repeats within a text count up to a cap, which matters when labels are scarce. A code that appears
# in only one text is never discriminative.
_MIN_LIFT = 30
_MAX_OCCURRENCES_PER_TEXT = 8
_MIN_TEXTS = 2
_VOTES_PER_TEXT = 8
# Candidate thresholds, in bytes saved per window.
_THRESHOLDS = np.arange(1, 13)
# zstandard stores a block uncompressed unless it shrinks enough, which would hide a single match.
_PADDING = bytes(64)

Dictionaries = tuple[bytes, bytes]


def _encode_words(text: str | None) -> np.ndarray:
    """Encode each word as two 8-byte codes: its stem (shared by inflections) and the full word."""
    words = Terms(text)
    return (
        np.column_stack([~words.hashes(_STEM_LENGTH), words.hashes()])
        .ravel()
        .view(np.int64)
    )


def _count_codes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct codes and their capped occurrence counts."""
    codes, counts = np.unique(text, return_counts=True)
    return codes, np.minimum(counts, _MAX_OCCURRENCES_PER_TEXT)


def _build_discriminative_samples(
    examples: Examples,
) -> tuple[list[bytes], list[bytes]]:
    """Return the non-toxic and toxic texts, each reduced to its most discriminative codes."""
    vocabulary, doc_freq = np.unique(
        np.concatenate(
            [
                np.empty(0, np.int64),
                *(_count_codes(text)[0] for text in examples.features),
            ]
        ),
        return_counts=True,
    )
    totals = np.zeros((2, len(vocabulary)), np.int32)
    texts_by_label = ([], [])
    for (codes, counts), label in zip(
        map(_count_codes, examples.features), examples.labels
    ):
        ids = vocabulary.searchsorted(codes).astype(np.int32)
        totals[label, ids] += counts
        texts_by_label[label].append(ids)

    def compute_frequencies(label: int) -> np.ndarray:
        # Smooth with one pseudocount, split by class size, so rare codes don't look discriminative.
        return totals[label] / max(len(texts_by_label[label]), 1) + 1 / max(
            len(examples.labels), 1
        )

    def build_samples(label: int) -> list[bytes]:
        lift = compute_frequencies(label) / compute_frequencies(1 - label)
        is_discriminative = (doc_freq >= _MIN_TEXTS) & (lift >= _MIN_LIFT)
        candidates = (ids[is_discriminative[ids]] for ids in texts_by_label[label])
        top_ids = (
            ids[np.argsort(-lift[ids], kind="stable")[:_VOTES_PER_TEXT]]
            for ids in candidates
        )
        return [vocabulary[ids].tobytes() for ids in top_ids if len(ids)]

    return build_samples(0), build_samples(1)


def _train_dictionary(samples: list[bytes]) -> bytes:
    if len(samples) < _MIN_TRAINING_SAMPLES:
        # Too few samples for the trainer, and few enough to include them all.
        return b"".join(samples) + _PADDING
    trained = zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=64, d=8, split_point=1.0
    )
    return trained.as_bytes() + _PADDING


def _train_dictionaries(examples: Examples) -> Dictionaries:
    non_toxic, toxic = map(_train_dictionary, _build_discriminative_samples(examples))
    return non_toxic, toxic


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    # Use raw content only: differences between the two classes' entropy tables would be noise.
    raw_dict = zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    # Codes are random bytes, so entropy coding gains nothing. Setting target_length disables it.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=5,
        hash_log=17,
        window_log=17,
    )
    raw_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=raw_dict, compression_params=params
    ).compress


def _count_windows(
    dictionaries: Dictionaries, texts: Iterable[np.ndarray]
) -> np.ndarray:
    """Return one row per text: its total window count, then the count meeting each threshold."""
    compress_non_toxic, compress_toxic = map(_make_compressor, dictionaries)

    def count_text_windows(codes: np.ndarray) -> np.ndarray:
        encoded = codes.tobytes()
        starts = range(0, len(encoded), _WINDOW_BYTES)
        windows = (
            encoded[start : start + _WINDOW_BYTES] + _PADDING for start in starts
        )
        savings = np.array(
            [len(compress_non_toxic(w)) - len(compress_toxic(w)) for w in windows], int
        )
        return np.append(len(savings), (savings[:, None] >= _THRESHOLDS).sum(axis=0))

    return np.array(list(map(count_text_windows, texts))).reshape(
        -1, len(_THRESHOLDS) + 1
    )


def _build_calibration_features(counts: np.ndarray, min_saving: int) -> np.ndarray:
    """Return log-scaled toxic and total window counts.

    The total is included because long texts contain some toxic-looking windows by chance.
    """
    return np.log1p(counts[:, [min_saving, 0]])


@dataclass(frozen=True)
class ToxicityModel:
    """Non-toxic and toxic dictionaries, the bytes a toxic window must save, and the calibration."""

    dictionaries: Dictionaries
    min_saving: int
    calibration: Calibration

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        counts = _count_windows(self.dictionaries, map(_encode_words, texts))
        return self.calibration.probability(
            _build_calibration_features(counts, self.min_saving)
        )


def _fit(examples: Examples) -> ToxicityModel:
    counts = predict_out_of_fold(examples, _train_dictionaries, _count_windows)
    calibrations = {
        threshold: calibrate(
            _build_calibration_features(counts, threshold), examples.labels
        )
        for threshold in _THRESHOLDS.tolist()
    }
    min_saving = min(calibrations, key=lambda threshold: calibrations[threshold].loss)
    return ToxicityModel(
        _train_dictionaries(examples), min_saving, calibrations[min_saving]
    )


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, *, bound: SampleLimit = SampleLimit()
) -> ToxicityModel:
    """Train a model on a sample of the labelled `(doc_id, text)` rows, limited by `bound`.

    `labels` has columns `(doc_id, label)`, where 1 means toxic. With no valid labels, every score
    is 0.5. If only one class is present, every text is classified as that class.
    """
    codes = make_row_udf(_encode_words, pa.list_(pa.int64()))("text")
    return _fit(sample_examples(documents, labels, codes, bound))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `toxicity`, the probability from 0 to 1 that a row's full `text` is toxic.

    The score depends only on the text, and all rows are preserved. Null and empty texts are scored
    as having no toxic windows.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(text.as_py() for text in texts))

    return documents.withColumn("toxicity", arrow_udf(score_batch, "double")("text"))
