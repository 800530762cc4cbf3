"""Compression-based text quality classifier.

One Zstandard dictionary is trained per class (good and bad). The bytes that the good dictionary
saves over the bad one, per byte of text, are converted to a probability by Platt scaling.
"""

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, exp

from dialgraph.llm.rows import (
    pack_row,
    text_or_empty,
    deterministic_uniform,
    unpack_row,
)
from dialgraph.llm.sampling import (
    SampleSize,
    count_by_label,
    sample_per_label,
    limit_sample_size,
)
from dialgraph.llm.tasks import make_batch_udf

SAMPLE_SIZE = SampleSize(texts=2000, text_bytes=8 * 2**20)

# Texts are compressed in frames, since a long text would soon serve as its own dictionary.
_FRAME_BYTES = 2048
_LEVEL = 3
_DICTIONARY_BYTES = (1024, 112 * 1024)
_NUM_FOLDS = 4
# Smoothing term added to each length to shrink the noisy savings of very short texts towards 0.
_PRIOR_BYTES = 16


@dataclass(frozen=True)
class CompressionDictionaries:
    bad: bytes
    good: bytes

    def savings(self, texts: list[str]) -> np.ndarray:
        """Return the fraction of each text's bytes that the good dictionary saves over the bad one."""
        compress_bad = _make_compressor(self.bad).compress
        compress_good = _make_compressor(self.good).compress
        return np.array(
            [
                sum(
                    len(compress_bad(frame)) - len(compress_good(frame))
                    for frame in _split_frames(data)
                )
                / (len(data) + _PRIOR_BYTES)
                for data in map(str.encode, texts)
            ]
        )


@dataclass(frozen=True)
class QualityModel:
    dictionaries: CompressionDictionaries
    slope: float
    intercept: float


def fit_quality(
    docs: DataFrame, labels: DataFrame, size: SampleSize = SAMPLE_SIZE
) -> QualityModel:
    """Fit on a sample of at most ``size`` per class; ``labels`` has ``doc_id`` and ``quality``.

    Platt scaling is fitted on out-of-fold savings, with classes reweighted to their original
    proportions. Labels other than 0 and 1, and labels with no matching document, are ignored. If
    either class has no texts, the model always predicts the smoothed prior of class 1.
    """
    valid_labels = labels.select("doc_id", col("quality").alias("label")).filter(
        "label IN (0, 1)"
    )
    valid_labels = valid_labels.distinct().join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    counts = count_by_label(valid_labels)
    sampled_labels = sample_per_label(
        valid_labels, counts, deterministic_uniform("doc_id"), size.texts
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = sorted(
        limit_sample_size(examples, size).collect(), key=lambda row: row.place
    )
    bad_texts, good_texts = (
        [row.text for row in sample if row.label == label] for label in (0, 1)
    )
    prior_odds = (counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)
    if not (bad_texts and good_texts):
        return QualityModel(
            CompressionDictionaries(b"", b""), 0.0, float(np.log(prior_odds))
        )
    return QualityModel(
        _train_dictionaries(bad_texts, good_texts),
        *_fit_platt_scaling(
            *_compute_out_of_fold_savings(bad_texts, good_texts), prior_odds
        )
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``saving`` and ``score``, the probability that the text is good, without a shuffle.

    The score depends only on the text. Null or empty text is scored with a saving of zero. Long
    texts are scored in full, and duplicate rows get equal scores. All columns are preserved, except
    that existing ``saving`` and ``score`` columns are overwritten. Empty input produces empty output.
    """
    savings_udf = make_batch_udf(
        docs.sparkSession, model.dictionaries.savings, "DOUBLE"
    )
    log_odds = col("saving") * model.slope + model.intercept
    packed = pack_row(docs, saving=savings_udf(text_or_empty()))
    return unpack_row(packed, saving=col("saving"), score=1 / (1 + exp(-log_odds)))


def _split_frames(data: bytes) -> list[bytes]:
    return [
        data[start : start + _FRAME_BYTES]
        for start in range(0, len(data), _FRAME_BYTES)
    ]


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level=_LEVEL, dict_data=zstd_dict, write_dict_id=False
    )


def _train_dictionaries(
    bad_texts: list[str], good_texts: list[str]
) -> CompressionDictionaries:
    """Train one dictionary per class, both sized for the smaller class to avoid a size bias."""
    class_frames = [
        [frame for text in texts for frame in _split_frames(text.encode())]
        for texts in (bad_texts, good_texts)
    ]
    size = int(
        np.clip(
            min(sum(map(len, frames)) for frames in class_frames) // 4,
            *_DICTIONARY_BYTES
        )
    )
    return CompressionDictionaries(
        *(_train_dictionary(frames, size) for frames in class_frames)
    )


def _train_dictionary(frames: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, frames, k=256, d=6, level=_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to the raw text as the dictionary.
        return b"".join(frames)[-size:]


def _compute_out_of_fold_savings(
    bad_texts: list[str], good_texts: list[str]
) -> list[np.ndarray]:
    fold_savings = []
    for fold in range(_NUM_FOLDS):
        train_texts = (
            [text for i, text in enumerate(texts) if i % _NUM_FOLDS != fold]
            for texts in (bad_texts, good_texts)
        )
        dictionaries = _train_dictionaries(*train_texts)
        fold_savings.append(
            [
                dictionaries.savings(texts[fold::_NUM_FOLDS])
                for texts in (bad_texts, good_texts)
            ]
        )
    return [np.concatenate(savings) for savings in zip(*fold_savings)]


def _fit_platt_scaling(
    bad_savings: np.ndarray, good_savings: np.ndarray, prior_odds: float
) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method, using the smoothed targets of Platt (1999)."""
    class_sizes = [len(bad_savings), len(good_savings)]
    savings = np.concatenate([bad_savings, good_savings])
    scale = savings.std() or 1.0
    features = np.column_stack([savings / scale, np.ones_like(savings)])
    targets = np.repeat(
        [1 / (len(bad_savings) + 2), 1 - 1 / (len(good_savings) + 2)], class_sizes
    )
    weights = np.repeat(
        [1 / len(bad_savings), prior_odds / len(good_savings)], class_sizes
    )

    def loss(coefs: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    coefs = np.zeros(2)
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - probs)))
        coefs = min((coefs + step / 2**halvings for halvings in range(10)), key=loss)
    return float(coefs[0] / scale), float(coefs[1])
