"""Word shingling, one-permutation MinHash signatures and LSH banding.

The shingle hash range is split into bins, and a signature stores the minimum hash in each (Li, Owen
and Zhang, 2012). An empty bin copies the value of the first non-empty bin in its own pseudorandom
probe sequence, which is the same for all texts. This is the optimal densification of Shrivastava
(2017): the probability that two signatures match in a bin equals the sets' Jaccard similarity.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

from dialgraph.llm.hashing import combine_hashes
from dialgraph.llm.slabs import pieces


def shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of a text's word shingles, in ascending order.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words yields one shingle, and a text with no words yields none.
    """
    token_lists = (piece.encode().lower().split() for _, piece in pieces(text))
    word_hashes = np.concatenate(
        [
            np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64)
            for tokens in token_lists
        ]
    )
    shingles = word_hashes[: max(1, len(word_hashes) - shingle_words + 1)]
    for offset in range(1, min(shingle_words, len(word_hashes))):
        shingles = combine_hashes(
            shingles, word_hashes[offset : offset + len(shingles)]
        )
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def compute_signatures(shingle_sets: Sequence[np.ndarray], num_bins: int) -> np.ndarray:
    """Compute a densified signature of ``num_bins`` hashes per set; empty sets get all zeros."""
    bin_edges = np.arange(num_bins, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // num_bins
    )
    min_hashes = np.zeros((len(shingle_sets), num_bins), np.uint64)
    offsets = np.zeros((len(shingle_sets), num_bins + 1), np.int64)
    for row, shingles in enumerate(shingle_sets):
        if len(shingles):
            offsets[row, :-1], offsets[row, -1] = shingles.searchsorted(bin_edges), len(
                shingles
            )
            min_hashes[row] = shingles.take(offsets[row, :-1], mode="clip")
    return _densify(min_hashes, np.diff(offsets) > 0)


def band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Return an LSH bucket key per signature and band. Different bands do not share buckets."""
    keys = np.arange(signatures.shape[1] // band_rows, dtype=np.uint64)
    for row in range(band_rows):
        keys = combine_hashes(keys, signatures[:, row::band_rows])
    return keys


def _densify(min_hashes: np.ndarray, is_non_empty: np.ndarray) -> np.ndarray:
    all_bins = np.arange(min_hashes.shape[1], dtype=np.uint64)
    rows, empty_bins = np.nonzero(
        ~is_non_empty & is_non_empty.any(axis=1, keepdims=True)
    )
    for attempt in count(1):
        if not len(rows):
            return min_hashes
        probed_bins = (
            combine_hashes(all_bins, np.uint64(attempt)) % len(all_bins)
        ).astype(np.int64)[empty_bins]
        hits = is_non_empty[rows, probed_bins]
        min_hashes[rows[hits], empty_bins[hits]] = min_hashes[
            rows[hits], probed_bins[hits]
        ]
        rows, empty_bins = rows[~hits], empty_bins[~hits]
