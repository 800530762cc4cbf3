"""Sequence hashing that combines the 64-bit hashes of the elements."""

import numpy as np

# SplitMix64 multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the hash of the next element. The result is order-sensitive."""
    mixed = prefix_hashes * _GOLDEN_GAMMA + next_hashes
    mixed = (mixed ^ (mixed >> 30)) * _MIX_MULTIPLIER_1
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIER_2
    return mixed ^ (mixed >> 31)
