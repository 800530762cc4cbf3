"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, two bits per value and four values per control byte,
lowest bits first. A lookup table maps each control byte to a mask of which of its group's 16 bytes
are stored, so both encoding and decoding are vectorized.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_EXTRA_BYTES = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS) & 3
_IS_STORED = (np.arange(4) <= _EXTRA_BYTES[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as control bytes and data bytes, zero-padding the last group."""
    padded = np.zeros(control_size(len(values)) * 4, "<u4")
    padded[: len(values)] = values
    extra_bytes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    return control, padded.view(np.uint8).compress(
        _IS_STORED.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` values from the output of ``encode``."""
    padded = np.zeros(len(control) * 16, np.uint8)
    padded[np.flatnonzero(_IS_STORED.take(control, axis=0))] = data
    return padded.view("<u4")[:count]


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return (count + 3) // 4
