"""64-bit hashes of the words of many texts at once, without making Python strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
SEGMENT_BYTES = 1 << 20

_random = np.random.default_rng(20240607)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
for _upper in range(ord("A"), ord("Z") + 1):
    _BYTE_VALUE[_upper] = _BYTE_VALUE[_upper + 32]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BYTE_VALUE[_IS_SPACE] = 0
_PLACE_VALUE = _random.integers(1, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts, null texts being empty."""
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        kind = np.int32
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, starts


def _segment_words(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of adjoining texts, and the number of words before each text."""
    solid = ~_IS_SPACE[raw]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = starts[:-1][starts[:-1] < len(raw)]
    begins[inner] = solid[inner]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    lengths = np.diff(np.append(at, len(raw)))
    place = np.arange(at[0], len(raw)) - np.repeat(at, lengths)
    values = _BYTE_VALUE[raw[at[0] :]] * _PLACE_VALUE[place & 0xFFFF]
    return mix(np.add.reduceat(values, at - at[0])), np.searchsorted(at, starts)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all white-space separated words, A-Z as a-z, and each text's first index among them.

    The words of text i are ``hashes[first[i]:first[i + 1]]``. White space is
    the six ASCII characters in ``SPACES``.
    """
    raw, starts = text_bytes(texts)
    hashes, firsts, total, i = [], [np.zeros(1, np.int64)], 0, 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + SEGMENT_BYTES, "right")) - 1)
        found, first = _segment_words(raw[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
        hashes.append(found)
        firsts.append(first[1:] + total)
        total += len(found)
        i = j
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.concatenate(firsts)
