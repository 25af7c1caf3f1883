"""Hashing the words of many texts at once with NumPy.

A word is a maximal run of word bytes of the UTF-8 text; which bytes count is a table of 256
flags, so a text is never decoded or split into Python strings.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C17)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_byte = np.arange(256)
#: Words between blanks: everything but space and the control characters 9 to 13.
NOT_BLANK = ~((_byte == 32) | ((_byte >= 9) & (_byte <= 13)))
#: Words of letters and digits; bytes from 128 on belong to characters outside ASCII.
LETTERS_AND_DIGITS = (
    ((_byte >= 48) & (_byte <= 57)) | ((_byte >= 65) & (_byte <= 90)) | ((_byte >= 97) & (_byte <= 122)) | (_byte >= 128)
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection on uint64)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


#: A random value for each byte, the same for a capital letter A-Z and its small one.
_BYTE_VALUES = mix(np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint64) + np.uint64(1))
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES)
        _powers[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b, np.uint64)])) for b in (_BASE, _INVERSE)]
    return _powers[0], _powers[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in one array, and where each text starts (one more entry than texts)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data is not None and ends[-1] > ends[0] else np.zeros(0, np.uint8)
    return flat, ends - ends[0]


def chunks(bounds: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes each; a longer text is a range of its own."""
    i, n = 0, len(bounds) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        yield i, j
        i = j


def word_hashes(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the words of ``texts``, lower-casing A-Z, in chunks of texts.

    Yields (index of the chunk's first text, hashes of its words in order, where each text's words
    start in them, with one entry more than texts).  A null text has no words.
    """
    flat, bounds = text_bytes(texts)
    for lo, hi in chunks(bounds):
        raw, starts_at = flat[bounds[lo] : bounds[hi]], bounds[lo:hi] - bounds[lo]
        n = len(raw)
        if n == 0:
            yield lo, np.zeros(0, np.uint64), np.zeros(hi - lo + 1, np.int64)
            continue
        inside = word_bytes[raw]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edge = starts_at[starts_at < n]
        first[edge] = inside[edge]
        edge = edge[edge > 0] - 1
        last[edge] = inside[edge]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = _power_tables(n)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[raw] * power[:n])])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
        yield lo, hashes, np.append(np.searchsorted(starts, starts_at), len(starts))


def hash_text(text: str, word_bytes: np.ndarray) -> np.ndarray:
    """The word hashes of one text."""
    return np.concatenate([h for _, h, _ in word_hashes(pa.array([text]), word_bytes)])


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(count, length, np.uint64)
    for i in range(length):
        out = (out ^ words[i : i + count]) * _BASE
        out ^= out >> np.uint64(31)
    return mix(out)
