"""64-bit fingerprints of words and byte strings, computed for whole Arrow batches.

A byte string's fingerprint is a polynomial in a fixed odd base over random
byte codes, modulo 2**64, then mixed. Different strings collide with a
probability near 2**-64, so a billion different words are told apart with a
probability above 0.97.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at a time; a longer text is handled alone.
CHUNK_BYTES = 1 << 18

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_WORD_CODES = CODES.copy()
_WORD_CODES[ord("A") : ord("Z") + 1] = CODES[ord("a") : ord("z") + 1]
_WORD_CODES[_SPACES] = 0
_powers = {BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def powers(count: int, inverse: bool = False) -> np.ndarray:
    """The first powers of the base, or of its inverse, modulo 2**64."""
    base = _INVERSE if inverse else BASE
    have = _powers[base]
    if len(have) < count:
        steps = np.full(1 << max(16, (count - 1).bit_length()), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (one to one)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def byte_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row bounds within them) of groups of whole texts; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte behind it.

    Words are runs of bytes other than space and tab to carriage return; no
    word crosses a text's bound.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_SPACES[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges + 1]
    edges = bounds[1:][bounds[1:] > 0] - 1
    stops[edges] = inside[edges + 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprints of the words of some texts, with A-Z in lower case; words per text)."""
    starts = word_spans(data, bounds)[0]
    counts = np.diff(np.searchsorted(starts, bounds))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    sums = np.add.reduceat(_WORD_CODES[data] * powers(len(data)), starts)
    return mix(sums * powers(len(data), inverse=True)[starts]), counts
