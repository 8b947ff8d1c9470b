"""Sets of word shingles, and signatures under which similar sets meet."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTES_AT_ONCE = 1 << 20


def _odd(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts that lie end to end, and how many words lie before each text's end."""
    inside = ~_SPACE[text]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts_of_texts = np.concatenate([[0], ends[:-1]])
    starts_of_texts = starts_of_texts[starts_of_texts < len(text)]
    first[starts_of_texts] = inside[starts_of_texts]
    places = np.flatnonzero(first)
    if not len(places):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    letters = _LOWER[text[inside]].astype(np.uint64) + np.uint64(1)
    starts = np.cumsum(inside)[places] - 1
    lengths = np.diff(np.append(starts, len(letters)))
    powers = np.cumprod(np.full(lengths.max(), _odd(1, 1)[0]))
    within = np.arange(len(letters)) - np.repeat(starts, lengths)
    words = np.add.reduceat(letters * powers[within], starts)
    return mix(words + lengths.astype(np.uint64)), np.searchsorted(places, ends)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    Words are runs of characters other than space, tab and line ends, with
    A-Z in lower case.  A text of fewer than ``width`` words has its whole
    sequence as its one shingle; a null text and one without words have none.
    """
    weights = _odd(width + 1, 2)
    sets: list[np.ndarray] = []
    rows = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
    start = 0
    while start < len(rows):
        stop, size = start + 1, len(rows[start])
        while stop < len(rows) and size + len(rows[stop]) <= _BYTES_AT_ONCE:
            size += len(rows[stop])
            stop += 1
        part = rows[start:stop]
        words, ends = word_hashes(np.frombuffer(b"".join(part), np.uint8), np.cumsum([len(x) for x in part]))
        n = len(words) - width + 1
        shingles = mix(sum(words[i:i + n] * weights[i] for i in range(width))) if n > 0 else words[:0]
        for a, b in zip(np.concatenate([[0], ends[:-1]]), ends):
            if b - a >= width:
                sets.append(np.unique(shingles[a:b - width + 1]))
            elif b > a:
                sets.append(mix((words[a:b] * weights[:b - a]).sum(keepdims=True) + weights[width:] * np.uint64(b - a)))
            else:
                sets.append(words[:0])
        start = stop
    return sets


def signatures(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band, made of ``rows`` minima of the set under random orders.

    Two sets of similarity s have an equal key in a band with probability
    s ** rows.
    """
    factors = _odd(bands * rows, 3)[:, None]
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[None, start:start + 4096] * factors).min(axis=1))
    keys = (mix(least).reshape(bands, rows) * _odd(rows, 4)).sum(axis=1)
    return mix(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)
