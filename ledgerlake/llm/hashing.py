"""Vectorised 64-bit hashes of words and word shingles inside Arrow batches.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased on request.
All arithmetic is modulo 2**64 on NumPy arrays, so a value depends only on the
word's bytes: it is the same in every task, executor and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(256)) | np.uint64(1)


def _powers(n: int) -> np.ndarray:
    base = np.full(n, 0x5851F42D4C957F2D, dtype=np.uint64)
    base[0] = 1
    return np.cumprod(base, dtype=np.uint64)


def text_slices(column: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``max_bytes``.

    Yields the first row, the UTF-8 bytes and the texts' offsets in them, so
    that working arrays stay small however large the batch is.  A longer text
    forms a run of its own.  NULL counts as empty.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        end = min(end, n)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def prefix_hashes(
    data: np.ndarray, offsets: np.ndarray, prefixes: tuple[int, ...] = (), lower: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's first word (one more entry than texts).

    The first row holds the words' own hashes; each further row the hashes of
    their first so many bytes, or of the whole word where it is shorter.
    """
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1]
    cuts = cuts[cuts < len(data)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros((1 + len(prefixes), 0), np.uint64), first
    letters = _LOWER[data[inside]] if lower else data[inside]
    begin = np.flatnonzero(begins[inside])
    length = np.diff(np.append(begin, len(letters)))
    place = np.arange(len(letters)) - np.repeat(begin, length)
    size = 1 << int(length.max()).bit_length()
    terms = _BYTE[letters] * _powers(size)[place]
    rows = [mix(np.add.reduceat(terms, begin) + length.astype(np.uint64))]
    for p in prefixes:
        rows.append(mix(np.add.reduceat(terms * (place < p), begin) + np.minimum(length, p).astype(np.uint64)))
    return np.stack(rows), first


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's first word (one more entry than texts)."""
    hashes, first = prefix_hashes(data, offsets, lower=lower)
    return hashes[0], first


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles of ``words`` words.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    hashes, first = word_hashes(data, offsets)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for weight, i in zip(_BYTE, range(words)):
        rolled += hashes[i : i + len(rolled)] * weight
    rolled = mix(rolled)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(rolled[a : b - words + 1]))
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole ^ h)
            sets.append(mix(whole + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
