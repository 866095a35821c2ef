"""Words of letters and digits inside Arrow batches, each known by its CRC-32.

A word is a run of ASCII letters and digits and of any characters beyond ASCII;
A-Z are lower-cased.  All work is on NumPy arrays over the texts' UTF-8 bytes.
"""

from __future__ import annotations

import zlib

import numpy as np

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[128:] = True
for _first, _last in ("09", "az"):
    _IN_WORD[ord(_first) : ord(_last) + 1] = True

#: The change that one byte makes to a CRC-32 register.
_STEP = np.array([zlib.crc32(bytes([b ^ 255])) for b in range(256)], np.uint32) ^ np.uint32(0xFF000000)
#: Words are summed byte by byte side by side up to this length; the rest of longer ones by zlib.
_SIDE_BY_SIDE = 48


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of each span of bytes, or of the bytes summed up in ``before`` followed by it."""
    lengths = ends - starts
    order = np.argsort(-np.minimum(lengths, _SIDE_BY_SIDE).astype(np.int8), kind="stable")
    register = np.full(len(starts), 0xFFFFFFFF, np.uint32) if before is None else ~before[order]
    at, reach = starts[order], np.cumsum(np.bincount(np.minimum(lengths, _SIDE_BY_SIDE), minlength=_SIDE_BY_SIDE + 1)[::-1])[::-1]
    for i, n in enumerate(reach[1:].tolist()):
        if not n:
            break
        part = register[:n]
        register[:n] = _STEP[(part ^ data[at[:n] + i]) & np.uint32(255)] ^ (part >> np.uint32(8))
    sums = np.empty(len(starts), np.uint32)
    sums[order] = ~register
    for i in np.flatnonzero(lengths > _SIDE_BY_SIDE).tolist():
        sums[i] = zlib.crc32(data[starts[i] + _SIDE_BY_SIDE : ends[i]].tobytes(), int(sums[i]))
    return sums


class Words:
    """The words of a run of texts: their CRC-32 in order, and each text's first word (one more entry than texts)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = _LOWER[data]
        inside = _IN_WORD[self.data]
        edges = inside.copy()
        edges[1:] &= ~inside[:-1]
        cuts = offsets[1:-1]
        cuts = cuts[cuts < len(data)]
        edges[cuts] = inside[cuts]
        self.starts = np.flatnonzero(edges)
        edges[:-1] = inside[:-1] & (~inside[1:] | edges[1:])
        edges[-1:] = inside[-1:]
        self.ends = np.flatnonzero(edges) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.sums = crc32(self.data, self.starts, self.ends)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """CRC-32 of each word, a space and the next word of its text; and each text's first pair."""
        last = np.zeros(len(self.starts) + 1, bool)
        last[self.first[1:] - 1] = True  # an empty run marks a word that ends the text before it
        left = np.flatnonzero(~last[:-1])
        register = ~self.sums[left]
        spaced = ~(_STEP[(register ^ np.uint32(32)) & np.uint32(255)] ^ (register >> np.uint32(8)))
        sums = crc32(self.data, self.starts[left + 1], self.ends[left + 1], spaced)
        return sums, np.searchsorted(left, self.first)
