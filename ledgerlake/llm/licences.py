"""Find licence notices through the rare words they hold and where these stand.

A scan of all texts counts in how many documents each word of the known notices
occurs.  The rarest words of every notice form a small index of postings
``(notice, position)``.  In a text, each indexed word then names the places
where a notice could begin; places on which several rare words agree are
compared with the notice word by word, and its mandatory phrases decide.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.hashing import text_slices
from ledgerlake.llm.licence_texts import NOTICES, PHRASES
from ledgerlake.llm.words import Words

Notice = tuple[str, str, list[str]]
FOUND = "array<struct<label:string,word:long,share:double>>"


def _sums(text: str) -> np.ndarray:
    """CRC-32 of the words of a notice or phrase, all of which are ASCII."""
    return np.array([zlib.crc32(w.encode()) for w in re.findall(r"[0-9a-z]+", text.lower())], np.uint32)


def _places(sums: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` stand one after the other in ``sums``."""
    at = np.flatnonzero(sums[: max(0, len(sums) - len(phrase) + 1)] == phrase[0])
    for i, word in enumerate(phrase[1:], 1):
        at = at[sums[at + i] == word]
    return at


def document_frequencies(docs: DataFrame, notices: list[Notice]) -> dict[int, int]:
    """In how many documents each word of the notices occurs, by the word's CRC-32."""
    vocabulary = np.unique(np.concatenate([_sums(text) for _, text, _ in notices]))
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                words = Words(data, offsets)
                at, which = _look_up(words.sums, vocabulary)
                text = np.searchsorted(words.first, at, side="right")
                found += np.bincount(np.unique(text * size + which) % size, minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.astype(np.int64)), pa.array(found)], names=["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return dict.fromkeys(vocabulary.tolist(), 0) | {r.word: r.n for r in counts.collect()}  # one row per notice word


def _look_up(sums: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of known words in ``sums`` and their places in the sorted ``known``."""
    maybe = np.zeros(1 << 16, bool)
    maybe[known & np.uint32(0xFFFF)] = True
    at = np.flatnonzero(maybe[sums & np.uint32(0xFFFF)])
    place = np.minimum(np.searchsorted(known, sums[at]), len(known) - 1)
    same = known[place] == sums[at]
    return at[same], place[same]


class NoticeIndex(NamedTuple):
    """Postings of rare words, sorted by word, and what the notices hold."""

    words: np.ndarray
    notice: np.ndarray
    position: np.ndarray
    needed: np.ndarray
    texts: list[np.ndarray]
    mandatory: list[np.ndarray]


def build_index(notices: list[Notice], frequencies: dict[int, int], rare: int) -> NoticeIndex:
    """Index the ``rare`` least frequent words of each notice; half of them must agree on a place."""
    postings, needed, mandatory = [], [], []
    texts = [_sums(text) for _, text, _ in notices]
    for i, (words, (label, _, phrases)) in enumerate(zip(texts, notices)):
        chosen = sorted(set(words.tolist()), key=lambda w: (frequencies[w], w))[:rare]
        postings += [(w, i, at) for at, w in enumerate(words.tolist()) if w in chosen]
        needed.append((len(chosen) + 1) // 2)
        fixed = np.zeros(len(words), bool)
        for phrase in map(_sums, phrases):
            places = _places(words, phrase)
            if not len(places):
                raise ValueError(f"the notice of {label} lacks a mandatory phrase")
            fixed[places[0] : places[0] + len(phrase)] = True
        mandatory.append(fixed)
    word, notice, position = (np.array(c) for c in zip(*sorted(postings)))
    return NoticeIndex(word.astype(np.uint32), notice, position, np.array(needed), texts, mandatory)


def find_notices(words: Words, index: NoticeIndex, min_share: float) -> list[tuple[int, int, int, float]]:
    """``(text, notice, first word, share of words in place)`` of every notice found in a run of texts."""
    keys, first_posting, n_postings = np.unique(index.words, return_index=True, return_counts=True)
    hits, which = _look_up(words.sums, keys)
    repeats = n_postings[which]
    posting = np.repeat(first_posting[which], repeats) + np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    hits = np.repeat(hits, repeats)
    text = np.searchsorted(words.first, hits, side="right") - 1
    begins, notice = hits - index.position[posting], index.notice[posting]
    inside = begins >= words.first[text]
    span = len(words.sums) + 1
    starts, agreeing = np.unique((notice * span + begins)[inside], return_counts=True)
    starts = starts[agreeing >= index.needed[starts // span]]
    found = []
    for n in np.unique(starts // span).tolist():
        begin = starts[starts // span == n] % span
        text = np.searchsorted(words.first, begin, side="right") - 1
        fits = begin + len(index.texts[n]) <= words.first[text + 1]
        begin, text = begin[fits], text[fits]
        share, whole = np.zeros(len(begin)), np.ones(len(begin), bool)
        for i, (word, fixed) in enumerate(zip(index.texts[n], index.mandatory[n])):
            same = words.sums[begin + i] == word
            share += same
            whole &= same | (not fixed)
        share /= len(index.texts[n])
        good = whole & (share >= min_share)
        found += zip(text[good].tolist(), [n] * int(good.sum()), (begin - words.first[text])[good].tolist(), share[good].tolist())
    return found


def scan_licences(
    docs: DataFrame,
    notices: list[Notice] = NOTICES,
    phrases: dict[str, str] = PHRASES,
    rare_words: int = 8,
    min_share: float = 0.8,
) -> DataFrame:
    """Licence phrases and notices in the whole text of every document.

    Returns ``doc_id, n_words, phrases, notices``; the last two are arrays of
    ``label, word, share``: the licence, the first word's number from 0, and the
    share of the words that are as in the notice.  NULL and empty texts have no
    words and no licence; repeated rows are scanned one by one; an empty table
    stays empty.
    """
    index = build_index(notices, document_frequencies(docs, notices), rare_words)
    short = [(_sums(phrase), label) for phrase, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64())]))
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                words, texts = Words(data, offsets), len(offsets) - 1
                named, noticed = [[] for _ in range(texts)], [[] for _ in range(texts)]
                for phrase, label in short:
                    at = _places(words.sums, phrase)
                    text = np.searchsorted(words.first, at, side="right") - 1
                    whole = at + len(phrase) <= words.first[text + 1]
                    for i, begin in zip(text[whole].tolist(), (at - words.first[text])[whole].tolist()):
                        named[i].append((label, begin, 1.0))
                for i, n, begin, share in find_notices(words, index, min_share):
                    noticed[i].append((notices[n][0], begin, share))
                columns = [batch.column(0).slice(row, texts), pa.array(np.diff(words.first)), pa.array(named, kind), pa.array(noticed, kind)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "phrases", "notices"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, n_words long, phrases {FOUND}, notices {FOUND}")
