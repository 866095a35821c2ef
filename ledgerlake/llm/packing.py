"""Pack tokenised documents into training sequences by best-fit decreasing."""

from __future__ import annotations

import functools
import json
import os
import string
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class OpenWindows:
    """Windows with room left, found by capacity through a segment tree."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, window: int, room: int) -> None:
        if room:
            self.windows[room].append(window)
            self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``need``, and its room."""
        node = need + self.leaves
        if not self.count[node]:
            while node & 1 or not self.count[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room


def best_fit(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """Window number and offset for each piece, longest pieces first, none longer than ``window``.

    Windows are numbered by the first piece in them, so they follow the order of the pieces.
    """
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    free, used = OpenWindows(window), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take(lengths[i])
        if found is None:
            found, used = (used, window), used + 1
        number, room = found
        places[i] = number, window - room
        free.put(number, room - lengths[i])
    numbers: dict[int, int] = {}
    return [(numbers.setdefault(number, len(numbers)), at) for number, at in places]


@functools.lru_cache(maxsize=1)
def word_tokens(spec: str, end_id: int) -> WordTokens:
    """The tokenizer of this worker process, which keeps its words from task to task."""
    return WordTokens(spec, end_id)


class WordTokens:
    """Token ids of texts, remembering those of words already seen.

    Right for tokenizers that never join characters across white space.  Where
    the tokenizer also lowers case and parts letters from punctuation, ``Word``
    and ``word,`` are looked up as ``word``, which keeps the memory small.  It
    holds ``limit`` words; frequent ones come early, so later ones are looked up anew.
    """

    def __init__(self, spec: str, end_id: int, limit: int = 100_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(spec)
        self.end, self.limit = np.uint32(end_id).tobytes(), limit
        self.known: dict[str, bytes] = {}
        self.letters = Tokenizer(self.tokenizer.model)
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(" ", "removed"), to_bytes])
        whole, parts = self._ids(self.tokenizer, ["Größe.,$&"]), self._ids(self.letters, ["größe"]) + self._ids(self.tokenizer, [".,$&"])
        suffix = json.loads(spec)["model"].get("end_of_word_suffix") or ""
        final = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if suffix and t.endswith(suffix)}
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[list(final)] = True
        every_byte = sum(len(t) == 1 + len(suffix) for t in final.values()) >= 256
        self.parts_letters = every_byte and whole[0] == b"".join(parts)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    @staticmethod
    def _ids(tokenizer, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        plain = [w for w in words if self.parts_letters and w.isalpha() and w.islower() and unicodedata.is_normalized("NFC", w)]
        other = list(words.difference(plain))
        for i in range(0, max(len(plain), len(other)), 2000):  # the tokenizer's own objects are large
            self.known.update(zip(plain[i : i + 2000], self._joined_ids(" ".join(plain[i : i + 2000])), strict=True))
            self.known.update(zip(other[i : i + 2000], self._ids(self.tokenizer, other[i : i + 2000])))

    def _joined_ids(self, text: str) -> Iterator[bytes]:
        """Ids of each word of a text of plain words, from one call of the tokenizer."""
        [found] = self.letters.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(found.ids, np.uint32)
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        data = ids.tobytes()
        return (data[start:end] for start, end in zip([0, *ends], ends))

    def _look_up(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words; a word and the punctuation after it are remembered apart."""
        cores = [w.rstrip(string.punctuation) if self.parts_letters else w for w in words]
        parts = [(c, w[len(c) :]) if c != w and c[-1:].isalpha() else (w, "") for c, w in zip(cores, words)]
        new = {p for both in parts for p in both}.difference(self.known)
        self._learn(new)
        ids = [self.known[core] + self.known[tail] for core, tail in parts]
        if len(self.known) > self.limit:
            for word in new:
                del self.known[word]
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, the end id last; NULL is empty."""
        texts = pc.fill_null(texts, "")
        folded = pc.ascii_lower(texts) if self.parts_letters else texts
        words = pc.ascii_split_whitespace(folded)
        coded = words.flatten().dictionary_encode()
        ids = self._look_up(coded.dictionary.to_pylist())
        ends = np.cumsum([0, *map(len, ids)]) // 4
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.uint32)))
        taken = lists.take(coded.indices)
        bounds = (4 * taken.offsets.to_numpy()[words.offsets.to_numpy()].astype(int)).tolist()
        data = taken.values.to_numpy().tobytes()
        found = [data[start:end] + self.end for start, end in zip(bounds, bounds[1:])]
        for special in self.special:  # lowering case could make or break one
            for i in np.flatnonzero(pc.match_substring(folded, special.lower()).to_numpy(zero_copy_only=False)):
                found[i] = self._ids(self.tokenizer, [texts[int(i)].as_py()])[0] + self.end
        return found


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    window: int = 2048,
    pool_tokens: int = 2 << 20,
    group_bytes: int = 4 << 20,
) -> DataFrame:
    """Cut documents into pieces and give each a place in a sequence of at most ``window`` tokens.

    Documents are tokenised whole and end with ``end_id``; NULL text is empty.
    Longer ones are first cut into full windows, and what remains of them is
    packed with the other pieces, the longest first, each into the fullest
    window that still takes it.  A task packs its rows in pools of about
    ``pool_tokens`` tokens, so its memory has a bound, and no shuffle is needed.
    Sequence ids follow the order of partitions and pools, and in a pool that of
    the first document in each sequence.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``, with
    ``ids`` as little-endian unsigned 32-bit integers.  Repeated rows are packed
    one by one.
    """
    longs = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([docs.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in longs], T.StructField("ids", T.BinaryType())])
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        tokens = word_tokens(spec.value, end_id)
        sequence = TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []
        held = 0

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            places = best_fit([len(p[2]) // 4 for p in pieces], window)
            for i in range(0, len(pieces), 500):
                part, where = pieces[i : i + 500], places[i : i + 500]
                ids = pa.array([p[0] for p in part], id_type)
                columns = zip(*[(p[1], len(p[2]) // 4, p[3], sequence + n, at) for p, (n, at) in zip(part, where)])
                arrays = [ids, *[pa.array(c, pa.int64()) for c in columns], pa.array([p[2] for p in part], pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)
            sequence += 1 + max(n for n, _ in places)
            pa.default_memory_pool().release_unused()

        def encoded(batch: pa.RecordBatch) -> Iterator[tuple[object, bytes]]:
            """Document ids and token ids, taking texts of about ``group_bytes`` at a time."""
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            group = np.cumsum(sizes, dtype=np.int64) // group_bytes
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                yield from zip(part.column("doc_id").to_pylist(), tokens.encode(part.column("text")))

        for batch in batches:
            id_type = batch.column("doc_id").type
            for doc, ids in encoded(batch):
                total = len(ids) // 4
                pieces += [(doc, at, ids[4 * at : 4 * (at + window)], total) for at in range(0, total, window)]
                held += total
                if held >= pool_tokens:
                    yield from placed()
                    pieces, held = [], 0
        if pieces:
            yield from placed()

    return docs.select("doc_id", "text").mapInArrow(run, schema)
