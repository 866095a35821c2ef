"""Documents drawn for their likeness to target texts, against a plain version of the same draw."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import importance, queries
from ledgerlake.llm.radix_sort import with_places
from ledgerlake.llm.words import Words
from tests.llm.rows import prose
from tests.llm.tables import corpus, rows, write_tables


def _features(text: str | None) -> tuple[list[str], list[int]]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return words, [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def _expected(texts: list[str | None], target: list[str]) -> list[tuple]:
    features = [_features(t) for t in texts]
    corpus_n, target_n = Counter(b for _, f in features for b in f), Counter(b for t in target for b in _features(t)[1])
    all_n, all_t = corpus_n.total() + 10_000, target_n.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((target_n[b] + 1) * all_n / ((corpus_n[b] + 1) * all_t)))
    found, long_enough = [], []
    for i, (words, buckets) in enumerate(features):
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        share = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        found.append([i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None])
        long_enough += [found[-1]] if len(words) >= 20 else []
    long_enough.sort(key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(long_enough[: 25 * len(long_enough) // 100], 1):
        row[4] = rank
    return [tuple(r) for r in found]


def test_draw_equals_plain_version(spark, tmp_path):
    rng = random.Random(5)
    texts = [" ".join(prose(rng, rng.choice([3, 19, 20, 60]))) for _ in range(120)]
    texts += [None, "", " .,", "Größe ÄÖ 王伟 " * 30, "x" * 500 + " " + "Ab-c" * 40, texts[3], "word " * 50_000]
    target = [t for t in texts[:20]] + [None]
    folder = write_tables(spark, str(tmp_path), documents=corpus(texts), benchmark=list(enumerate(target)))
    assert rows(queries.target_like_documents(spark, folder)) == _expected(texts, target)


def test_draw_from_nothing_and_towards_nothing(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "empty"))
    assert rows(queries.target_like_documents(spark, folder)) == []
    folder = write_tables(spark, str(tmp_path / "no-target"), documents=corpus(["a b " * 20] * 9))
    assert sorted(r[4] for r in rows(queries.target_like_documents(spark, folder)) if r[4]) == [1, 2]


def test_drawn_documents_keep_all_columns(spark):
    docs = spark.createDataFrame([(i, f"w{i} " * 30, i) for i in [*range(8), None]], "doc_id long, text string, rank long")
    ranked = importance.resample(docs, docs.where("doc_id = 1"), percent=50)
    drawn = importance.drawn_documents(docs, ranked)
    assert drawn.columns == docs.columns
    assert rows(drawn.select("doc_id")) == rows(ranked.where("rank IS NOT NULL").select("doc_id")) and drawn.count() == 4


@pytest.mark.parametrize("low, high", [(0, 3), (-(2**63), 2**63 - 1), (-5000, 90_000)])
def test_radix_sort_orders_any_range_stably(spark, low, high):
    rng = random.Random(1)
    data = [(rng.randint(low, high), rng.randint(-2, 2), None if i % 7 else "x") for i in range(3000)] + [(high, 0, "z"), (low, 0, "a")]
    placed = with_places(spark.createDataFrame(data, "a long, b long, c string").repartition(5), ["a", "b"], block_rows=100)
    found = sorted(placed.collect(), key=lambda r: r.place)
    assert [r.place for r in found] == list(range(len(data)))
    assert [(r.a, r.b) for r in found] == sorted((a, b) for a, b, _ in data)
    assert Counter((r.a, r.b, r.c) for r in found) == Counter(data)


def test_radix_sort_of_equal_keys_and_of_no_rows(spark):
    same = with_places(spark.range(50).select(F.lit(3).cast("long").alias("k"), "id"), ["k"], block_rows=7)
    assert sorted(r.place for r in same.collect()) == list(range(50))
    assert with_places(spark.range(0), ["id"]).count() == 0


def test_words_of_texts_side_by_side():
    texts = ["ab", "", "cd e", "", "..", "Z" * 100 + "ü z9"]
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    words = Words(np.frombuffer(data, np.uint8), offsets)
    expected = [b"ab", b"cd", b"e", b"z" * 100 + "ü".encode(), b"z9"]
    assert words.sums.tolist() == [zlib.crc32(w) for w in expected] and words.first.tolist() == [0, 1, 1, 3, 3, 3, 5]
    pairs, first = words.pairs()
    assert pairs.tolist() == [zlib.crc32(b"cd e"), zlib.crc32(expected[3] + b" z9")] and first.tolist() == [0, 0, 0, 1, 1, 1, 2]
