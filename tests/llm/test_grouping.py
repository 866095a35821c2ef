"""Line dedup and the similarity join against brute force on built rows."""

from __future__ import annotations

import random
import re

import pytest

from ledgerlake.operators.components import components
from ledgerlake.llm import jaccard_join
from ledgerlake.llm.jaccard_join import similar_documents
from ledgerlake.llm.line_dedup import drop_shared_lines
from tests.llm.rows import documents, prose

SPACES = " \t\n\x0b\x0c\r"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _line_texts():
    rng = random.Random(1)
    shared = [" ".join(prose(rng, 9)) for _ in range(6)] + ["Größe " * 9, "short line"]
    texts = []
    for i in range(60):
        lines = [" ".join(prose(rng, 8)) for _ in range(rng.randint(0, 4))]
        for line in rng.sample(shared, rng.randint(0, 4)):
            lines.insert(rng.randint(0, len(lines)), rng.choice(["", "\t "]) + rng.choice([line, line.upper()]) + rng.choice(["", "\r"]))
        texts.append("\n".join(lines))
    return texts + [None, "", "\n\n", "\n".join([shared[0]] * 500), " " * 60]


@pytest.mark.parametrize("batches", [1, 4])
def test_shared_lines_as_brute_force(spark, batches):
    texts = _line_texts()
    keys = [[_lower(line.strip(SPACES)) for line in (t or "").split("\n")] for t in texts]
    holders = {}
    for i, lines in enumerate(keys):
        for k in lines:
            if len(k) >= 40:
                holders.setdefault(k, set()).add(i)
    gone = {(k, i) for k, ids in holders.items() if len(ids) >= 5 for i in ids if i != max(ids)}
    want = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        rest = [line for line, k in zip(lines, keys[i]) if (k, i) not in gone]
        want[i] = ("\n".join(rest), len(lines), len(lines) - len(rest))
    result = drop_shared_lines(documents(spark, texts), batches=batches)
    assert result.columns[:7] == ["doc_id", "text", "lang", "source", "n_chars", "score", "batch"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in result.collect()} == want
    assert sum(w[2] for w in want.values()) > 50


def test_shared_lines_of_odd_rows(spark):
    line = "a line of more than forty characters that many rows hold"
    docs = documents(spark, [line] * 7 + [line + "\nown"], [1, 2, 3, 4, 4, None, None, 9])
    rows = sorted(((r.doc_id or 0, r.text, r.n_dropped) for r in drop_shared_lines(docs).collect()))
    assert rows == [(0, "", 1), (0, "", 1), (1, "", 1), (2, "", 1), (3, "", 1), (4, "", 1), (4, "", 1), (9, line + "\nown", 0)]
    assert drop_shared_lines(docs.limit(0)).count() == 0


def _brute_groups(texts, words, percent):
    sets = []
    for t in texts:
        w = _lower(t or "").encode().split()
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


def _similar_texts(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        base = prose(rng, rng.choice([3, 30, 60, 200]))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.random())
            texts.append(" ".join(copy).title() if rng.random() < 0.2 else " ".join(copy))
        texts += [texts[-1]] * rng.randint(0, 2)
    drift = prose(rng, 150)
    for i in range(20):
        drift = drift[: 7 * i] + prose(rng, 2) + drift[7 * i + 2 :]
        texts.append(" ".join(drift))
    texts += [None, "", " \t ", "one", "ONE", "two words"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("seed", "words", "percent"), [(1, 4, 85), (2, 5, 80), (3, 1, 60)])
def test_similar_documents_as_brute_force(spark, seed, words, percent):
    texts = _similar_texts(seed)
    found = similar_documents(documents(spark, texts), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _brute_groups(texts, words, percent)


def test_similar_documents_of_odd_rows(spark):
    docs = documents(spark, ["a b c d e", "a b c d e", "a b c d e", "x", None], [None, 5, 5, None, None])
    rows = [(r.doc_id, r.component_id) for r in similar_documents(docs).collect()]
    assert sorted(rows, key=str) == [(5, 5), (5, 5), (None, 5), (None, None), (None, None)]
    assert similar_documents(docs.limit(0)).count() == 0


def test_documents_that_share_no_shingle_reach_no_region(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(prose(rng, 60)) for _ in range(20)]
    twins = texts[0] + " end"
    compared = []

    def meet(rows, pivots, meet=jaccard_join._meet):
        compared.append({r.doc_id for r in rows.select("doc_id").distinct().collect()})
        return meet(rows, pivots)

    monkeypatch.setattr(jaccard_join, "_meet", meet)
    groups = {r.doc_id: r.component_id for r in similar_documents(documents(spark, [*texts, twins])).collect()}
    assert groups == {i: i for i in range(20)} | {20: 0}
    assert compared[0] == {0, 20}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 240)] + [(3, 7), (9, 9)]
    found = components(spark.createDataFrame(chain + star, "a long, b long"))
    want = {i: 100 for i in range(100, 161)} | {i: 3 for i in [3, 7, *range(200, 240)]}
    assert {r.node: r.component for r in found.collect()} == want
