"""Vector codes against plain k-means rounds, and the bounds that spare comparisons."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from ledgerlake.llm import queries, vector_codes
from tests.llm.tables import rows, write_tables


def _plain(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    points = vectors.reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    nearest = lambda: ((points[:, :, None] - books[None]) ** 2).sum(-1)
    for _ in range(rounds):
        chosen = nearest().argmin(-1)
        for part in range(parts):
            for entry in range(books.shape[1]):
                own = points[chosen[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(0) // len(own)
    return nearest().argmin(-1), nearest().min(-1).sum(1), books


def _clusters(rng: np.random.Generator, n: int) -> np.ndarray:
    return rng.normal(size=(12, 16))[rng.integers(0, 12, n)] + rng.normal(scale=0.3, size=(n, 16))


def test_codes_equal_plain_rounds(spark, tmp_path):
    vectors = _clusters(np.random.default_rng(3), 700).astype(np.float32)
    vectors[50:60] = vectors[5]  # copies
    table = [(i, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [float("nan")] + [0.0] * 15, 1), (902, [math.inf] + [0.0] * 15, 1), (903, [None] + [0.0] * 15, 1), (904, [1.0], 1)]
    folder = write_tables(spark, str(tmp_path), embeddings=table + odd)
    whole = np.floor(4096 * vectors.astype(float)).astype(np.int64)
    codes, errors, books = _plain(whole, 8, 16, 6)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = {}
    for (_, _, label), e in zip(table, errors.tolist()):
        by_label[label] = by_label.get(label, 0) + e
    expected = [(i, bytes(c.tolist()).hex(), e, by_label[t[2]], digest) for i, (c, e, t) in enumerate(zip(codes, errors.tolist(), table))]
    assert rows(queries.vector_code_errors(spark, folder)) == expected


def test_bounds_spare_comparisons_and_change_nothing():
    rng = np.random.default_rng(8)
    points = np.floor(4096 * _clusters(rng, 4000)).astype(np.int64)
    history, bounds, compared = [points[:16]], None, []
    for _ in range(8):
        bounds, n = vector_codes.assign(points, bounds, np.stack(history))
        compared.append(n)
        plain = vector_codes.squared_distances(points, history[-1]).argmin(1)
        assert (bounds["entry"] == plain).all()
        sizes = np.maximum(np.bincount(plain, minlength=16), 1)[:, None]
        history.append(np.stack([points[plain == e].sum(0) for e in range(16)]) // sizes)
    assert compared[0] == 4000 and compared[-1] < 2000


def test_few_copied_or_no_vectors(spark, tmp_path):
    assert rows(queries.vector_code_errors(spark, write_tables(spark, str(tmp_path)))) == []
    table = spark.createDataFrame([(1, [4, 4, 8, 8], "a"), (1, [4, 4, 8, 8], "b"), (None, [0, 0, 0, 0], None)], "vec_id long, vector array<long>, code string")
    codes = vector_codes.compress(table, parts=2, entries=16)
    found = [(r.row.vec_id, r.row.code, bytes(r.code), r.error) for r in codes.rows.collect()]
    assert sorted(found, key=str) == [(1, "a", b"\0\0", 0), (1, "b", b"\0\0", 0), (None, None, b"\2\2", 0)]
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(table, parts=3)
