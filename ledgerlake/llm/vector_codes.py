"""Compress vectors into short codes: each part of a vector becomes the number of a codebook entry.

Codebooks are learned by rounds of k-means per part.  Most parts keep their
entry from round to round, which two bounds prove without a new comparison: the
distance to the own entry when it was last measured, and the distance to the
nearest other entry when that was.  Each bound is kept with its round.  As all
earlier codebooks are kept too, it only has to give way by how far the entries
are now from where they were in that round.  That is less than the sum of all
steps in between, as entries often turn back.  Only parts whose bounds meet are
compared with all entries again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.common import LatestTable

#: A part's entry and its two bounds, each with the round in which it was measured.
BOUNDS = np.dtype([("entry", "u1"), ("own_round", "u1"), ("other_round", "u1"), ("own", "f4"), ("other", "f4")])
#: Bounds count as apart only beyond this share of them, which covers all rounding.
SLACK = 1e-5


class Codes(NamedTuple):
    """``rows`` has ``row, code, error``; ``codebooks`` has the axes part, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every entry, both of whole numbers."""
    return np.stack([((points - e) ** 2).sum(axis=1) for e in entries], axis=1)


def assign(points: np.ndarray, bounds: np.ndarray | None, history: np.ndarray) -> tuple[np.ndarray, int]:
    """Bounds with the nearest entry of the last codebook in ``history``, and how many points were compared with all.

    ``history`` holds the codebook of every round so far; ties go to the lower entry.
    """
    now, entries = len(history) - 1, history[-1]
    if bounds is None:
        bounds, unsure = np.zeros(len(points), BOUNDS), np.arange(len(points))
    else:
        bounds = bounds.copy()
        moved = np.sqrt(((history - entries) ** 2).sum(axis=2).astype(float))
        others_moved = np.stack([np.delete(moved, e, axis=1).max(axis=1, initial=0) for e in range(len(entries))], axis=1)
        own = bounds["own"] + moved[bounds["own_round"], bounds["entry"]]
        other = (bounds["other"] - others_moved[bounds["other_round"], bounds["entry"]]) * (1 - SLACK)
        unsure = np.flatnonzero(own * (1 + SLACK) >= other)
        own = np.sqrt(((points[unsure] - entries[bounds["entry"][unsure]]) ** 2).sum(axis=1).astype(float))
        bounds["own"][unsure], bounds["own_round"][unsure] = own, now
        unsure = unsure[own * (1 + SLACK) >= other[unsure]]
    found = squared_distances(points[unsure], entries)
    nearest = found.argmin(axis=1)
    rows = np.arange(len(unsure))
    fresh = np.zeros(len(unsure), BOUNDS)
    fresh["entry"], fresh["own"] = nearest, np.sqrt(found[rows, nearest].astype(float))
    fresh["own_round"] = fresh["other_round"] = now
    rest = found.astype(float)
    rest[rows, nearest] = np.inf
    fresh["other"] = np.sqrt(rest.min(axis=1, initial=np.inf))
    bounds[unsure] = fresh
    return bounds, len(unsure)


def _points(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The batch's vectors, with the axes part, row and component."""
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, parts, -1).transpose(1, 0, 2)


def _bounds(batch: pa.RecordBatch, parts: int) -> list[np.ndarray | None]:
    column = batch.column("bounds")
    if column.null_count:
        return [None] * parts
    data = b"".join(column.to_pylist())
    return list(np.frombuffer(data, BOUNDS).reshape(batch.num_rows, parts).T)


def _assign_and_sum(table: DataFrame, history: np.ndarray) -> DataFrame:
    """The table with new bounds, and one row per task with the sums and sizes of all entries' points."""
    _, parts, entries, width = history.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 2), np.int64)  # then the number of points, and of full comparisons
        for batch in batches:
            if not batch.num_rows:
                continue
            new = []
            for part, (points, bounds) in enumerate(zip(_points(batch, parts), _bounds(batch, parts))):
                bounds, compared = assign(points, bounds, history[:, part])
                order = np.argsort(bounds["entry"], kind="stable")
                sizes = np.bincount(bounds["entry"], minlength=entries)
                used = np.flatnonzero(sizes)
                sums[part, used, :width] += np.add.reduceat(points[order], (np.cumsum(sizes) - sizes)[used])
                sums[part, :, width] += sizes
                sums[part, 0, width + 1] += compared
                new.append(bounds)
            data = [row.tobytes() for row in np.stack(new, axis=1)]
            columns = [batch.column("row"), batch.column("vector"), pa.array(data, pa.binary()), pa.nulls(len(data), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "vector", "bounds", "sums"])
            schema = batch.schema
        if sums.any():
            columns = [pa.nulls(1, schema.field("row").type), pa.nulls(1, schema.field("vector").type), pa.nulls(1, pa.binary())]
            total = pa.array([sums.ravel().tolist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*columns, total], names=["row", "vector", "bounds", "sums"])

    result = T.StructType([T.StructField(f.name, f.dataType) for f in table.schema])  # the last row has only sums
    return table.select("row", "vector", "bounds").mapInArrow(run, result)


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Codes:
    """Learn codebooks over all vectors and encode each of them.

    ``vectors`` has ``vec_id`` and ``vector array<long>``, with components up to
    2**28 so that all sums are exact.  Codebooks start as the parts of the
    vectors with the smallest ids; each round moves every entry to the mean of
    its points, rounded down, and leaves entries without points where they are.

    Returns the other columns of each vector as ``row``, its ``code`` with one
    byte per part, and ``error``, the squared distance to what the code stands
    for.  Vectors that are NULL, hold a NULL or differ in length from the first
    one take no part; repeated rows are encoded one by one; an empty table gives
    no rows.  The length must be a multiple of ``parts``.
    """
    spark = vectors.sparkSession
    row = F.struct(*[c for c in vectors.columns if c != "vector"]).alias("row")
    whole = vectors.where(F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
    ordered = whole.select(row, "vector").orderBy(F.asc_nulls_last("row.vec_id"), "vector")
    first = [r.vector for r in ordered.limit(entries).collect()]
    first = [v for v in first if len(v) == len(first[0])]
    length = len(first[0]) if first else parts
    if length % parts or not length:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    codebooks = np.array(first, np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    empty = T.StructType([T.StructField("bounds", T.BinaryType()), T.StructField("sums", T.ArrayType(T.LongType()))])
    table = whole.where(F.size("vector") == length).select(row, "vector", *[F.lit(None).cast(f.dataType).alias(f.name) for f in empty])
    history, latest = [codebooks], LatestTable(spark, "vector-codes")
    for _ in range(rounds if first else 0):
        table = latest.write(_assign_and_sum(table, np.stack(history)))
        sums = table.where("sums IS NOT NULL").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("n"))
        total = np.zeros(codebooks.shape[:2] + (codebooks.shape[2] + 2,), np.int64)
        for pos, n in sums.collect():  # one row per number in the codebooks
            total.flat[pos] = n
        sizes = total[:, :, -2:-1]
        codebooks = np.where(sizes > 0, total[:, :, :-2] // np.maximum(sizes, 1), history[-1])
        history.append(codebooks)
        table = table.where("sums IS NULL")
    past = np.stack(history)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = np.zeros((batch.num_rows, parts), np.uint8), np.zeros(batch.num_rows, np.int64)
            for part, (points, bounds) in enumerate(zip(_points(batch, parts), _bounds(batch, parts))):
                codes[:, part] = assign(points, bounds, past[:, part])[0]["entry"]
                error += ((points - codebooks[part][codes[:, part]]) ** 2).sum(axis=1)
            columns = [batch.column("row"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "code", "error"])

    result = T.StructType([table.schema["row"], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return Codes(table.select("row", "vector", "bounds").mapInArrow(encode, result), codebooks)
