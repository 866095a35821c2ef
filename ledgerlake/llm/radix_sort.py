"""Order the rows of a table by radix sort, one stable counting pass per digit of the key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import LatestTable, stored

DIGIT_BITS = 11


def with_places(rows: DataFrame, keys: list[str], block_rows: int = 1 << 18) -> DataFrame:
    """``rows`` and their ``place``, from 0, in ascending order of the long columns ``keys``, the first one first.

    The composite key is cut into digits of 11 bits over the range that each
    column takes.  From the lowest digit up, each pass counts the digits of
    every block of about ``block_rows`` consecutive rows, turns the counts into
    the first place of each digit and block, and moves the rows there.  Rows
    with equal digits keep their order, so the last pass leaves all in order.
    A task holds one block, whatever the keys are.

    Keys must not be NULL; the other columns may be anything.  Rows with equal
    keys get consecutive places.  An empty table stays empty.  ``rows`` must not
    have columns named ``place`` or ``block``.
    """
    spark = rows.sparkSession
    rows = stored(spark, rows.withColumn("place", F.monotonically_increasing_id()), "sort-input")
    ranges = [f(k).alias(f"{name}_{k}") for k in keys for name, f in (("low", F.min), ("high", F.max))]
    found = rows.agg(F.count(F.lit(1)).alias("n"), *ranges).first()
    if not found["n"]:
        return rows
    rows = rows.withColumn("block", F.pmod(F.xxhash64("place"), F.lit(found["n"] // block_rows + 1)))
    width = {k: (found[f"high_{k}"] - found[f"low_{k}"]).bit_length() for k in keys}
    passes = [(k, shift) for k in reversed(keys) for shift in range(0, width[k], DIGIT_BITS)]
    latest = LatestTable(spark, "sort-pass")
    for key, shift in passes or [(keys[0], 0)]:
        rows = latest.write(_counting_pass(rows, key, found[f"low_{key}"], shift, block_rows))
    return rows.drop("block")


def _digits(keys: pa.ChunkedArray | pa.Array, low: int, shift: int) -> np.ndarray:
    above_low = keys.to_numpy().astype(np.uint64) - np.uint64(low % (1 << 64))  # wraps, so any range fits
    return ((above_low >> np.uint64(shift)) & np.uint64((1 << DIGIT_BITS) - 1)).astype(np.uint16)


def _counting_pass(rows: DataFrame, key: str, low: int, shift: int, block_rows: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digit = pa.array(_digits(batch.column(1), low, shift).astype(np.int64))
            found = pa.table({"block": batch.column(0), "digit": digit}).group_by(["block", "digit"]).aggregate([([], "count_all")])
            yield from found.rename_columns(["block", "digit", "n"]).to_batches()

    counts = rows.select("block", key).mapInArrow(count, "block long, digit long, n long")
    counts = stored(rows.sparkSession, counts.groupBy("block", "digit").agg(F.sum("n").alias("n")), "digit-counts")
    starts = np.zeros((1 << DIGIT_BITS) + 1, np.int64)
    for r in counts.groupBy("digit").agg(F.sum("n").alias("n")).collect():  # one row per digit value
        starts[r.digit + 1] = r.n
    starts = np.cumsum(starts)
    before = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("block", "digit", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    def move(block: pa.Table, offsets: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        digits = _digits(block.column(key), low, shift)
        first = starts.copy()
        first[offsets.column("digit").to_numpy()] += offsets.column("earlier").to_numpy()
        order = np.argsort(digits, kind="stable")
        ordered = digits[order]
        places = np.empty(len(digits), np.int64)
        places[order] = first[ordered] + np.arange(len(digits)) - np.searchsorted(ordered, ordered)
        for name, values in (("place", places), ("block", places // block_rows)):
            block = block.set_column(block.schema.get_field_index(name), name, pa.array(values))
        return block

    return rows.groupBy("block").cogroup(offsets.groupBy("block")).applyInArrow(move, rows.schema)
