"""Interleave sources in target proportions with proportionate-fair scheduling."""

from __future__ import annotations

import heapq
import math
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored

#: Weight of a source without a target, as a share of all targets: its text follows when the others have run out.
UNNAMED = 1e-15


def fair_order(blocks: np.ndarray, weights: np.ndarray) -> Iterator[tuple[int, int]]:
    """The source and the number of the block in each slot, for sources of so many ``blocks``.

    In the ideal mix the sources that still have blocks share every slot by their
    weights.  A block is released in the slot where its ideal share begins and due
    in the slot where it ends; every slot takes the released block that is due
    first.  After any number of slots each source is within one block of the
    ideal.  Memory grows with the number of sources, not of blocks.
    """
    n, levels = len(blocks), blocks / weights
    order = np.argsort(levels, kind="stable")
    ends = array("d", levels[order])
    ended = array("d", [0, *np.cumsum(blocks[order])])
    sharing = array("d", [*np.cumsum(weights[order][::-1])[::-1], 0])

    def ideal(source: int, block: int) -> float:
        """Slots gone by when the ideal mix has taken ``block`` blocks of the source."""
        level = block / weight[source]
        passed = bisect_right(ends, level)
        return round(ended[passed] + level * sharing[passed], 6)

    weight, left, done = array("d", weights), array("q", blocks), array("q", bytes(8 * n))
    ready = [math.ceil(ideal(s, 1)) * n + s for s in range(n)]
    heapq.heapify(ready)
    waiting: list[int] = []
    for slot in range(sum(left)):
        while waiting and (waiting[0] < (slot + 1) * n or not ready):
            source = heapq.heappop(waiting) % n
            heapq.heappush(ready, math.ceil(ideal(source, done[source] + 1)) * n + source)
        source = heapq.heappop(ready) % n
        yield source, done[source]
        done[source] += 1
        if done[source] < left[source]:
            heapq.heappush(waiting, math.floor(ideal(source, done[source])) * n + source)


def _schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slots of all blocks, from the rows ``mix_source, blocks, weight`` of all sources."""
    sources = pa.Table.from_batches(found) if (found := list(batches)) else None
    if not sources:
        return
    names = sources["mix_source"].combine_chunks()
    order = fair_order(sources["blocks"].to_numpy(), sources["weight"].to_numpy())
    slot = 0
    while part := list(islice(order, 50_000)):
        source, block = (pa.array(c, pa.int64()) for c in zip(*part))
        slots = pa.array(range(slot, slot + len(part)), pa.int64())
        yield pa.RecordBatch.from_arrays([names.take(source), block, slots], names=["mix_source", "mix_block", "mix_slot"])
        slot += len(part)


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    flatten: float = 0.5,
    block_chars: int = 20_000,
) -> DataFrame:
    """Give every document its place in a mix with the target share of each source.

    ``weights`` names the target weight of each source; sources that it leaves
    out follow when the others have run out.  Without it a source weighs its
    number of characters to the power ``flatten``.  Documents of a source are
    shuffled by hash and cut into blocks of ``block_chars`` characters; a longer
    document fills several blocks.  Every source has its own share, however many
    there are.  No document is dropped or repeated: once a source has run out, the
    others share its slots.

    Adds ``mix_source``, ``mix_block``, ``mix_slot`` and ``mix_place`` (the order
    inside a slot), replacing columns so named.  Read in order of slot and place,
    the documents follow the target to within one block of each source.  A NULL
    source is a source of its own, and NULL or empty text counts as one character.
    """
    spark = docs.sparkSession
    added = ["mix_source", "mix_block", "mix_slot", "mix_place"]
    docs = docs.drop(*added)
    size = F.greatest(F.coalesce(F.length("text"), F.lit(1)), F.lit(1)).cast("long")
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("NULL"))
    sized = docs.withColumns({"_source": source, "_size": size})
    totals = sized.groupBy(F.col("_source").alias("mix_source")).agg(F.sum("_size").alias("chars"))
    if weights is None:
        weighed = totals.withColumn("weight", F.pow("chars", F.lit(flatten)))
    else:
        least = UNNAMED * (sum(weights.values()) or 1.0)
        targets = spark.createDataFrame([(f"={s}", float(w)) for s, w in weights.items()], "mix_source string, target double")
        weight = F.greatest(F.coalesce("target", F.lit(least)), F.lit(least))
        weighed = totals.join(targets, "mix_source", "left").withColumn("weight", weight)
    blocks = F.ceil(F.col("chars") / block_chars).alias("blocks")
    one_task = weighed.select("mix_source", blocks, "weight").repartition(1).sortWithinPartitions("mix_source")
    plan = one_task.mapInArrow(_schedule, "mix_source string, mix_block long, mix_slot long")
    plan = stored(spark, plan, "mix-slots")
    groups = docs.count() // 2000 + 1
    order = F.xxhash64("doc_id", F.lit("mix"))
    sized = sized.withColumns({"_group": F.pmod(order, F.lit(groups)), "_order": order})
    before = Window.partitionBy("_source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sized.groupBy("_source", "_group").agg(F.sum("_size").alias("_chars"))
    offsets = offsets.select("_source", "_group", F.coalesce(F.sum("_chars").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_source", "_group").orderBy("_order", "doc_id", "_size")
    inside = inside.rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("_before", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    placed = placed.join(offsets, ["_source", "_group"])
    at = F.col("_offset") + F.col("_before")
    placed = placed.withColumns({"_block": F.expr(f"(_offset + _before) div {block_chars}"), "mix_place": at % block_chars})
    mixed = placed.join(plan, (placed["_source"] == plan["mix_source"]) & (placed["_block"] == plan["mix_block"]))
    name = F.when(F.col("mix_source").startswith("="), F.substring("mix_source", 2, 1 << 30))
    return mixed.select(*docs.columns, name.alias("mix_source"), "mix_block", "mix_slot", "mix_place")
