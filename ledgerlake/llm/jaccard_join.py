"""Exact Jaccard similarity join of documents in metric regions.

The metric is the weighted symmetric difference of shingle sets, with weights
that fall steeply from rare to common shingles.  Pivots are single shingles, so
the pivot nearest to a document is its rarest shingle, and the documents of one
pivot are a Voronoi region.  How far a similar document may lie bounds how many
shingles it can lack; by the triangle inequality a document is therefore copied
to the regions of its next few shingles, and any two similar documents meet in
the region of their rarest common one.

Inside a region the search recurses: some documents become pivots, are compared
with the others that the bound still allows, and leave.  What they link is one
component, and members of one component need no further comparison.  A region
ends when it holds one component, so a group of copies costs a few comparisons
for each member instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.common import stored
from ledgerlake.operators.components import components
from ledgerlake.llm.hashing import mix, shingle_sets, text_slices

#: Shingle counts are kept in 2**CELL_BITS cells; they only order shingles, so clashes cost speed, not links.
CELL_BITS = 22
#: Bits of a set's parity signature; two sets differ in at least as many shingles as their signatures in bits.
PARITY_BITS = 1024
#: Ids of documents to fetch are first narrowed by this many hash cells, whose list is small enough to broadcast.
ID_CELLS = 1 << 17


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def shingle_levels(docs: DataFrame, words: int) -> np.ndarray:
    """For each cell, how common its shingles are over all documents, on a logarithmic scale.

    A task reports the cells that it fills clearly more often than chance would.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int32)
        for batch in batches:
            found = [_cells(s) for _, d, o in text_slices(batch.column("text")) for s in shingle_sets(d, o, words)]
            if found:
                counts += np.bincount(np.concatenate(found), minlength=1 << CELL_BITS).astype(np.int32)
        mean = counts.mean()
        cells = np.flatnonzero(counts >= max(1, mean + 2 * mean**0.5))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells], pa.int64())], names=["cell", "n"])

    counted = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    table = counted.select(F.col("cell").cast("int"), F.floor(4 * F.log2("n")).cast("byte").alias("level")).toArrow()
    levels = np.zeros(1 << CELL_BITS, np.uint8)
    levels[table["cell"].to_numpy()] = table["level"].to_numpy()
    return levels


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, set size, set digest, and the shingles whose regions the document belongs to."""
    levels = shingle_levels(docs, words)
    longs = ["n_shingles", "digest_a", "digest_b"]
    schema = T.StructType(
        [docs.schema["doc_id"], *[T.StructField(c, T.LongType()) for c in longs]]
        + [T.StructField(c, T.ArrayType(T.LongType())) for c in ("regions", "parity")]
    )

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                sets = shingle_sets(data, offsets, words)
                regions = []
                for s in sets:
                    reach = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                    regions.append(s[np.lexsort((s, levels[_cells(s)]))[:reach]].view(np.int64))
                digests = [np.array([mix(s ^ np.uint64(i)).sum(dtype=np.uint64) for s in sets]).view(np.int64) for i in (1, 2)]
                bits = [np.bincount((s % np.uint64(PARITY_BITS)).astype(int), minlength=PARITY_BITS) % 2 for s in sets]
                parity = pa.array([np.packbits(b.astype(bool)).view(np.int64) for b in bits], pa.list_(pa.int64()))
                ends = np.append(0, np.cumsum([len(r) for r in regions])).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(regions)))
                ids = batch.column("doc_id").slice(row, len(sets))
                sizes = pa.array([len(s) for s in sets], pa.int64())
                arrays = [ids, sizes, *map(pa.array, digests), lists, parity]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(profile, schema)


def _possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose parity signatures do not rule out a link."""
    joined = pairs
    for end in ("a", "b"):
        side = classes.select(F.col("first_id").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("parity").alias(f"parity_{end}"))
        joined = joined.join(side, end)
    bits = F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return joined.where(differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)).select("a", "b").distinct()


def _links(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole texts are similar enough."""
    spark = docs.sparkSession
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(ID_CELLS)).alias("cell")
    some = docs.select("doc_id", "text", cell).join(F.broadcast(ends.select(cell).distinct()), "cell", "left_semi")
    texts = stored(spark, some.join(ends, "doc_id", "left_semi").select("doc_id", "text"), "compared-texts")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                sides = [[s for _, d, o in text_slices(part.column(c)) for s in shingle_sets(d, o, words)] for c in ("text_a", "text_b")]
                linked = []
                for x, y in zip(*sides):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * common >= percent * (len(x) + len(y) - common) and common > 0)
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return joined.mapInArrow(similar, pairs.schema)


def _meet(rows: DataFrame, pivots: int) -> DataFrame:
    """Pick up to ``pivots`` pivots in every region that holds two components or more.

    Rows that no other document of the region can match are left out.  The
    result adds ``hits``, the pivots to compare a row with, and ``is_pivot``.
    """
    me = F.struct("doc_id", "n", "reach", "component")
    some = [
        F.min(me).alias("pivot"),
        *[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("component", "n", "reach")],
    ]
    if pivots == 1:
        regions = rows.groupBy("region").agg(*some).withColumn("pivots", F.array("pivot"))
    else:
        slot = F.pmod(F.xxhash64("doc_id", F.lit(pivots)), F.lit(pivots))
        regions = rows.groupBy("region", slot.alias("slot")).agg(*some).groupBy("region").agg(
            F.collect_list("pivot").alias("pivots"),
            *[f(f"{f.__name__}_{c}").alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("component", "n", "reach")],
        )
    regions = regions.where(F.col("min_component") < F.col("max_component"))
    regions = regions.select("region", "pivots", "min_n", "max_reach")
    near = rows.join(regions, "region").where((F.col("reach") >= F.col("min_n")) & (F.col("n") <= F.col("max_reach")))
    fits = F.filter(
        "pivots",
        lambda p: (p["component"] != F.col("component")) & (p["n"] <= F.col("reach")) & (p["reach"] >= F.col("n")),
    )
    return near.select(
        "region", "doc_id", "n", "reach",
        F.transform(fits, lambda p: p["doc_id"]).alias("hits"),
        F.exists("pivots", lambda p: p["doc_id"] == F.col("doc_id")).alias("is_pivot"),
    )


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that links of Jaccard similarity ``percent`` / 100 or more connect.

    Sets are the distinct ``words``-word shingles of the whole lower-cased text;
    a shorter text is one shingle, and a text without words links with nothing.
    Returns ``doc_id, n_shingles, component_id`` for every row, the component
    being the smallest ``doc_id`` in reach.  A NULL ``doc_id`` is grouped by
    equal sets only.  Rows that repeat a ``doc_id`` stand for one document where
    links are followed.
    """
    spark = docs.sparkSession
    profiles = stored(spark, _profiles(docs, words, percent), "shingle-profiles")
    digest = ["n_shingles", "digest_a", "digest_b"]
    classes = profiles.where("n_shingles > 0").groupBy(*digest).agg(
        F.min("doc_id").alias("first_id"), *[F.min_by(c, "doc_id").alias(c) for c in ("regions", "parity")]
    )
    classes = stored(spark, classes, "equal-sets")
    spread = classes.where("first_id IS NOT NULL").select(
        F.col("first_id").alias("doc_id"), F.col("n_shingles").alias("n"), F.posexplode("regions").alias("place", "region")
    )
    reach = F.expr(f"(n - place) * {100 + percent} div {percent} - n")
    spread = spread.select("region", "doc_id", "n", reach.alias("reach"))
    # Most regions hold a single document; they are counted out first, so that nothing else about them is gathered.
    shared = spread.groupBy("region").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    shared = shared.hint("merge")  # grows with the documents, so it is not for broadcasting
    rows = stored(spark, spread.join(shared, "region", "left_semi"), "shared-regions").withColumn("component", F.col("doc_id"))
    groups, pivots = None, 1
    while True:
        met = stored(spark, _meet(rows, pivots), "regions")
        pairs = met.select("doc_id", F.explode("hits").alias("hit"))
        pairs = pairs.select(F.least("doc_id", "hit").alias("a"), F.greatest("doc_id", "hit").alias("b")).distinct()
        pairs = stored(spark, _possible(stored(spark, pairs, "met-pairs"), classes, percent), "candidates")
        found = stored(spark, _links(docs, pairs, words, percent), "links")
        if groups is None:
            groups = stored(spark, components(found), "components")
        elif not found.isEmpty():  # earlier links count as one from each member to its component
            groups = stored(spark, components(found.unionAll(groups.toDF("a", "b"))), "components")
        rest = met.where(~F.col("is_pivot")).select("region", "doc_id", "n", "reach")
        if rest.isEmpty():
            break
        rows = rest.join(groups, rest["doc_id"] == groups["node"], "left").select(
            *rest.columns, F.coalesce("component", "doc_id").alias("component")
        )
        pivots *= 16
    named = classes.join(groups, classes["first_id"] == groups["node"], "left").select(
        *digest, F.coalesce("component", "first_id").alias("component_id")
    )
    return profiles.join(named, digest, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
