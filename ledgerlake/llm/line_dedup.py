"""Remove lines that many documents share, keeping the copy in one of them.

Line hashes live in sorted runs, arranged in levels like a log-structured
merge tree.  A new batch of documents is merge-anti-joined with the runs, which
drops the lines whose fate is already settled, and the rest becomes a run of
its own.  Once a level holds ``fanout`` runs they are merged into one run of
the next level, so an index over N batches has O(log N) runs.  Runs are tables
bucketed and sorted by hash: joins and merges of runs need no shuffle.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import SPACES, ascii_lower, stored

KEY = ["hash_a", "hash_b"]


class LineRuns:
    """Levelled runs of ``(hash_a, hash_b, n_docs, last_doc)`` in the session's warehouse."""

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 2):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.name = f"line_runs_{uuid.uuid4().hex}"
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self._made = 0

    def add(self, lines: DataFrame) -> None:
        """Index one batch: a row per document and distinct line.

        Batches must come in descending order of ``doc_id``: a line that a run
        has in ``min_docs`` documents then keeps its last document for good,
        and needs no further entries.
        """
        new = lines.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        for run in [r for level in self.levels for r in level]:
            settled = self.spark.table(run).where(F.col("n_docs") >= self.min_docs).select(*KEY)
            new = new.join(settled, KEY, "left_anti")
        self._place(new, 0)

    def _place(self, rows: DataFrame, level: int) -> None:
        self._made += 1
        run = f"{self.name}_{self._made}"
        rows = rows.repartition(self.buckets, *KEY)
        rows.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).format("parquet").saveAsTable(run)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._place(self._merged(full), level + 1)
            self._drop(full)

    def _merged(self, runs: list[str]) -> DataFrame:
        rows = reduce(DataFrame.unionAll, map(self.spark.table, runs))
        return rows.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def shared_lines(self) -> DataFrame:
        """Hashes of the lines in at least ``min_docs`` documents, with the last of these."""
        runs = [r for level in self.levels for r in level]
        return self._merged(runs).where(F.col("n_docs") >= self.min_docs)

    def _drop(self, runs: list[str]) -> None:
        for run in runs:
            self.spark.sql(f"DROP TABLE {run}")

    def close(self) -> None:
        """Drop the runs that this index made."""
        self._drop([r for level in self.levels for r in level])
        self.levels = []


def drop_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` of them share.

    Lines are compared without surrounding white space and with A-Z lowered;
    only those of ``min_chars`` code points or more count.  The document with
    the largest ``doc_id`` keeps its copies.  All columns of ``docs`` stay,
    ``text`` is what remains, and ``n_lines`` and ``n_dropped`` are added
    (replacing columns so named).  NULL text is an empty line.  Rows equal in
    ``doc_id`` and text count as one document; a NULL ``doc_id`` sorts lowest.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    doc = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    line = doc.select("doc_id", "text_id", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    key = ascii_lower(F.btrim("line", F.lit(SPACES)))
    keyed = line.select("doc_id", "text_id", "place", key.alias("key")).where(F.length("key") >= min_chars)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    batch = sum([(F.coalesce(F.col("doc_id") <= c, F.lit(True))).cast("int") for c in sorted(set(cuts))], F.lit(0))
    lines = stored(
        spark,
        keyed.groupBy(
            "doc_id", "text_id", F.xxhash64("key").alias(KEY[0]), F.xxhash64(F.lit(1), "key").alias(KEY[1])
        )
        .agg(F.collect_list("place").alias("places"))
        .withColumn("batch", batch),
        "document-lines",
        "batch",
    )
    runs = LineRuns(spark, min_docs)
    for i in range(len(set(cuts)) + 1):
        runs.add(lines.where(F.col("batch") == i))
    shared = runs.shared_lines().select(*KEY, "last_doc")
    gone = lines.join(shared, KEY).where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
    gone = gone.select("doc_id", "text_id", "places")
    gone = stored(spark, gone, "dropped-lines")
    runs.close()
    gone = gone.groupBy(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text_id")).agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("_gone")
    )
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_text_id"))
    text = F.coalesce(docs["text"], F.lit(""))
    split = docs.join(gone, same, "left").withColumn("_lines", F.split(text, "\n", -1))
    n_lines = F.size("_lines")
    left = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.col("_gone"))
    rest = F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")
    return split.select(
        *[F.when(F.col("_gone").isNull(), text).otherwise(rest).alias(c) if c == "text" else docs[c] for c in docs.columns],
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )
