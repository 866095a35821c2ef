"""Draw documents in proportion to how much they resemble a target text collection.

Words and word pairs are hashed into buckets.  A bucket's gain is the log ratio
of its share in the target texts to its share in the corpus, and a document's
weight is the mean gain of its features.  Adding Gumbel noise to the weights
and taking the highest scores draws documents without replacement, each in
proportion to the exponential of its weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored
from ledgerlake.llm.hashing import text_slices
from ledgerlake.llm.radix_sort import with_places
from ledgerlake.llm.words import Words


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many words and word pairs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                words = Words(data, offsets)
                for sums in (words.sums, words.pairs()[0]):
                    found += np.bincount(sums % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    found = texts.select("text").mapInArrow(count, "bucket long, n long")
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row per bucket
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares, rounded down."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = ((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document; the weight is 0 without words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                words = Words(data, offsets)
                pairs, first_pair = words.pairs()
                n_words = np.diff(words.first)
                n_features, total = n_words + np.diff(first_pair), np.zeros(len(n_words), np.int64)
                for sums, first in ((words.sums, words.first), (pairs, first_pair)):
                    running = np.concatenate([[0], np.cumsum(gains[sums % np.uint32(len(gains))])])
                    total += running[first[1:]] - running[first[:-1]]
                weight = total // np.maximum(n_features, 1)
                columns = [batch.column(0).slice(row, len(n_words)), *map(pa.array, (n_words, n_features, weight))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """1000 times a standard Gumbel value that depends on the seed and the document's id only, rounded down."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = 10_000
) -> DataFrame:
    """Rank the documents drawn for their likeness to the ``target`` texts.

    Returns ``doc_id, n_words, n_features, weight, score, rank`` for every row of
    ``docs``.  Of those with at least ``min_words`` words, ``percent`` per cent are
    drawn and ranked from 1 by descending score, then ascending ``doc_id`` (NULL
    last); all others have a NULL rank.  NULL text has no words.  Repeated rows
    are drawn one by one.  With no target texts, or no documents, all buckets
    or no rows are treated alike and nothing fails.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = weigh(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(seed))
    scored = stored(docs.sparkSession, scored, "document-weights")
    keys = {"by_score": -F.col("score"), "by_null": F.col("doc_id").isNull().cast("long"), "by_id": F.coalesce("doc_id", F.lit(0))}
    ordered = with_places(scored.where(F.col("n_words") >= min_words).withColumns(keys), list(keys))
    quota = ordered.count() * percent // 100
    ranked = ordered.select(*scored.columns, F.when(F.col("place") < quota, F.col("place") + 1).alias("rank"))
    return ranked.unionByName(scored.where(F.col("n_words") < min_words), allowMissingColumns=True)


def drawn_documents(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`resample` drew, with all their columns; copies of a drawn id come along."""
    drawn = ranked.where("rank IS NOT NULL").select(F.col("doc_id").alias("drawn_id")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["drawn_id"]), "left_semi")
