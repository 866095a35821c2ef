"""Joins of large fact tables whose keys are far from evenly spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"


def _key_hash(key: str) -> Column:
    """One bit of the key's hash: enough for a column of its own, and nearly free to shuffle."""
    return F.xxhash64(key).bitwiseAND(1)


def join_lookup(facts: DataFrame, lookup: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join facts with a derived table on ``key``, so that a very frequent key can be split over many tasks.

    Adaptive execution splits a skewed join only where both sides were shuffled
    for the join itself.  A lookup that comes out of an aggregate or a window
    over the same key would be used as it lies.  Its rows are therefore matched
    on the key and a bit of its hash: equal keys have equal hashes, so the result is
    the same, and the second column makes Spark shuffle both sides anew.  A
    small lookup is still broadcast.
    """
    sides = [t.withColumn(_KEY_HASH, _key_hash(key)) for t in (facts, lookup)]
    return sides[0].join(sides[1], [key, _KEY_HASH], how).drop(_KEY_HASH)


def join_as_of(facts: DataFrame, versions: DataFrame, key: str, at: str, since: str, until: str) -> DataFrame:
    """Facts with the other columns of the version of ``key`` that was in force at ``at``; NULL where none was.

    A version covers ``since`` up to, not including, ``until``; NULL there means
    for good.  The ranges of a key must not overlap, so no fact is doubled.
    Facts meet the versions of their own key only, and a very frequent key can
    be split over many tasks, as in :func:`join_lookup`.
    """
    helpers = {key: "_v_key", since: "_v_since", until: "_v_until"}
    renamed = versions.withColumnsRenamed(helpers).withColumn(_KEY_HASH, _key_hash("_v_key"))
    in_force = (
        (F.col(key) == F.col("_v_key"))
        & (_key_hash(key) == F.col(_KEY_HASH))
        & (F.col("_v_since") <= F.col(at))
        & (F.col("_v_until").isNull() | (F.col(at) < F.col("_v_until")))
    )
    return facts.join(renamed, in_force, "left").drop(*helpers.values(), _KEY_HASH)
