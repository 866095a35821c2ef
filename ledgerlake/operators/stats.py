"""Exact order statistics, quantiles and medians without gathering a column.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, so at scale the final merge holds the whole column in one task.
Here an exact order statistic is found by repeated narrowing instead:

1. the range's smallest and largest value and approximate quantiles (a
   mergeable sketch) between them cut it into about ``buckets`` slices;
2. one aggregate counts the rows per slice; a run of values equal to a cut
   is its own slice, so a hot value can never make a slice that does not
   shrink;
3. the slice holding the wanted rank becomes the new range, until the range
   holds one distinct value or few enough rows to sort directly; all such
   small slices of a round are ordered together in one job, by a window
   partitioned by slice.

Each round costs two distributed passes and shrinks the range by roughly the
bucket count, so a trillion values need about three rounds.  Only bounded
results reach the driver: a few hundred cuts and slice counts per round, and
the wanted values.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_INF = float("inf")


def _clean_values(df: DataFrame, column: str) -> DataFrame:
    v = F.col(column).cast("double")
    return df.select(v.alias("v")).where(v.isNotNull() & ~F.isnan(v))


def _within(values: DataFrame, lo: float | None, hi: float | None) -> DataFrame:
    part = values
    if lo is not None:
        part = part.where(F.col("v") > F.lit(lo))
    if hi is not None:
        part = part.where(F.col("v") < F.lit(hi))
    return part


def order_statistics(
    df: DataFrame,
    column: str,
    ranks: list[int],
    buckets: int = 512,
    direct_limit: int = 50_000,
) -> dict[int, float]:
    """Exact values at 0-based ascending ``ranks`` of the non-NULL, non-NaN values.

    Ranks out of range raise ``IndexError``.
    """
    values = _clean_values(df, column)
    pending: dict[int, tuple[float | None, float | None, int]] = {k: (None, None, 0) for k in set(ranks)}
    found: dict[int, float] = {}
    first = True
    while pending:
        groups: dict[tuple, list[int]] = defaultdict(list)
        for k, interval in pending.items():
            groups[interval].append(k)
        pending = {}
        for (lo, hi, base), ks in groups.items():
            part = _within(values, lo, hi)
            probs = [i / buckets for i in range(1, buckets)]
            row = part.agg(
                F.count(F.lit(1)).alias("n"),
                F.min("v").alias("lo"),
                F.max("v").alias("hi"),
                F.percentile_approx("v", probs, 20 * buckets).alias("cuts"),
            ).first()
            n = row["n"]
            if first:
                bad = [k for k in ks if k < 0 or k >= n]
                if bad:
                    raise IndexError(f"ranks {bad} outside 0..{n - 1}")
            if row["lo"] == row["hi"]:
                for k in ks:
                    found[k] = row["lo"]
                continue
            ends = [row["lo"], row["hi"], *(row["cuts"] or [])]
            splits = [-_INF, *sorted({c for c in ends if math.isfinite(c)} or {0.0}), _INF]
            keyed = _keyed(part, splits)
            sliced = sorted(
                (r["k"], r["n"]) for r in keyed.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()
            )
            starts, running = [], 0
            for key, count in sliced:
                starts.append((running, running + count, key))
                running += count
            small: dict[int, list[tuple[int, int]]] = defaultdict(list)
            for k in ks:
                r = k - base
                start, stop, key = next(s for s in starts if s[0] <= r < s[1])
                i, tie = divmod(key, 2)
                if tie == 0:
                    found[k] = splits[i]
                elif stop - start <= direct_limit:
                    small[key].append((k, r - start))
                else:
                    pending[k] = (splits[i], splits[i + 1], base + start)
            if small:
                found.update(_pick_within_slices(keyed, small))
        first = False
    return {k: found[k] for k in ranks}


def _keyed(part: DataFrame, splits: list[float]) -> DataFrame:
    """Values with their slice ``k``: slice ``2i`` holds values equal to
    ``splits[i]``, slice ``2i+1`` the values strictly between ``splits[i]``
    and ``splits[i+1]``, so slices sort like values."""
    bucketed = Bucketizer(splits=splits, inputCol="v", outputCol="b").transform(part)
    edges = F.array(*[F.lit(s) for s in splits])
    b = F.col("b").cast("int")
    key = b * 2 + F.when(F.col("v") == F.element_at(edges, b + 1), F.lit(0)).otherwise(F.lit(1))
    key = F.when(F.col("v") == F.lit(_INF), F.lit(2 * len(splits) - 2)).otherwise(key)
    return bucketed.select("v", key.alias("k"))


def _pick_within_slices(keyed: DataFrame, wanted: dict[int, list[tuple[int, int]]]) -> dict[int, float]:
    """Values at 0-based offsets inside small slices, all slices in one job.

    Each slice is ordered by a window partitioned by slice, so no task holds
    more than one slice.
    """
    order = Window.partitionBy("k").orderBy("v")
    numbered = keyed.where(F.col("k").isin(list(wanted))).withColumn("_r", F.row_number().over(order) - 1)
    match = None
    for key, pairs in wanted.items():
        cond = (F.col("k") == key) & F.col("_r").isin(sorted({off for _, off in pairs}))
        match = cond if match is None else match | cond
    got = {(r["k"], r["_r"]): r["v"] for r in numbered.where(match).select("k", "_r", "v").collect()}
    return {rank: got[(key, off)] for key, pairs in wanted.items() for rank, off in pairs}


def value_count(df: DataFrame, column: str) -> int:
    v = F.col(column)
    return df.agg(F.count_if(v.isNotNull() & ~F.isnan(v.cast("double")))).first()[0]


def exact_quantiles(df: DataFrame, column: str, probs: list[float], **kw) -> list[float | None]:
    """Quantiles by linear interpolation between order statistics (R's default type).

    ``(1 - h) * x[lo] + h * x[hi]`` with ``lo, hi`` the ranks around ``(n - 1) * p``.
    NULL and NaN values are ignored; an empty column gives NULLs.
    """
    n = value_count(df, column)
    if n == 0:
        return [None for _ in probs]
    wanted = {}
    for p in probs:
        pos = (n - 1) * p
        wanted[p] = (math.floor(pos), math.ceil(pos), pos - math.floor(pos))
    ranks = sorted({r for lo, hi, _ in wanted.values() for r in (lo, hi)})
    stats = order_statistics(df, column, ranks, **kw)
    out = []
    for p in probs:
        lo, hi, h = wanted[p]
        a, b = stats[lo], stats[hi]
        out.append(a if h == 0 or a == b else (1 - h) * a + h * b)
    return out


def exact_median(df: DataFrame, column: str, **kw) -> float | None:
    """The middle value, or the mean of the two middle values for an even count."""
    n = value_count(df, column)
    if n == 0:
        return None
    lo, hi = (n - 1) // 2, n // 2
    stats = order_statistics(df, column, [lo, hi], **kw)
    return stats[lo] if lo == hi else (stats[lo] + stats[hi]) / 2
