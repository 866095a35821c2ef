"""Labels for the risk models and the review decisions taken from scores.

A label needs to know which values a column holds (two classes, or only 0
and 1) or where its median lies.  Those facts are computed as small
aggregates first; the label itself is then one column expression, so labelling
a frame is a single narrow pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from ledgerlake.operators import stats

# Decision thresholds on a score in [0, 1].
REJECT_THRESHOLD = 0.8
INVESTIGATE_THRESHOLD = 0.5

# Accuracy of the approximate median: a rank error of at most n / 10000.
APPROX_MEDIAN_ACCURACY = 10_000


def binary_label_expr(df: DataFrame, column: str) -> Column:
    """A 0/1 int expression for a two-valued column; NULL stays NULL.

    Booleans map true to 1.  Numbers must all be 0 or 1 and keep their value.
    Text must hold exactly two distinct non-NULL values, and the later in
    byte order becomes 1.  Anything else raises ``ValueError``.
    """
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, BooleanType):
        return c.cast("int")
    if isinstance(dtype, NumericType):
        bad = df.agg(F.count_if(c.isNotNull() & ~c.cast("double").isin(0.0, 1.0))).first()[0]
        if bad:
            raise ValueError(f"column {column!r} has {bad} values other than 0 and 1")
        return c.cast("int")
    if isinstance(dtype, StringType):
        classes = [r[0] for r in df.select(c).where(c.isNotNull()).distinct().limit(3).collect()]
        if len(classes) != 2:
            raise ValueError(f"column {column!r} needs exactly two classes, found {len(classes)}")
        positive = max(classes, key=lambda s: s.encode("utf-8"))
        return F.when(c.isNotNull(), (c == F.lit(positive)).cast("int"))
    raise ValueError(f"column {column!r} of type {dtype.simpleString()} cannot be a binary label")


def binary_label(df: DataFrame, column: str, label: str = "label") -> DataFrame:
    """``df`` with ``label`` added from the two-valued ``column``."""
    return df.withColumn(label, binary_label_expr(df, column))


def median_label(df: DataFrame, source: str = "y", label: str = "fraud_flag") -> DataFrame:
    """``label`` is 1 where ``source`` is at or above its exact median, else 0."""
    m = stats.exact_median(df, source)
    return df.withColumn(label, (F.col(source) >= F.lit(m)).cast("int") if m is not None else F.lit(None).cast("int"))


def risk_label(df: DataFrame, source: str = "y", label: str = "fraud_flag") -> DataFrame:
    """A risk label from any column: 0/1 numbers as they are, other numbers
    against their exact median, booleans and two-class text as binary labels."""
    dtype = df.schema[source].dataType
    if isinstance(dtype, NumericType) and not isinstance(dtype, BooleanType):
        c = F.col(source)
        others = df.agg(F.count_if(c.isNotNull() & ~c.cast("double").isin(0.0, 1.0))).first()[0]
        if others:
            return median_label(df, source, label)
    return binary_label(df, source, label)


def approx_median_label(
    df: DataFrame, source: str = "y", label: str = "fraud_flag", accuracy: int = APPROX_MEDIAN_ACCURACY
) -> DataFrame:
    """Like ``median_label`` against a sketch median whose rank is within n / accuracy
    of the exact one; one mergeable aggregate instead of an exact selection."""
    m = df.agg(F.percentile_approx(source, 0.5, accuracy)).first()[0]
    return df.withColumn(label, (F.col(source) >= F.lit(m)).cast("int") if m is not None else F.lit(None).cast("int"))


def decision(score: str | Column, reject: float = REJECT_THRESHOLD, investigate: float = INVESTIGATE_THRESHOLD) -> Column:
    """'reject' at or above ``reject``, 'investigate' at or above ``investigate``,
    else 'approve'; a NULL or NaN score gets no decision."""
    if not investigate < reject:
        raise ValueError(f"investigate threshold {investigate} must be below reject threshold {reject}")
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
        .when(s >= F.lit(float(reject)), F.lit("reject"))
        .when(s >= F.lit(float(investigate)), F.lit("investigate"))
        .otherwise(F.lit("approve"))
    )


def review_decisions(
    scores: DataFrame, score: str = "score", reject: float = REJECT_THRESHOLD, investigate: float = INVESTIGATE_THRESHOLD
) -> DataFrame:
    """``scores`` with a ``decision`` column."""
    return scores.withColumn("decision", decision(score, reject, investigate))


def decision_counts(decided: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows per non-NULL decision (per ``by`` group), largest count first."""
    keys = [*(by or []), "decision"]
    return (
        decided.where(F.col("decision").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(*(by or []), F.col("n").desc(), "decision")
    )
