"""Each payment against its customer's earlier payments, without one task per customer.

A window over a customer would put the busiest one into a single task.  Here a
window covers one customer on one UTC day.  What it needs from other days comes
along as extra rows: payments of the day before and of the day ``USUAL_DAYS``
earlier, moved forward to the same clock, and one row that sums up the days in
between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import money, parsing
from ledgerlake.operators.joins import join_lookup

#: A customer's usual amount is the mean over so many times 24 hours.
USUAL_DAYS = 90

_KEY = ["customer_id", "_day"]
_SUMS = ["_exact", "_beyond", "_n"]


def _earlier_days(payments: DataFrame, days: int) -> DataFrame:
    """Per customer and day: the latest time on earlier days, and sums over the ``days`` - 1 days before."""
    daily = payments.groupBy(*_KEY).agg(F.max("_at").alias("_last"), *[F.sum(c).alias(c) for c in _SUMS])
    by_day = Window.partitionBy("customer_id").orderBy("_day")
    recent = by_day.rangeBetween(-(days - 1), -1)
    return daily.select(*_KEY, F.lag("_last").over(by_day).alias("_last"), *[F.sum(c).over(recent).alias(c) for c in _SUMS])


def _first_of_category(silver: DataFrame) -> DataFrame:
    """Payments with ``_category_since``, the time of the customer's first payment in the same category."""
    keyed = silver.withColumn("_category", F.struct("customer_id", F.lower("merchant_category")))
    first = keyed.groupBy("_category").agg(F.min("transaction_ts").alias("_category_since"))
    return join_lookup(keyed, first, "_category").drop("_category")


def payment_behaviour(silver: DataFrame, days: int = USUAL_DAYS) -> DataFrame:
    """Every silver payment with what its customer did before, by event time and whenever received.

    ``payments_24h`` and ``amount_24h`` cover the 24 hours that end with the
    payment's own time, itself included; ``previous_ts`` is the latest earlier
    time; ``usual_amount`` is the mean of the ``days`` times 24 hours before, NULL
    without any amount; ``new_category`` is true if no earlier payment has the
    same category, whatever its case, with NULL as a category of its own.  NaN
    amounts are left out of sums and means.
    """
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    payments = _first_of_category(silver).select(
        "transaction_id", "customer_id", "transaction_ts", "amount",
        (F.col("_category_since") == F.col("transaction_ts")).alias("new_category"),
        F.unix_micros("transaction_ts").alias("_at"),
        F.unix_date(parsing.utc_date("transaction_ts")).cast("long").alias("_day"),
        money.as_decimal(amount).alias("_exact"),
        money.beyond_decimal(amount).alias("_beyond"),
        amount.isNotNull().cast("long").alias("_n"),
    )
    moved = [
        payments.select("customer_id", (F.col("_at") + n * parsing.MICROS_PER_DAY).alias("_at"), (F.col("_day") + n).alias("_day"), *_SUMS)
        .withColumn("_kind", F.lit(kind))
        for kind, n in (("yesterday", 1), ("oldest", days))
    ]
    between = _earlier_days(payments, days).withColumn("_kind", F.lit("between"))
    rows = payments.withColumn("_kind", F.lit("own"))
    for part in (*moved, between):
        rows = rows.unionByName(part, allowMissingColumns=True)

    clock = Window.partitionBy(*_KEY).orderBy("_at")
    back = Window.partitionBy(*_KEY).orderBy(F.desc("_at"))
    first, here = Window.unboundedPreceding, Window.currentRow
    upto, before = clock.rangeBetween(first, here), clock.rangeBetween(first, -1)
    since, after = back.rangeBetween(first, here), back.rangeBetween(first, -1)
    whole = Window.partitionBy(*_KEY)

    def of(kind: str, value: str | Column) -> Column:
        return F.when(F.col("_kind") == kind, F.col(value) if isinstance(value, str) else value)

    def total(parts: list[tuple[str, Window]]) -> tuple[Column, Column]:
        """Sum (exact amounts as decimals, then those beyond) and number of the amounts in all parts."""
        exact, beyond, n = (
            sum((F.coalesce(F.sum(of(kind, c)).over(w), F.lit(0)) for kind, w in parts[1:]),
                F.coalesce(F.sum(of(parts[0][0], c)).over(parts[0][1]), F.lit(0)))
            for c in _SUMS
        )
        return exact.cast("double") + beyond, n

    one = F.lit(1)
    last_day, _ = total([("own", upto), ("yesterday", after)])
    usual, amounts = total([("own", before), ("between", whole), ("oldest", since)])
    found = rows.select(
        "*",
        (F.count(of("own", one)).over(upto) + F.count(of("yesterday", one)).over(after)).alias("payments_24h"),
        last_day.alias("amount_24h"),
        F.coalesce(F.max(of("own", "_at")).over(before), F.max(of("between", "_last")).over(whole)).alias("_previous"),
        F.try_divide(usual, amounts).alias("usual_amount"),
    )
    return found.where("_kind = 'own'").select(
        "transaction_id", "customer_id", "transaction_ts", "amount", "payments_24h", "amount_24h",
        F.timestamp_micros("_previous").alias("previous_ts"), "usual_amount", "new_category",
    )
