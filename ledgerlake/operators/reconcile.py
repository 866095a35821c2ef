"""Reconciliation of row counts and amounts between the layers.

Each figure is a one-row aggregate.  The aggregates are stacked with
``unionByName`` and folded into one row, from which the checks are unpivoted,
so the whole report is one lazy plan with no cross join.  Sums are exact
decimals rounded half up; an empty sum is 0 and a NaN amount makes a sum NaN,
and NaN never reconciles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import money, parsing


def _fold(parts: list[DataFrame]) -> DataFrame:
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    cols = []
    for part in parts:
        cols += part.columns
    return stacked.agg(*[F.max(c).alias(c) for c in dict.fromkeys(cols)])


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def _sum(df: DataFrame, column: str, name: str, keep_nan: bool = True) -> DataFrame:
    stats = df.agg(*money.amount_stats(column, name))
    value = money.rounded_total(name, empty_as_zero=True, keep_nan=keep_nan)
    return stats.select(value.alias(name))


def _equal_at_cents(left: Column, right: Column) -> Column:
    both_numbers = ~F.isnan(left) & ~F.isnan(right)
    return F.when(both_numbers & (F.round(left, 2) == F.round(right, 2)), "PASS").otherwise("FAIL")


def _checks(rows: list[tuple[int, str, Column, Column, str | None]], with_details: bool) -> list[Column]:
    structs = []
    for order, name, left, right, details in rows:
        left_d, right_d = left.cast("double"), right.cast("double")
        fields = [
            F.lit(order).alias("check_order"),
            F.lit(name).alias("check_name"),
            left_d.alias("left_value"),
            right_d.alias("right_value"),
            _equal_at_cents(left_d, right_d).alias("status"),
        ]
        if with_details:
            fields.append(F.lit(details).alias("details"))
        structs.append(F.struct(*fields))
    return structs


def reconciliation_report(
    raw: DataFrame, bronze: DataFrame, rejected: DataFrame, silver: DataFrame, monthly_revenue: DataFrame
) -> DataFrame:
    """Four checks, as the lakehouse job reports them.

    The second check derives valid rows as bronze minus rejected, so both of
    its sides are the bronze count by construction; the strict report
    measures it instead.  The third removes rejects by transaction id: a
    rejected row with a NULL id is not removed, and a valid row that shares
    an id with a reject is.
    """
    rejected_ids = rejected.select("transaction_id").where(F.col("transaction_id").isNotNull()).distinct()
    bronze_valid = bronze.join(rejected_ids, "transaction_id", "left_anti")
    folded = _fold(
        [
            _count(raw, "raw_count"),
            _count(bronze, "bronze_count"),
            _count(rejected, "rejected_count"),
            _sum(bronze_valid, "amount", "bronze_valid_amount"),
            _sum(silver, "amount", "silver_amount"),
            _sum(monthly_revenue, "total_amount", "gold_amount"),
        ]
    )
    c = F.col
    rows = [
        (1, "raw_to_bronze_transaction_count", c("raw_count"), c("bronze_count"),
         "raw feed rows against bronze rows"),
        (2, "bronze_valid_plus_rejected_records", c("bronze_count"),
         (c("bronze_count") - c("rejected_count")) + c("rejected_count"),
         "bronze rows against valid (bronze minus rejected) plus rejected rows"),
        (3, "silver_amount_matches_bronze_valid_amount", c("bronze_valid_amount"), c("silver_amount"),
         "amount of bronze rows whose id is not rejected against the silver amount"),
        (4, "gold_monthly_amount_matches_silver_amount", c("silver_amount"), c("gold_amount"),
         "silver amount against the monthly revenue totals"),
    ]
    return folded.select(F.inline(F.array(*_checks(rows, with_details=True))))


def strict_reconciliation_report(
    raw: DataFrame, bronze: DataFrame, classified: DataFrame, silver: DataFrame,
    rejected: DataFrame, monthly_revenue: DataFrame,
) -> DataFrame:
    """Four checks that expose hidden losses.

    Row conservation compares bronze with silver plus rejected as measured,
    and the amount check sums the bronze rows that pass silver's rules, each
    row judged on its own.  NaN amounts are left out of every sum.
    """
    folded = _fold(
        [
            _count(raw, "raw_count"),
            _count(bronze, "bronze_count"),
            _count(silver, "silver_count"),
            _count(rejected, "rejected_count"),
            _sum(classified.where(F.col("is_silver")), "amount", "bronze_valid_amount", keep_nan=False),
            _sum(silver, "amount", "silver_amount", keep_nan=False),
            _sum(monthly_revenue, "total_amount", "gold_amount", keep_nan=False),
        ]
    )
    c = F.col
    rows = [
        (1, "raw_to_bronze_transaction_count", c("raw_count"), c("bronze_count"), None),
        (2, "bronze_valid_plus_rejected_records", c("bronze_count"), c("silver_count") + c("rejected_count"), None),
        (3, "silver_amount_matches_bronze_valid_amount", c("bronze_valid_amount"), c("silver_amount"), None),
        (4, "gold_monthly_amount_matches_silver_amount", c("silver_amount"), c("gold_amount"), None),
    ]
    return folded.select(F.inline(F.array(*_checks(rows, with_details=False))))


def monthly_reconciliation(
    raw: DataFrame, bronze: DataFrame, valid: DataFrame, rejected: DataFrame, silver: DataFrame, monthly_revenue: DataFrame
) -> DataFrame:
    """The four strict checks for every UTC month of event time in the raw feed; NULL is a month of its own.

    ``valid`` holds the bronze rows that satisfy silver's rules.  Each frame is
    summed up by month on its own and the sums are stacked, so no layer is joined
    with another.  NaN amounts are left
    out; gold is compared with silver without the revenue groups that hold one.
    """
    month = F.trunc("event_date", "month").alias("month")
    one = F.count(F.lit(1))

    def sums(source: str, target: str, when: Column | None = None) -> list[Column]:
        value = (lambda c: F.col(c)) if when is None else (lambda c: F.when(when, F.col(c)))
        return [F.sum(value(f"{source}__{part}")).alias(f"{target}__{part}") for part in ("sum", "beyond")]

    groups = silver.groupBy(month, "currency", "merchant_category").agg(one.alias("n"), *money.amount_stats("amount", "a"))
    whole = ~F.coalesce(F.col("a__nan"), F.lit(False))
    gold = monthly_revenue.where(~F.isnan("total_amount"))
    parts = [
        raw.groupBy(parsing.utc_month_start(parsing.parse_event_time("transaction_ts")).alias("month")).agg(one.alias("raw_rows")),
        bronze.groupBy(month).agg(one.alias("bronze_rows")),
        valid.groupBy(month).agg(*money.amount_stats("amount", "valid")[:2]),
        rejected.groupBy(month).agg(one.alias("rejected_rows")),
        groups.groupBy("month").agg(F.sum("n").alias("silver_rows"), *sums("a", "silver"), *sums("a", "whole", whole)),
        gold.groupBy("month").agg(*money.amount_stats("total_amount", "gold")[:2]),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    by_month = stacked.groupBy("month").agg(*[F.sum(c).alias(c) for c in stacked.columns if c != "month"])
    rows = {c: F.coalesce(c, F.lit(0)) for c in ("raw_rows", "bronze_rows", "rejected_rows", "silver_rows")}
    amount = {c: money.rounded_total(c, empty_as_zero=True, keep_nan=False) for c in ("valid", "silver", "whole", "gold")}
    checks = [
        (1, "raw_to_bronze_transaction_count", rows["raw_rows"], rows["bronze_rows"], None),
        (2, "bronze_valid_plus_rejected_records", rows["bronze_rows"], rows["silver_rows"] + rows["rejected_rows"], None),
        (3, "silver_amount_matches_bronze_valid_amount", amount["valid"], amount["silver"], None),
        (4, "gold_monthly_amount_matches_silver_amount", amount["whole"], amount["gold"], None),
    ]
    report = by_month.where("raw_rows > 0").select("month", F.inline(F.array(*_checks(checks, with_details=False))))
    return report.select("check_name", "month", "left_value", "right_value", "status")


def row_conservation(bronze: DataFrame, silver: DataFrame, rejected: DataFrame) -> DataFrame:
    """Measured counts and the rows lost between bronze and silver plus rejected."""
    folded = _fold([_count(bronze, "bronze_count"), _count(silver, "silver_count"), _count(rejected, "rejected_count")])
    return folded.select(
        "bronze_count",
        "silver_count",
        "rejected_count",
        (F.col("bronze_count") - F.col("silver_count") - F.col("rejected_count")).alias("lost_records"),
    )


def valid_amount_not_in_rejects(bronze: DataFrame, rejected: DataFrame) -> DataFrame:
    """Sum of bronze amounts whose id is NOT IN the rejected ids, with SQL's NULL rules.

    SQL's ``NOT IN`` is evaluated as a partitioned anti join plus a one-row
    flag instead of Spark's null-aware anti join, which would have to
    broadcast the whole reject list: when any rejected id is NULL no row
    qualifies; a NULL bronze id qualifies only against an empty list; an
    empty sum is NULL.
    """
    ids = rejected.select("transaction_id")
    flags = ids.agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        F.count_if(F.col("transaction_id").isNull()).alias("rejected_null_ids"),
    )
    non_null_ids = ids.where(F.col("transaction_id").isNotNull()).distinct()
    kept = bronze.select("transaction_id", "amount").join(non_null_ids, "transaction_id", "left_anti")
    sums = kept.agg(
        *money.amount_stats(F.when(F.col("transaction_id").isNotNull(), F.col("amount")), "id_amt"),
        *money.amount_stats("amount", "all_amt"),
        F.count_if(F.col("transaction_id").isNotNull()).alias("id_rows"),
        F.count(F.lit(1)).alias("all_rows"),
    )
    folded = _fold([flags, sums])
    id_total = money.rounded_total("id_amt")
    all_total = money.rounded_total("all_amt")
    value = (
        F.when(F.col("rejected_rows") == 0, F.when(F.col("all_rows") > 0, all_total))
        .when(F.col("rejected_null_ids") > 0, F.lit(None).cast("double"))
        .when(F.col("id_rows") > 0, id_total)
    )
    return folded.select(value.cast("double").alias("valid_amount"))
