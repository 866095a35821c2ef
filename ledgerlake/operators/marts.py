"""Gold marts and analyst queries over silver payments.

All aggregates are plain ``groupBy`` so Spark combines partial aggregates on
the map side before the shuffle; a hot customer therefore reaches the shuffle
as one row per map task.  Money totals are exact decimals rounded half up
(see ``ledgerlake.functions.money``).  Month buckets are UTC months.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import money, parsing, rules
from ledgerlake.operators import history as hist
from ledgerlake.operators.joins import join_lookup


def _with_month(silver: DataFrame) -> DataFrame:
    """Payments with their month, so that lookups need not carry the exact time along."""
    return silver.withColumn("month", parsing.utc_month_start("transaction_ts"))


def _risk_summary(joined: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    customers = (
        F.least(F.approx_count_distinct("customer_id", rsd), F.count(F.lit(1)))
        if approximate
        else F.countDistinct("customer_id")
    )
    return (
        joined.groupBy("month", "risk_segment", "city")
        .agg(
            customers.alias("active_customers"),
            F.count(F.lit(1)).alias("transaction_count"),
            *money.amount_stats("amount", "amt"),
            F.count_if(F.col("is_high_value")).alias("high_value_transactions"),
        )
        .select(
            "month",
            "risk_segment",
            "city",
            F.col("active_customers").cast("long").alias("active_customers"),
            "transaction_count",
            money.rounded_total("amt").alias("total_amount"),
            money.rounded_mean("amt").alias("avg_transaction_amount"),
            F.col("high_value_transactions").cast("long").alias("high_value_transactions"),
        )
    )


def customer_risk_summary(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly activity by the customer's *current* risk segment and city.

    Past months also use today's profile, and amounts of different currencies
    are added together unconverted; both are how the summary is defined.
    NULL segment or city form their own groups.
    """
    return _risk_summary(hist.attach_current_profile(_with_month(silver), history))


def approx_customer_risk_summary(silver: DataFrame, history: DataFrame, rsd: float = 0.02) -> DataFrame:
    """The same summary with HyperLogLog++ distinct customer counts (capped at the row count)."""
    return _risk_summary(hist.attach_current_profile(_with_month(silver), history), approximate=True, rsd=rsd)


def risk_summary_point_in_time(silver: DataFrame, history_with_times: DataFrame) -> DataFrame:
    """The summary using the profile version in force at each payment's time."""
    return _risk_summary(hist.attach_profile_as_of(_with_month(silver), history_with_times))


def monthly_revenue_summary(silver: DataFrame) -> DataFrame:
    """Monthly count, total and mean by currency and merchant category."""
    return (
        silver.withColumn("month", parsing.utc_month_start("transaction_ts"))
        .groupBy("month", "currency", "merchant_category")
        .agg(F.count(F.lit(1)).alias("transaction_count"), *money.amount_stats("amount", "amt"))
        .select(
            "month",
            "currency",
            "merchant_category",
            "transaction_count",
            money.rounded_total("amt").alias("total_amount"),
            money.rounded_mean("amt").alias("avg_amount"),
        )
    )


def customer_monthly_summary(silver: DataFrame) -> DataFrame:
    """Spend per customer and UTC month (month as a timestamp), mean unrounded."""
    return (
        silver.withColumn("month", parsing.utc_month_start_ts("transaction_ts"))
        .groupBy("customer_id", "month")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            *money.amount_stats("amount", "amt"),
            F.count_if(F.col("amount") >= rules.HIGH_VALUE_AMOUNT).alias("high_value_transactions"),
        )
        .select(
            "customer_id",
            "month",
            "transaction_count",
            money.plain_sum("amt").alias("monthly_spend"),
            money.plain_mean("amt").alias("avg_transaction_amount"),
            F.col("high_value_transactions").cast("long").alias("high_value_transactions"),
        )
    )


def _spend_window() -> Window:
    return Window.partitionBy("customer_id").orderBy("month")


def with_spend_trends(monthly: DataFrame) -> DataFrame:
    """Add the rolling mean of this and the two earlier active months, and the change
    from the previous active month.  Both count rows, so months without spend are
    skipped rather than treated as zero; one window spec means one sort."""
    w = _spend_window()
    return monthly.withColumn(
        "rolling_3_month_avg", F.avg("monthly_spend").over(w.rowsBetween(-2, Window.currentRow))
    ).withColumn("month_over_month_change", F.col("monthly_spend") - F.lag("monthly_spend").over(w))


def rolling_three_month_spend(monthly: DataFrame) -> DataFrame:
    return with_spend_trends(monthly).select("customer_id", "month", "monthly_spend", "rolling_3_month_avg")


def month_over_month_change(monthly: DataFrame) -> DataFrame:
    return with_spend_trends(monthly).select("customer_id", "month", "monthly_spend", "month_over_month_change")


def customer_spend_trends(monthly: DataFrame) -> DataFrame:
    return with_spend_trends(monthly).select(
        "customer_id",
        "month",
        "transaction_count",
        "monthly_spend",
        "rolling_3_month_avg",
        "month_over_month_change",
    )


def daily_amount_range(silver: DataFrame, start_date: _dt.date, end_date: _dt.date) -> DataFrame:
    """Rows and unrounded amount per event date in an inclusive range.

    Over a table partitioned by event_date the range filter prunes partitions.
    """
    return (
        silver.where(F.col("event_date").between(F.lit(start_date), F.lit(end_date)))
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("file_pruning_candidate_rows"), *money.amount_stats("amount", "amt"))
        .select("event_date", "file_pruning_candidate_rows", money.plain_sum("amt").alias("daily_amount"))
    )


def duplicate_transaction_ids(silver: DataFrame, tasks: int | None = None) -> DataFrame:
    """Transaction ids found in two or more silver rows, with how many.

    Nearly every id is a group of its own, so a task holds as many ids as it gets
    payments; ``tasks`` sets over how many they are dealt.
    """
    if tasks:
        silver = silver.select("transaction_id").repartition(tasks, "transaction_id")
    return (
        silver.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


def outlier_review_list(silver: DataFrame, threshold: float = rules.OUTLIER_AMOUNT) -> DataFrame:
    """Payments above the review threshold, largest first (NaN first)."""
    return (
        silver.where(F.col("amount") > threshold)
        .select("transaction_id", "customer_id", "amount", "currency", "event_date")
        .orderBy(F.col("amount").desc())
    )


def reject_reason_counts(rejected: DataFrame) -> DataFrame:
    """Quarantined rows per event date and reason (NULL date is a group)."""
    return rejected.groupBy("event_date", "reject_reason").agg(F.count(F.lit(1)).alias("n"))


def approx_amount_quantiles(silver: DataFrame, probabilities: list[float] | None = None, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of silver amounts (NaN excluded), one row per probability.

    The sketch is mergeable, so it is built map-side and combined once; with
    the default accuracy each value's rank is within 0.01 % of n of the target.
    """
    probs = probabilities or [i / 10 for i in range(1, 10)]
    values = silver.where(~F.isnan("amount") & F.col("amount").isNotNull()).agg(
        F.percentile_approx("amount", F.array(*[F.lit(p) for p in probs]), accuracy).alias("q")
    )
    return values.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("amount")))
    ).select(F.col("col.p").alias("p"), F.col("col.amount").alias("amount"))


def account_spend_by_type(silver: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly spend per account type and region, whoever owns the account.

    Case and spaces at the ends of type and region do not matter.  Payments
    without a known account are kept under NULL.
    """
    kinds = accounts.select(
        "account_id", *[F.lower(parsing.strip_spaces(c)).alias(c) for c in ("account_type", "region")]
    ).dropDuplicates(["account_id"])
    month = parsing.utc_month_start("transaction_ts").alias("month")
    paid = join_lookup(silver.select("account_id", "amount", month), kinds, "account_id")
    return paid.groupBy("month", "account_type", "region").agg(
        F.count(F.lit(1)).alias("transaction_count"), *money.amount_stats("amount", "amt")
    ).select(
        "month", "account_type", "region", "transaction_count",
        money.plain_sum("amt").alias("monthly_spend"), money.plain_mean("amt").alias("avg_transaction_amount"),
    )


def month_close_restatement(silver: DataFrame) -> DataFrame:
    """Per month and currency: payments received before the month had closed, and those that came later.

    A month closes when the next UTC month starts.  NaN amounts count as payments
    but not in the sums.
    """
    month = parsing.utc_month_start("transaction_ts")
    is_late = parsing.utc_month_start("received_at") > month
    number = F.when(~F.isnan("amount"), F.col("amount"))
    parts = {"closed": ~is_late, "late": is_late}
    sums = [s for name, part in parts.items() for s in money.amount_stats(F.when(part, number), name)]
    totals = silver.groupBy(month.alias("month"), "currency").agg(
        *[F.count_if(part).alias(f"{name}_count") for name, part in parts.items()], *sums
    )
    amounts = {name: F.coalesce(money.plain_sum(name), F.lit(0.0)).alias(f"{name}_amount") for name in parts}
    return totals.select("month", "currency", "closed_count", amounts["closed"], "late_count", amounts["late"])
