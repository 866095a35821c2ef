"""Views of customers across feeds: groups tied by accounts, behaviour before a scoring, wide payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import money, parsing, rules
from ledgerlake.operators import history as hist
from ledgerlake.operators.components import components
from ledgerlake.operators.joins import join_as_of, join_lookup

#: Days of payments, the scoring date included, that describe a customer at that date.
BEHAVIOUR_DAYS = 90


def linked_customers(silver: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers who share accounts, directly or through others, with their group.

    A customer uses the accounts of their payments and those they own.
    Customers and accounts are the nodes of one graph, so an account with many
    customers has one link per customer instead of one per pair.  NULL and empty
    ids link nobody; customers linked to no one are absent.  The group is named
    after its smallest customer id.
    """
    used = silver.select("customer_id", "account_id").unionByName(accounts.select("customer_id", "account_id"))
    used = used.where((F.col("customer_id") != "") & (F.col("account_id") != "")).distinct()
    # Customers sort before accounts, so the smallest node of a group is a customer.
    nodes = components(used.select(F.concat(F.lit("0"), "customer_id").alias("a"), F.concat(F.lit("1"), "account_id").alias("b")))
    members = nodes.where(F.col("node").startswith("0")).select(
        F.substr("node", F.lit(2)).alias("customer_id"), F.substr("component", F.lit(2)).alias("group_id")
    )
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return join_lookup(members, sizes, "group_id", "inner").select("customer_id", "group_id", "group_size")


def scorings(scores: DataFrame) -> DataFrame:
    """Each customer's scorings, copies once, with the next date and whether the customer was high risk then."""
    order = Window.partitionBy("customer_id").orderBy("score_date")
    high = F.lower(F.trim("risk_segment")) == "high"
    return scores.dropDuplicates(["customer_id", "score_date"]).select(
        "customer_id",
        "score_date",
        "risk_score",
        F.lead("score_date").over(order).alias("next_score_date"),
        F.lead(high.cast("int")).over(order).alias("next_high"),
    )


def risk_features(
    scores: DataFrame, silver: DataFrame, categories: DataFrame, days: int = BEHAVIOUR_DAYS, tasks: int | None = None
) -> DataFrame:
    """Payment behaviour before each scoring, as it was known on that day, and the next scoring's outcome.

    A payment counts for a scoring if its event lies in the ``days`` days that end
    with the scoring date and it had been received by the end of that date.
    Payments are first summed up per customer, event date and the date from
    which they count, so the busiest customer brings a few rows per day to the
    join, however many payments they make.  Most customers pay once a day at most,
    so a task holds nearly a group per payment; ``tasks`` sets over how many tasks
    the payments are dealt for that, and then customers with their days and scorings.
    """
    if tasks:
        needed = ["customer_id", "event_date", "received_at", "merchant_category", "amount", "channel"]
        silver = silver.select(*needed).repartition(tasks, "customer_id", "event_date")
    risky = categories.where("category_group = 'high_risk'").select(
        F.col("merchant_category").alias("category"), F.lit(True).alias("is_risky")
    )
    known_from = F.greatest("event_date", parsing.utc_date("received_at")).alias("known_from")
    flagged = silver.withColumn("category", F.lower("merchant_category")).join(risky.distinct(), "category", "left")
    number = F.when(~F.isnan("amount"), F.col("amount"))
    daily = flagged.groupBy("customer_id", "event_date", known_from).agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum(money.as_decimal(number)).alias("exact_amount"),
        F.sum(money.beyond_decimal(number)).alias("large_amount"),
        F.count_if(rules.is_high_value("amount")).alias("high_value_count"),
        F.count_if(F.col("channel") == "card").alias("card_count"),
        F.count_if("is_risky").alias("high_risk_count"),
    )
    if tasks:
        daily, scores = daily.repartition(tasks, "customer_id"), scores.repartition(tasks, "customer_id")
    dates = scorings(scores)
    # Scorings are few beside days with payments, so these are looked up in a hash table instead of sorted.
    scored = dates.select(F.col("customer_id").alias("scored_id"), "score_date").hint("shuffle_hash").join(
        daily,
        (F.col("scored_id") == F.col("customer_id"))
        & (F.col("known_from") <= F.col("score_date"))
        & (F.col("event_date") > F.date_sub("score_date", days)),
    )
    counts = ["payment_count", "high_value_count", "card_count", "high_risk_count"]
    totals = scored.groupBy("customer_id", "score_date").agg(
        *[F.sum(c).alias(c) for c in counts], F.sum("exact_amount").alias("exact_amount"), F.sum("large_amount").alias("large_amount")
    )

    def or_zero(c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    return dates.join(totals, ["customer_id", "score_date"], "left").select(
        "customer_id",
        "score_date",
        "risk_score",
        F.coalesce("payment_count", F.lit(0)).alias("payment_count"),
        (or_zero("exact_amount") + or_zero("large_amount")).alias("total_amount"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts[1:]],
        "next_score_date",
        "next_high",
    )


def denormalised_payments(
    silver: DataFrame, accounts: DataFrame, categories: DataFrame, history_with_times: DataFrame, scores: DataFrame
) -> DataFrame:
    """Every silver payment with its account, category, and the profile and risk score in force at its time.

    No payment is dropped or doubled; whatever finds no match is NULL.
    """
    details = accounts.select("account_id", "account_type", "region").dropDuplicates(["account_id"])
    groups = categories.select(F.col("merchant_category").alias("category"), "category_group", "risk_weight")
    latest = scorings(scores).select("customer_id", "risk_score", "score_date", "next_score_date")
    wide = join_lookup(silver, details, "account_id")
    wide = wide.withColumn("category", F.lower("merchant_category")).join(groups.dropDuplicates(["category"]), "category", "left")
    wide = hist.attach_profile_as_of(wide, history_with_times)
    wide = join_as_of(wide, latest, "customer_id", "event_date", "score_date", "next_score_date")
    return wide.select(
        "transaction_id", "customer_id", "account_id", "merchant_category", "event_date",
        F.trunc("event_date", "month").alias("month"),
        "amount", "currency", "account_type", "region", "category_group", "risk_weight", "risk_segment", "city", "risk_score",
    )


#: What two rows of one payment have in common; the status and the times of arrival may differ.
PAYMENT_IDENTITY = [
    "transaction_id", "customer_id", "account_id", "merchant_category", "transaction_ts", "event_date", "amount", "currency", "channel",
]


def final_payments(silver: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per payment that the feed sent once or more, with the status received last.

    NULL equals NULL and NaN equals NaN.  Among versions received at the same
    time the last status in byte order counts, NULL before any text, so the
    order of rows does not matter.  A task sorts its payments, so ``tasks`` sets how
    many it holds; all rows of a payment are brought together first and sorted once.
    """
    if tasks:
        silver = silver.repartition(tasks, "transaction_id", "customer_id")
    last = F.max(F.struct("received_at", "status"))
    return silver.groupBy(*PAYMENT_IDENTITY).agg(
        last["status"].alias("status"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("version_count"),
    )


def with_reused_ids(payments: DataFrame) -> DataFrame:
    """Payments with ``id_reused``, true where another payment has the same transaction id."""
    ids = payments.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    reused = ids.select("transaction_id", F.lit(True).alias("id_reused")).hint("shuffle_hash")  # few, so payments need no sort
    found = F.coalesce("id_reused", F.when(F.col("transaction_id").isNotNull(), F.lit(False)))
    return join_lookup(payments, reused, "transaction_id").withColumn("id_reused", found)


SEGMENTS = ["low", "medium", "high"]


def risk_migration(scores: DataFrame) -> DataFrame:
    """How many customers moved from one risk segment to another between consecutive scoring dates.

    Texts other than the three segments, and NULL, count as ``unknown``; a customer
    who was scored on only one of the two dates is ``unscored`` on the other.
    ``share`` is the part of all customers with the same date and first segment.
    Every scoring takes part in two moves at most, so one aggregation per
    customer and pair of dates replaces a join of the feed with itself.
    """
    order = Window.orderBy("score_date")
    dates = scores.select("score_date").distinct().select(  # one row per calendar day at most
        "score_date", F.lag("score_date").over(order).alias("earlier"), F.lead("score_date").over(order).alias("later")
    )
    segment = F.lower(parsing.strip_spaces("risk_segment"))
    segment = F.when(segment.isin(SEGMENTS), segment).otherwise("unknown")
    leaves = F.struct(F.col("score_date").alias("from_date"), F.col("later").alias("to_date"), segment.alias("left"), F.lit(None).cast("string").alias("reached"))
    arrives = F.struct(F.col("earlier").alias("from_date"), F.col("score_date").alias("to_date"), F.lit(None).cast("string").alias("left"), segment.alias("reached"))
    moves = scores.join(F.broadcast(dates), "score_date").select("customer_id", F.inline(F.array(leaves, arrives)))
    unscored = F.lit("unscored")
    moves = moves.where("from_date IS NOT NULL AND to_date IS NOT NULL").groupBy("from_date", "to_date", "customer_id").agg(
        F.coalesce(F.max("left"), unscored).alias("from_segment"), F.coalesce(F.max("reached"), unscored).alias("to_segment")
    )
    counts = moves.groupBy("from_date", "to_date", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    all_leaving = F.sum("customers").over(Window.partitionBy("from_date", "from_segment"))
    return counts.withColumn("share", F.col("customers") / all_leaving)
