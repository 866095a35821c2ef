"""Type-2 customer profile history and lookups against it.

Each raw profile row becomes one version.  Versions of a customer are ordered
by ``profile_updated_at`` (NULL first) and then by ``record_hash`` so that the
order does not depend on partitioning.  A version is valid from the UTC date
of its update to the day before the next version's update; the last version
is current.  The window is partitioned by customer, and a customer has only
a handful of versions, so no task holds more than one customer's versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import parsing
from ledgerlake.operators.joins import join_as_of, join_lookup
from ledgerlake.sources import schemas


def record_hash() -> Column:
    """SHA-256 hex of name, segment, city and score text joined by '||' (NULLs skipped)."""
    return F.sha2(
        F.concat_ws(
            "||",
            F.col("customer_name"),
            F.col("risk_segment"),
            F.col("city"),
            F.col("risk_score").cast("string"),
        ),
        256,
    )


#: A customer's versions take this many consecutive keys.
VERSIONS_PER_CUSTOMER = 1_000_000


def surrogate_key(customer_id: Column, version: Column) -> Column:
    """A stable bigint key of a customer's version.

    An id of the feed's own form (``C`` and ten digits) gives a positive key made
    of its digits and the version number, so no two versions share one.  Any other
    id, and a version beyond ``VERSIONS_PER_CUSTOMER``, gives a negative key from
    the first 15 hex digits of SHA-256 over id and version number.
    """
    digest = F.sha2(F.concat_ws("#", customer_id, version.cast("string")), 256)
    hashed = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    number = F.substring(customer_id, 2, 10).try_cast("long") * VERSIONS_PER_CUSTOMER + version
    regular = customer_id.rlike("^C[0-9]{10}\\z") & (version < VERSIONS_PER_CUSTOMER)
    return F.when(regular, number).otherwise(-hashed - 1)


def version_order() -> Window:
    return Window.partitionBy("customer_id").orderBy(
        F.col("profile_updated_at").asc_nulls_first(), F.col("record_hash").asc_nulls_first()
    )


def profile_history(customers: DataFrame, with_update_time: bool = False) -> DataFrame:
    """Build the SCD2 history: one row per raw profile row, values untrimmed.

    ``valid_to`` may precede ``valid_from`` for two updates on one day, as the
    ranges are day-granular.  With ``with_update_time`` the update instant and
    the next version's instant are kept for point-in-time lookups.
    """
    order = version_order()
    hashed = customers.withColumn("record_hash", record_hash())
    version = F.row_number().over(order)
    next_update = F.lead("profile_updated_at").over(order)
    is_last = F.lead(F.lit(1)).over(order).isNull()
    staged = hashed.select(
        "*",
        version.alias("_version"),
        next_update.alias("_next_update"),
        is_last.alias("is_current"),
    )
    cols = [
        surrogate_key(F.col("customer_id"), F.col("_version")).alias("customer_sk"),
        "customer_id",
        "customer_name",
        "risk_segment",
        "city",
        "risk_score",
        parsing.utc_date("profile_updated_at").alias("valid_from"),
        F.when(~F.col("is_current"), F.date_sub(parsing.utc_date("_next_update"), 1)).alias("valid_to"),
        "is_current",
        "record_hash",
    ]
    if with_update_time:
        cols += ["profile_updated_at", F.col("_next_update").alias("next_updated_at")]
    return staged.select(*cols)


def current_profiles(history: DataFrame) -> DataFrame:
    """Each customer's current version: key, id, name, segment, city and valid_from."""
    return history.where(F.col("is_current")).select(
        "customer_sk", "customer_id", "customer_name", "risk_segment", "city", "valid_from"
    )


def attach_current_profile(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Add the current risk_segment and city to each fact row (left join, no fan-out)."""
    current = history.where(F.col("is_current")).select("customer_id", "risk_segment", "city")
    return join_lookup(facts, current, "customer_id")


def attach_profile_as_of(facts: DataFrame, history_with_times: DataFrame, ts_col: str = "transaction_ts") -> DataFrame:
    """Add risk_segment and city of the version in force at each fact's time.

    The version in force is the one with the latest update not after the
    fact's time; among versions with the same update time the last in history
    order wins.  Each version covers ``[update, next update)`` so exactly one
    version matches; facts before a customer's first dated version get NULLs.
    The join is an equi-join on customer id with a range filter, so a fact is
    compared only with its own customer's versions.
    """
    dated = history_with_times.where(F.col("profile_updated_at").isNotNull())
    versions = dated.select("customer_id", "profile_updated_at", "next_updated_at", "risk_segment", "city")
    return join_as_of(facts, versions, "customer_id", ts_col, "profile_updated_at", "next_updated_at")


HISTORY_COLUMNS = schemas.column_names(schemas.PROFILE_HISTORY)
