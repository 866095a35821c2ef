"""Merging newly arrived profile versions into the type-2 history table.

The history table is Parquet partitioned by a hash bucket of the customer
id.  A merge rewrites only the buckets of customers in the batch
(copy-on-write with dynamic partition overwrite): those buckets' rows plus
the batch's new versions are re-derived -- ranges and current flags come
from the same ordering as a full build -- and replace their partitions.

A version is identified by its whole content (id, name, segment, city,
score, update time).  A batch inserts only the copies the table does not
already hold, so reapplying a batch changes nothing.  Surrogate keys of
written rows are kept; a new version of a customer gets the key of the next
version number after the ones the customer already has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from ledgerlake.functions import parsing
from ledgerlake.operators import history as hist
from ledgerlake.sources import schemas
from ledgerlake.sources.scratch import stored

DEFAULT_BUCKETS = 16

# The stored table: the history columns, the update instant that orders
# versions, and the customer's bucket.
STORED = StructType(
    list(schemas.PROFILE_HISTORY.fields)
    + [StructField("profile_updated_at", TimestampType(), True), StructField("bucket", IntegerType(), True)]
)
_PROFILE_COLUMNS = ["customer_id", "customer_name", "risk_segment", "city", "risk_score", "profile_updated_at"]


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")


def _derive(versions: DataFrame) -> DataFrame:
    """Ranges and current flags for all versions of the customers in ``versions``."""
    order = hist.version_order()
    nxt = F.lead("profile_updated_at").over(order)
    is_current = F.lead(F.lit(1)).over(order).isNull()
    staged = versions.select("*", nxt.alias("_next"), is_current.alias("_is_current"))
    return staged.select(
        "customer_sk",
        "customer_id",
        "customer_name",
        "risk_segment",
        "city",
        "risk_score",
        parsing.utc_date("profile_updated_at").alias("valid_from"),
        F.when(~F.col("_is_current"), F.date_sub(parsing.utc_date("_next"), 1)).alias("valid_to"),
        F.col("_is_current").alias("is_current"),
        "record_hash",
        "profile_updated_at",
        "bucket",
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(path).select(*[f.name for f in STORED.fields])


def create_empty(spark: SparkSession, path: str) -> None:
    """Write an empty history table at ``path``."""
    spark.createDataFrame([], STORED).write.mode("overwrite").partitionBy("bucket").parquet(path)


def _with_new_versions(rows: DataFrame) -> DataFrame:
    """Stored versions, and those new ones (without a key) that the table does not hold yet, with their keys.

    All steps work within a customer, whose rows are brought together once.  The
    record hash follows from the other columns and is made after that.
    """
    rows = rows.repartition("customer_id").withColumn("record_hash", hist.record_hash())
    copies = Window.partitionBy(*_PROFILE_COLUMNS, "record_hash")
    held = F.count("customer_sk").over(copies)
    place = F.row_number().over(copies.orderBy(F.col("customer_sk").asc_nulls_last()))
    rows = rows.withColumns({"_held": held, "_place": place})
    # A new copy's place counts the held ones before it; as many new copies as there are held ones are known.
    rows = rows.where(F.col("customer_sk").isNotNull() | (F.col("_place") > 2 * F.col("_held"))).drop("_held", "_place")
    known = F.count("customer_sk").over(Window.partitionBy("customer_id"))
    so_far = hist.version_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = known + F.count_if(F.col("customer_sk").isNull()).over(so_far)
    numbered = rows.withColumn("_version", number)
    key = F.coalesce("customer_sk", hist.surrogate_key(F.col("customer_id"), F.col("_version")))
    return numbered.withColumn("customer_sk", key).drop("_version")


def merge_batch(spark: SparkSession, path: str, batch: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge raw profile rows into the history table at ``path``."""
    incoming = batch.select(F.lit(None).cast("long").alias("customer_sk"), *_PROFILE_COLUMNS, _bucket(buckets).alias("bucket"))
    touched = sorted(r[0] for r in incoming.select("bucket").distinct().collect())
    if not touched:
        return
    current = read_history(spark, path).where(F.col("bucket").isin(touched)).select(*incoming.columns)
    rebuilt = _derive(_with_new_versions(current.unionByName(incoming)))
    # Stored before overwriting: the rebuilt rows are read from the table itself.
    rebuilt = stored(spark, rebuilt.drop("record_hash"), "merged-profiles").withColumn("record_hash", hist.record_hash())
    (
        rebuilt.select(*[f.name for f in STORED.fields])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def batch_months(customers: DataFrame) -> list:
    """Distinct UTC months of profile_updated_at in arrival order, NULL first."""
    months = customers.select(parsing.utc_month_start("profile_updated_at").alias("m")).distinct().collect()
    return sorted((r["m"] for r in months), key=lambda m: (m is not None, m))


def month_batch(customers: DataFrame, month) -> DataFrame:
    m = parsing.utc_month_start("profile_updated_at")
    return customers.where(m.isNull() if month is None else m == F.lit(month))
