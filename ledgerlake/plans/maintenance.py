"""Keeping stored layer tables up to date: daily loads, late profiles, erasure, merging small files, and checks."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import settings
from ledgerlake.functions import parsing
from ledgerlake.operators import history as hist
from ledgerlake.operators import layers, marts, reconcile
from ledgerlake.plans import payments
from ledgerlake.sources import partitions, readers
from ledgerlake.sources.scratch import stored

LOADS_SCHEMA = "load_date date"
BRONZE, REJECTED, SILVER = "bronze.transactions", "bronze.rejected_transactions", "silver.clean_transactions"
FEATURES = "silver.transaction_monitoring_features"
HISTORY = "silver.customer_profile_history"
RISK, REVENUE = "gold.customer_risk_summary", "gold.monthly_revenue_summary"
#: Merged data files are about this large.
FILE_BYTES = 128 << 20


def _path(spark: SparkSession, table: str, lake_dir: str | None) -> str:
    layer, folder, *_ = payments.LAYER_TABLES[table]
    return settings.layer_path(spark, layer, folder, lake_dir)


def _read(spark: SparkSession, table: str, lake_dir: str | None) -> DataFrame:
    return readers.read_layer(spark, _path(spark, table, lake_dir), payments.LAYER_TABLES[table][3])


def _loads_path(spark: SparkSession, lake_dir: str | None) -> str:
    return settings.output_path(spark, "loads", root=lake_dir)


def forget_loads(spark: SparkSession, lake_dir: str | None = None) -> None:
    """Start an empty record of daily loads, as a full refresh does."""
    spark.createDataFrame([], LOADS_SCHEMA).write.parquet(_loads_path(spark, lake_dir), mode="overwrite")


def _among(column: str, values: list) -> Column:
    """True for rows whose value is in the list, NULL included."""
    return F.col(column).isin([v for v in values if v is not None]) | (F.col(column).isNull() & F.lit(None in values))


def finish_stopped_changes(spark: SparkSession, lake_dir: str | None = None) -> None:
    """Put in place whatever a stopped load or merge had ready for any partitioned layer table."""
    for table, (_, _, parts, schema) in payments.LAYER_TABLES.items():
        if parts:
            partitions.finish_swap(spark, _path(spark, table, lake_dir), schema, parts[0])


def load_day(
    spark: SparkSession, raw: DataFrame, customers: DataFrame, load_date: _dt.date, lake_dir: str | None = None
) -> DataFrame:
    """Add the payments received on one UTC date to the stored layers, late events included.

    Only partitions that gain payments are written: event dates in bronze and
    silver, and the gold months they lie in, which are summed up again from
    stored silver.  A partition's new content is what it held from other load
    dates plus the day's rows, so a load that was stopped halfway can simply be
    run again.  Complete loads are recorded, and loading a recorded day changes
    nothing.

    Returns the partitions that hold payments of that day: ``table_name``,
    ``partition_date``, ``new_payments`` and ``total_payments``.
    """
    received = parsing.utc_date("received_at")
    finish_stopped_changes(spark, lake_dir)
    if spark.read.schema(LOADS_SCHEMA).parquet(_loads_path(spark, lake_dir)).where(F.col("load_date") == F.lit(load_date)).isEmpty():
        arrived = layers.bronze_transactions(raw.where(received == F.lit(load_date)), settings.load_time())
        judged = stored(spark, layers.classify_transactions(arrived, customers), "arrived-payments")

        def replace(table: str, rows: DataFrame, together: bool = False) -> None:
            by, schema = payments.LAYER_TABLES[table][2][0], payments.LAYER_TABLES[table][3]
            partitions.replace_partitions(spark, _path(spark, table, lake_dir), rows.select(*schema.names), by, together=together)

        def dates_of(rows: DataFrame) -> list:
            return [r[0] for r in rows.select("event_date").distinct().collect()]  # a few calendar days

        silver_rows = layers.silver_from_classified(judged)
        for table, rows in ((BRONZE, judged), (REJECTED, layers.rejected_from_classified(judged)), (SILVER, silver_rows)):
            held = _read(spark, table, lake_dir).where(_among("event_date", dates_of(rows)) & (received != F.lit(load_date)))
            replace(table, held.unionByName(rows.select(*held.columns)))
        dates = dates_of(silver_rows)
        silver = _read(spark, SILVER, lake_dir)
        replace(FEATURES, layers.monitoring_features(silver.where(_among("event_date", dates))), together=True)
        months = silver.where(F.trunc("event_date", "month").isin(sorted({d.replace(day=1) for d in dates})))
        replace(RISK, marts.customer_risk_summary(months, _read(spark, HISTORY, lake_dir)))
        replace(REVENUE, marts.monthly_revenue_summary(months))
        spark.createDataFrame([(load_date,)], LOADS_SCHEMA).write.parquet(_loads_path(spark, lake_dir), mode="append")
    return loaded_partitions(spark, load_date, lake_dir)


def loaded_partitions(spark: SparkSession, load_date: _dt.date, lake_dir: str | None = None) -> DataFrame:
    """Per stored payment table and partition: payments received on ``load_date``, and all payments, where there are any."""
    is_new = F.count_if(parsing.utc_date("received_at") == F.lit(load_date)).alias("new_payments")
    one = F.count(F.lit(1)).alias("total_payments")
    by_date = {t: _read(spark, t, lake_dir).groupBy("event_date").agg(is_new, one) for t in (BRONZE, REJECTED, SILVER)}
    new = by_date[SILVER].select("event_date", "new_payments")
    totals = {FEATURES: _read(spark, FEATURES, lake_dir).groupBy("event_date").agg(one)}
    for table in (RISK, REVENUE):
        count = F.sum("transaction_count").alias("total_payments")
        totals[table] = _read(spark, table, lake_dir).groupBy(F.col("month").alias("event_date")).agg(count)
    new_by_month = new.groupBy(F.trunc("event_date", "month").alias("event_date")).agg(F.sum("new_payments").alias("new_payments"))
    for table, total in totals.items():
        by_date[table] = total.join(new if table == FEATURES else new_by_month, "event_date")
    parts = [
        rows.select(F.lit(table).alias("table_name"), F.col("event_date").alias("partition_date"), "new_payments", "total_payments")
        for table, rows in by_date.items()
    ]
    return reduce(DataFrame.unionByName, parts).where("new_payments > 0")


def _replace(spark: SparkSession, table: str, rows: DataFrame, values: list, lake_dir: str | None, together: bool = False) -> None:
    """Give the listed partitions of a layer table the content ``rows``, which may be none for some of them."""
    _, _, parts, schema = payments.LAYER_TABLES[table]
    path = _path(spark, table, lake_dir)
    partitions.replace_partitions(spark, path, rows.select(*schema.names), parts[0], among=values, together=together)


def _months(dates: list) -> list:
    return sorted({d.replace(day=1) for d in dates if d is not None})


def replay_quarantine(spark: SparkSession, customers: DataFrame, lake_dir: str | None = None) -> DataFrame:
    """Judge the quarantined payments again with the profiles known by now, and bring every table up to date.

    Silver and its features are written anew from stored bronze, for the days
    that release a payment only; bronze keeps its files.  Profiles that changed
    since the last run renew the history, and with it the risk summary of every
    month.  The quarantine comes last, so a run that was stopped can simply be
    repeated; when there is nothing to release, nothing is written.

    Returns, per event date with payments in quarantine before: ``quarantined``
    and of these ``released`` to silver, ``still_rejected`` and ``left_out``,
    whose only fault left is a NULL currency.
    """
    finish_stopped_changes(spark, lake_dir)
    judged = layers.classify_transactions(_read(spark, REJECTED, lake_dir).drop("reject_reason"), customers)
    still = F.col("reject_reason").isNotNull()
    report = judged.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("quarantined"),
        F.count_if("is_silver").alias("released"),
        F.count_if(still).alias("still_rejected"),
        F.count_if(~still & ~F.col("is_silver")).alias("left_out"),
    )
    report = stored(spark, report, "replayed-quarantine")
    changed = report.where("still_rejected < quarantined").select("event_date", "released").collect()  # calendar days
    days = [r.event_date for r in changed if r.released]
    if days:
        bronze = _read(spark, BRONZE, lake_dir).where(_among("event_date", days))
        _replace(spark, SILVER, layers.silver_transactions(bronze, customers), days, lake_dir)
        silver = _read(spark, SILVER, lake_dir)
        features = layers.monitoring_features(silver.where(_among("event_date", days)))
        _replace(spark, FEATURES, features, days, lake_dir, together=True)
        in_months = silver.where(F.trunc("event_date", "month").isin(_months(days)))
        _replace(spark, REVENUE, marts.monthly_revenue_summary(in_months), _months(days), lake_dir)
    history, held = hist.profile_history(customers), _read(spark, HISTORY, lake_dir)
    renewed = history.count() != held.count() or not history.exceptAll(held).isEmpty()
    if days or renewed:
        risk = marts.customer_risk_summary(_read(spark, SILVER, lake_dir), history)
        payments.write_layer(spark, risk, RISK, lake_dir)
    if renewed:
        payments.write_layer(spark, history, HISTORY, lake_dir)
    if changed:
        days = [r.event_date for r in changed]
        _replace(spark, REJECTED, judged.where(still & _among("event_date", days)), days, lake_dir)
    return report


def erase_customers(spark: SparkSession, customer_ids: list[str], lake_dir: str | None = None) -> DataFrame:
    """Remove all rows of the given customers from the stored layers, and correct the gold summaries.

    Ids match whatever their case and spaces at both ends.  Daily partitions
    without such rows keep their files; no file that holds one stays.  Bronze
    comes last and tells which days are concerned, so a run that was stopped can
    simply be repeated.  Returns ``table_name, rows_before, rows_after``.
    """
    finish_stopped_changes(spark, lake_dir)
    asked = [i.strip(" ").lower() for i in customer_ids]
    theirs = F.coalesce(F.lower(parsing.strip_spaces("customer_id")).isin(asked), F.lit(False))

    def sizes(name: str) -> DataFrame:
        tables = [_read(spark, t, lake_dir).agg(F.count(F.lit(1)).alias(name)).withColumn("table_name", F.lit(t)) for t in payments.LAYER_TABLES]
        return stored(spark, reduce(DataFrame.unionByName, tables), "table-sizes")

    def days_of(table: str) -> list:
        return [r[0] for r in _read(spark, table, lake_dir).where(theirs).select("event_date").distinct().collect()]  # calendar days

    def erase(table: str, days: list) -> None:
        if days:
            _replace(spark, table, _read(spark, table, lake_dir).where(_among("event_date", days) & ~theirs), days, lake_dir, together=True)

    before, concerned = sizes("rows_before"), days_of(BRONZE)
    for table in (REJECTED, SILVER, FEATURES):
        erase(table, days_of(table))
    history = _read(spark, HISTORY, lake_dir)
    if not history.where(theirs).isEmpty():
        payments.write_layer(spark, stored(spark, history.where(~theirs), "kept-profiles"), HISTORY, lake_dir)
    months = _months(concerned)
    if months:
        silver = _read(spark, SILVER, lake_dir).where(F.trunc("event_date", "month").isin(months))
        _replace(spark, RISK, marts.customer_risk_summary(silver, _read(spark, HISTORY, lake_dir)), months, lake_dir)
        _replace(spark, REVENUE, marts.monthly_revenue_summary(silver), months, lake_dir)
    erase(BRONZE, concerned)
    return before.join(sizes("rows_after"), "table_name").select("table_name", "rows_before", "rows_after")


def compact_layers(spark: SparkSession, lake_dir: str | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the small files in the daily partitions of the layer tables, changing no row.

    A partition of up to ``file_bytes`` ends as one file, a larger one as files
    of about that size.  Partitions that have no more files than that keep
    theirs.  Returns ``table_name, event_date, row_count, files_before,
    files_after`` for every partition.
    """
    finish_stopped_changes(spark, lake_dir)
    reports = []
    for table in (BRONZE, REJECTED, SILVER, FEATURES):
        path, schema = _path(spark, table, lake_dir), payments.LAYER_TABLES[table][3]
        wanted = F.ceil(F.col("bytes") / file_bytes)
        before = partitions.partition_files(spark, path, schema, "event_date").withColumn("_files", wanted)
        before = stored(spark, before, "partition-files")
        crowded = before.where("files > _files").select(F.col("event_date").alias("day"), "_files")
        days = [r.day for r in crowded.select("day").collect()]  # one row per calendar day
        if days:
            rows = _read(spark, table, lake_dir).where(_among("event_date", days))
            rows = rows.join(F.broadcast(crowded), F.col("event_date").eqNullSafe(F.col("day"))).drop("day")
            partitions.replace_partitions(spark, path, rows, "event_date", F.col("_files"))
        after = partitions.partition_files(spark, path, schema, "event_date").select(F.col("event_date").alias("day"), F.col("files").alias("files_after"))
        reports.append(
            before.join(after, F.col("event_date").eqNullSafe(F.col("day"))).select(
                F.lit(table).alias("table_name"), "event_date", "row_count", F.col("files").alias("files_before"), "files_after"
            )
        )
    return reduce(DataFrame.unionByName, reports)


def reconcile_stored_layers(spark: SparkSession, raw: DataFrame, customers: DataFrame, lake_dir: str | None = None) -> DataFrame:
    """Compare the layers as stored with the feed and with each other, month by month; also saved as CSV."""
    bronze = _read(spark, BRONZE, lake_dir)
    report = reconcile.monthly_reconciliation(
        raw,
        bronze,
        layers.silver_transactions(bronze, customers),
        _read(spark, REJECTED, lake_dir),
        _read(spark, SILVER, lake_dir),
        _read(spark, REVENUE, lake_dir),
    )
    report = stored(spark, report, "monthly-reconciliation")
    path = settings.output_path(spark, "reports", "monthly_reconciliation", root=lake_dir)
    report.orderBy("month", "check_name").coalesce(1).write.csv(path, mode="overwrite", header=True)
    return report


def stored_layer_reconciliation(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Refresh the lake from the feeds, then reconcile what it stored."""
    from ledgerlake.plans import jobs

    jobs.lakehouse_refresh(spark, data_dir, lake_dir)
    return reconcile_stored_layers(spark, payments.raw_transactions(spark, data_dir), payments.raw_customers(spark, data_dir), lake_dir)
