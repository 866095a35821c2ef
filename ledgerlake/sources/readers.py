"""Readers for the raw feeds, each under its fixed schema.

A feed may arrive as Parquet, CSV with a header, or JSON Lines; the format is
taken from the path's extension unless given.  Text formats are read in
permissive mode under the declared schema, so a value that does not fit its
type becomes NULL and no row is dropped.  Parquet keeps its own types and is
then cast with ``try_cast`` to the declared ones, which is free when they
already agree and turns a mismatched value into NULL otherwise.  Only the
declared columns are selected, so the scan reads no other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.sources import schemas


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lowered = path.rstrip("/").lower()
    for ext, name in ((".csv", "csv"), (".json", "json"), (".jsonl", "json"), (".parquet", "parquet")):
        if lowered.endswith(ext):
            return name
    return "parquet"


def read_fixed(spark: SparkSession, path: str, schema: StructType, fmt: str | None = None) -> DataFrame:
    """Read ``path`` under ``schema``: declared columns, declared types, all rows."""
    kind = _format_of(path, fmt)
    if kind == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    if kind == "json":
        return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
    df = spark.read.parquet(path)
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name).try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def table_path(data_dir: str, name: str) -> str:
    """Location of a named feed inside a folder of Parquet feeds."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_transactions(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The raw payment feed (ten columns, ``transaction_ts`` still text)."""
    return read_fixed(spark, path, schemas.RAW_TRANSACTIONS, fmt)


def read_customers(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The raw customer profile feed (six columns, several versions per customer)."""
    return read_fixed(spark, path, schemas.RAW_CUSTOMERS, fmt)


def read_accounts(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_fixed(spark, path, schemas.ACCOUNTS, fmt)


def read_merchant_categories(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_fixed(spark, path, schemas.MERCHANT_CATEGORIES, fmt)


def read_risk_scores(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_fixed(spark, path, schemas.RISK_SCORES, fmt)


def read_model_input(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a modelling frame with inferred types; a missing input fails the job.

    CSV input is typed by inference, with empty fields and ``NA`` read as
    missing and surrounding blanks ignored.  Parquet input keeps its types.
    """
    kind = _format_of(path, fmt)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        raise FileNotFoundError(f"modelling input not found: {path}")
    if kind == "csv":
        return (
            spark.read.option("header", True)
            .option("inferSchema", True)
            .option("nullValue", "NA")
            .option("ignoreLeadingWhiteSpace", True)
            .option("ignoreTrailingWhiteSpace", True)
            .csv(path)
        )
    if kind == "json":
        return spark.read.json(path)
    return spark.read.parquet(path)


def read_layer(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written layer table back under its schema, in schema column order.

    Giving the schema keeps an empty or all-NULL partitioned table readable and
    returns partition columns with their declared types.
    """
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
