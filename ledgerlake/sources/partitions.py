"""Replace single partitions of a stored Parquet table, and list what its partitions hold.

New contents are first written whole beside the table and then swapped in.  If
a job is stopped between the two, the copy is still there, and
:func:`finish_swap` puts it in place; nothing is lost.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Beside the data in a table's folder; readers skip names that start with an underscore.
SWAP_FOLDER = "_swap"


def _file_system(spark: SparkSession, path: str) -> tuple:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def replace_partitions(
    spark: SparkSession, path: str, rows: DataFrame, by: str, files: Column | None = None, among: list | None = None,
    together: bool = False,
) -> None:
    """Replace the partitions of the table at ``path`` that ``rows`` has rows for; all others keep their files.

    Partitions listed in ``among`` that ``rows`` has no row for are left empty.

    Call :func:`finish_swap` before reading a table to change it.  ``rows`` may
    read the table itself.  Each partition gets as many files as the
    column ``files`` says, or a few that suit its size.  A column ``_files`` of
    ``rows`` is not written.  ``together`` says that a partition's rows lie together
    already, as those filtered from a table with the same partitions do; they are
    then written without a shuffle.
    """
    copy = f"{path}/{SWAP_FOLDER}"
    rows.write.parquet(copy, mode="overwrite", compression="zstd")
    new = spark.read.schema(rows.schema).parquet(copy)
    _swap_in(spark, path, new, by, files, together)
    if among:
        filled = {r[0] for r in new.select(by).distinct().collect()}  # one value per partition
        columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.drop(by).schema]
        nothing = spark.range(1).where(F.lit(False)).select(*columns)

        def leave_empty(value: object) -> None:
            name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
            nothing.write.parquet(f"{path}/{by}={name}", mode="overwrite")

        with ThreadPoolExecutor(16) as writers:  # tiny jobs, whose cost is waiting for the file system
            list(writers.map(leave_empty, set(among) - filled))
    system, folder = _file_system(spark, copy)
    system.delete(folder, True)  # written above


def _swap_in(spark: SparkSession, path: str, rows: DataFrame, by: str, files: Column | None, together: bool = False) -> None:
    if together:
        dealt = rows
    elif files is None:
        dealt = rows.hint("rebalance", by)
    else:
        number = F.pmod(F.xxhash64(*rows.columns), files)
        dealt = rows.withColumn("_file", number).repartition(by, "_file").drop("_file", "_files")
    dealt.write.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite", partitionBy=by, compression="zstd")


def finish_swap(spark: SparkSession, path: str, schema: StructType, by: str) -> bool:
    """Put in place what a stopped :func:`replace_partitions` left complete; true if there was anything."""
    copy = f"{path}/{SWAP_FOLDER}"
    system, _ = _file_system(spark, copy)
    if not system.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{copy}/_SUCCESS")):
        return False
    _swap_in(spark, path, spark.read.schema(schema).parquet(copy), by, None)
    # An empty copy marks the swap as done; it holds no rows to put in place again.
    spark.createDataFrame([], schema).write.parquet(copy, mode="overwrite")
    return True


def partition_files(spark: SparkSession, path: str, schema: StructType, by: str) -> DataFrame:
    """Rows, data files and bytes of every partition, read from file metadata and row counts only."""
    files = spark.read.schema(schema).parquet(path).groupBy(by, "_metadata.file_path", "_metadata.file_size")
    return files.agg(F.count(F.lit(1)).alias("n")).groupBy(by).agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")
    )
