"""Tables that a job writes for its own later steps, in the shared scratch space.

Later steps then start from files that every executor can read, so a lost
executor never costs more than the step at hand, and a step used twice runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.settings import scratch_path


def stored(spark: SparkSession, df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch space and read it back."""
    path = scratch_path(spark, purpose)
    df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


class LatestTable:
    """A table that a loop writes anew in every step; the last step's goes once the new one is complete."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.purpose, self.path = spark, purpose, None

    def write(self, df: DataFrame) -> DataFrame:
        old, self.path = self.path, scratch_path(self.spark, self.purpose)
        df.write.parquet(self.path)
        if old:  # a folder that this loop made itself
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(old)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        return self.spark.read.schema(df.schema).parquet(self.path)
