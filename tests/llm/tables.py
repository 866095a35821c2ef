"""Small corpus folders that tests build: one Parquet dataset per table, odd rows included."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


def write_tables(spark: SparkSession, folder: str, **tables: list[tuple]) -> str:
    """Write the given rows, and every other table empty; returns the folder."""
    for name, schema in SCHEMAS.items():
        rows = spark.createDataFrame(tables.get(name, []), schema)
        rows.repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def corpus(texts: list[str | None]) -> list[tuple]:
    return [(i, text, "en", f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]


def rows(df: DataFrame) -> list[tuple]:
    """All rows in one order, whatever their NULLs."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is not None, v) for v in r])
