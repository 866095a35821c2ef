"""Preparing a frame for modelling: clean names, trimmed text, required columns.

Name cleaning works on the schema only and runs no job.  Trimming is one
``select`` over all columns, with a regular expression for whitespace of
any Unicode kind (Spark's ``trim`` strips only the ASCII space).
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Leading or trailing runs of characters with the Unicode White_Space property.
EDGE_WHITESPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def snake_case(name: str) -> str:
    """One column name in snake case.

    Accents are dropped, '%' reads 'percent' and '#' 'number', camel case is
    split, other runs of non-alphanumerics become one underscore, and a
    leading digit gets an 'x' prefix.
    """
    text = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    text = text.replace("%", "_percent_").replace("#", "_number_")
    text = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", text)
    text = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", text)
    text = re.sub(r"[^A-Za-z0-9]+", "_", text).strip("_").lower()
    if not text:
        text = "x"
    if text[0].isdigit():
        text = "x" + text
    return text


def clean_names(names: list[str]) -> list[str]:
    """Snake-cased names, repeats suffixed ``_2``, ``_3`` in order of appearance."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        base = snake_case(name)
        seen[base] = seen.get(base, 0) + 1
        out.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return out


def trim_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text, case and accents stay."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, EDGE_WHITESPACE, "")


def clean_frame(df: DataFrame) -> DataFrame:
    """Snake-case every column name and trim every text column; column order stays."""
    if not isinstance(df, DataFrame):
        raise TypeError(f"expected a DataFrame, got {type(df).__name__}")
    names = clean_names(df.columns)
    cols = []
    for field, new in zip(df.schema.fields, names):
        c = F.col(f"`{field.name}`")
        cols.append((trim_whitespace(c) if isinstance(field.dataType, StringType) else c).alias(new))
    return df.select(*cols)


def missing_columns(df: DataFrame, required: list[str]) -> list[tuple[str, int]]:
    """Required names absent from ``df`` (exact match), with their 1-based position asked."""
    present = set(df.columns)
    return [(name, i) for i, name in enumerate(required, start=1) if name not in present]


def missing_columns_report(spark: SparkSession, df: DataFrame, required: list[str]) -> DataFrame:
    """One row per missing required column: column_name, position."""
    schema = StructType([StructField("column_name", StringType(), False), StructField("position", IntegerType(), False)])
    return spark.createDataFrame(missing_columns(df, required), schema)


def require_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """``df`` unchanged when it has every required column; otherwise ``ValueError`` naming them."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError("missing required columns: " + ", ".join(name for name, _ in missing))
    return df
