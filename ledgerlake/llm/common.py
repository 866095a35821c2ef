"""Steps that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.scratch import LatestTable, stored

__all__ = ["SPACES", "LatestTable", "ascii_lower", "labelled_sample", "stored"]

#: White space of the text operators: space and the characters from tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; pure ASCII text takes the fast built-in path."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, letters, letters.lower())
    )


def labelled_sample(labels: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` labelled ids (all, if fewer), chosen by a hash of the id.

    Ids or labels that are NULL are left out; a repeated id takes its largest
    label.  The result is small by construction, so joins may broadcast it.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    share = min(1.0, size / max(1, known.count()))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))
    return known.where(chosen).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
