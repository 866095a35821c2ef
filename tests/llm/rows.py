"""Small invented tables with odd rows for the tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, batch string"


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None, sources=None):
    """Documents with extra columns whose names operators use themselves."""
    rows = [
        (ids[i] if ids else i, t, "en", sources[i] if sources else f"s{i % 3}", len(t or ""), 0.5, "x")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


def prose(rng: random.Random, words: int) -> list[str]:
    """Invented words; none is real text."""
    return ["".join(rng.choice("abdeghiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words)]
