"""Turn a raw document table into packed training sequences, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the ``docs`` of the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import jaccard_join, line_dedup, mixing, packing, rule_ensemble
from ledgerlake.llm.common import stored
from ledgerlake.llm.queries import TOKENIZER_FILE

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: A document's place in the mix; files may be read in any order, so the rows carry it.
PLACE = ["mix_slot", "mix_place"]


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the rule ensemble, fitted on the folder's labels, accepts; all, if none is labelled."""
    model = rule_ensemble.train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    if model == rule_ensemble.UNTAUGHT:
        return docs.select(*COLUMNS)
    return rule_ensemble.score_quality(docs, model).where("predicted = 1").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that five documents or more share from all but one of them."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = jaccard_join.similar_documents(docs, words=5, percent=80)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id"))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi").select(*COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give the documents their places in the source mix."""
    return mixing.mix_sources(docs).select(*COLUMNS, *PLACE)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences, numbered in the order of the mix."""
    ordered = docs.repartitionByRange(*PLACE).sortWithinPartitions(*PLACE)
    return packing.pack(ordered, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality classifier", reject_low_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
