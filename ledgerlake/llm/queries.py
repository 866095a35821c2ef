"""Corpus jobs: each applies one text operator to a whole table of a data folder."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    importance,
    jaccard_join,
    licences,
    line_dedup,
    line_rules,
    mixing,
    packing,
    rule_ensemble,
    surrogates,
    toxicity,
    vector_codes,
    vector_search,
    warc,
)
from ledgerlake.llm.common import stored

#: Session setting with the secret key of the surrogates; set it to keep them the same in every run. Unset, each run draws its own.
SURROGATE_KEY_CONF = "spark.ledgerlake.surrogateKey"
TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, which decides whether its label may be learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _whole_numbers(embeddings: DataFrame, scale: int) -> DataFrame:
    """Vectors without missing or infinite components, scaled and rounded down."""
    rows = embeddings.withColumn("v", F.col("embedding").cast("array<double>"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("v").isNotNull() & ~bad)
    return rows.select("vec_id", "label", F.transform("v", lambda x: F.floor(scale * x)).alias("vector"))


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates, and how many entities each had."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None) or secrets.token_hex(32)
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key)


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them other documents repeat, and a digest of the rest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_shared_lines(docs, min_docs=5, min_chars=40)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the line rules for every document."""
    return line_rules.clean_lines(_table(spark, data_dir, "documents")).drop("text")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return jaccard_join.similar_documents(_table(spark, data_dir, "documents"), words=4, percent=85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a mix where large sources are toned down."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "mix_source", "mix_block", "mix_slot", "mix_place")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches by inner product for every 50th vector, among all vectors."""
    rows = _whole_numbers(_table(spark, data_dir, "embeddings"), 256).select("vec_id", "vector")
    return vector_search.top_k(rows, rows.where("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that saw no label of the held-out fold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(docs, _table(spark, data_dir, "labels").where(_fold(3) != 1))
    scored = toxicity.score_toxicity(docs, model, threshold=0.7)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report each record found there."""
    pages = _table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, warc.archive_folder(spark), min_revisit_bytes=1000)
    last = warc.read_archives(archives, with_data=False).where("is_last")
    return last.select(
        "page_id",
        F.col("end_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by rules that saw no label of the held-out fold."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = rule_ensemble.train_quality(docs, _table(spark, data_dir, "labels").where(_fold(4) != 2))
    scored = rule_ensemble.score_quality(docs, model, threshold=0.7)
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = packing.pack(_table(spark, data_dir, "documents"), path, end_id=1, window=2048)
    crc = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset")


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn for their likeness to the benchmark texts, and all weights."""
    ranked = importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=25)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or whose notice it holds, and where it names them."""
    found = licences.scan_licences(_table(spark, data_dir, "documents"))
    both = F.concat("phrases", "notices")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(both["label"])), ",").alias("labels"),
        F.coalesce(F.array_max(both["share"]), F.lit(0.0)).alias("score"),
    )


def vector_code_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """An eight-byte code for every vector, its error, and the error of all vectors with its label."""
    codes = vector_codes.compress(_whole_numbers(_table(spark, data_dir, "embeddings"), 4096))
    digest = hashlib.sha256(",".join(map(str, codes.codebooks.ravel().tolist())).encode()).hexdigest()
    rows = codes.rows.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error")
    rows = stored(spark, rows, "vector-codes")
    totals = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    totals = stored(spark, totals, "label-errors")
    joined = rows.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
