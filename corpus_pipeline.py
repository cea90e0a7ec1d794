"""Prepare a text corpus for training in five steps.

Poor documents go first, then passages that documents share, near-duplicates and
documents with benchmark items.  What is left is encoded.  Each step reads the
documents that the step before wrote, and all but the last return the columns
``doc_id, text, lang, source, n_chars``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.llm.decontamination import contained_items, text_id
from caskflow.llm.line_chunks import remove_repeated_chunks
from caskflow.llm.near_duplicates import near_duplicate_classes
from caskflow.llm.quality import score_quality
from caskflow.llm.sentencepiece_codec import encode_and_decode
from caskflow.operators.aggregate import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_quality(docs, labels, keep=COLUMNS).where("predicted = 1").select(*COLUMNS)


def remove_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; every document stays."""
    return remove_repeated_chunks(docs, keep=["lang", "source", "n_chars"]).withColumn(
        "n_chars", F.when(F.col("removed_lines") > 0, F.length("text").cast("long"))
        .otherwise(F.col("n_chars"))).select(*COLUMNS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates.

    Rows that repeat it are dropped too.  Different texts without an id stay."""
    classes = near_duplicate_classes(docs)
    kept = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(
        F.col("doc_id").alias("_id"), F.col("text_id").alias("_text"))
    text_id = F.sha2(F.coalesce("text", F.lit("")), 256)
    return docs.join(kept, docs.doc_id.eqNullSafe(kept["_id"]) & (text_id == kept["_text"]),
                     "left_semi").dropDuplicates(["doc_id", "text"]).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    leaks = contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(
        F.col("doc_id").alias("_id"), F.col("text_id").alias("_text")).distinct()
    return docs.join(leaks, docs.doc_id.eqNullSafe(leaks["_id"]) & text_id().eqNullSafe(leaks["_text"]),
                     "left_anti").select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_documents),
    ("repeated passages", remove_shared_passages),
    ("near-duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; each is written before the
    next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
