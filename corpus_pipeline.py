"""Cleaning of a document table for training, stage by stage, ending in packed sequences.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with all their columns; the
last returns the packed pieces.  ``run`` writes every stage's result and reads it back as the next one's input.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm import exact_dedup, ngram_join, packing, quality, repeated_text
from medledger.llm.corpus import read_table
from medledger.session import shared_dir


def only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return only(docs, quality.quality_verdicts(docs, read_table(spark, folder, "labels")).where("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return only(docs, exact_dedup.duplicate_groups(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that are alike in at least 80 % of their five-word shingles."""
    return only(docs, ngram_join.linked_documents(docs).where("doc_id = component_id"))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the text that earlier ones have; those of which nothing is left go."""
    kept = repeated_text.without_repeats(docs).where(F.length(F.trim("text")) > 0)
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = kept.select("doc_id", "text", F.length("text").cast("long").alias("n_chars"))
    return docs.select("doc_id", *others).join(cut, "doc_id").select(
        [c for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("repeated_text", cut_repeated_text),
    ("packed_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    base = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
