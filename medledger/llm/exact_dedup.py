"""Exact duplicates by progressive refinement: length, then a hash of the head, then a hash of the whole text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm.corpus import read_table, saved

HEAD_CHARS = 256
# Lengths and heads are folded into so many cells; the cells with several documents are broadcast (16 MB at most).
CELLS = 1 << 20
# Rows of one group of copies are dealt over so many join keys.
SALTS = 32


def normalised(text: Column) -> Column:
    """The text with each run of white space as one blank; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t\\n\\x0B\\f\\r]+", " ")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, then the ``carry`` columns.

    Texts are equal when they are identical after ``normalised``.  The row with the smallest id of a
    group stays.  Rows that repeat an id together with its text count in the group and all carry that
    id's verdict; a null id never stays unless all ids of its group are null.  Further columns are ignored.

    A first pass takes only lengths and heads and finds the cells that several documents share; the
    second pass hashes whole texts in these cells alone.  No text is shuffled.
    """
    carry = carry or {}
    text = normalised(F.col(text_col))
    length, head = F.length(text), F.xxhash64(F.substring(text, 1, HEAD_CHARS))
    cell = F.pmod(F.xxhash64(length, head), F.lit(CELLS))
    shared = (docs.select(cell.alias("cell")).groupBy("cell").agg(F.count("*").alias("n"))
              .where("n > 1").select("cell", F.lit(True).alias("shared")))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("_text"), cell.alias("cell"),
                       *(c.alias(name) for name, c in carry.items()))
    keyed = saved(rows.join(F.broadcast(shared), "cell", "left").select(
        "doc_id", F.when(F.col("shared"), F.sha2("_text", 256)).alias("full_hash"), *carry))
    groups = (keyed.where("full_hash IS NOT NULL").groupBy("full_hash")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salted = keyed.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    return salted.join(groups, ["full_hash", "salt"], "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("keep_id").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), *carry)


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    return duplicate_groups(docs, carry={"text_sha256": F.sha2(normalised(F.col("text")), 256)})
