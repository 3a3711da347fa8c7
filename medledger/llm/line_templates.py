"""Removal of lines that follow a template recurring across documents, such as licences and notices.

Tokens that hold digits are variable fields, unless a line has no other word.  A line found in enough
documents, its fields aside, goes.  Others may differ in some words, so lines are also parsed into
leaves: number of tokens, and the leading or the trailing ones.  In a leaf, tokens that enough documents
have at one position are fixed and the others variable fields; lines with the same fixed tokens form a
template.  Lines that have most of the tokens common to more than half of a leaf form one as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm.corpus import read_table, saved
from medledger.operators.joins import bounded_broadcast

FIELD = "<*>"
# Whole tokens with a digit; it never steps back, as tokens can be very long.
DIGIT_TOKEN = r"(?<![^ \t\n\x0B\f\r])[^ \t\n\x0B\f\r0-9]*+[0-9][^ \t\n\x0B\f\r]*+"
DEPTH = 3  # leading or trailing tokens that choose the leaf
MAX_BROADCAST_ROWS = 1_000_000


def shapes(text: Column) -> Column:
    """The lines of ``text`` with a mark for each token that holds digits, if a word is left then."""
    marked = F.split(F.regexp_replace(text, DIGIT_TOKEN, FIELD), "\n")
    return F.zip_with(F.split(text, "\n"), marked, lambda line, shape: F.when(shape.rlike(r"\p{L}"), shape).otherwise(line))


def tokens(line: Column) -> Column:
    return F.array_remove(F.split(line, "[ \\t\\x0B\\f\\r]+"), "")


def leaves(words: Column) -> Column:
    """Hashes of a line's two leaves, so that a variable field at one end leaves the other to meet in."""
    size = F.size(words)
    return F.array(F.xxhash64(F.lit("leading"), size, F.slice(words, 1, DEPTH)),
                   F.xxhash64(F.lit("trailing"), size, F.slice(words, F.greatest(size - DEPTH + 1, F.lit(1)), DEPTH)))


def similar_lines(docs: DataFrame, keys: DataFrame, min_docs: int, similarity: float) -> DataFrame:
    """(line, template) hashes of the lines that share most of their tokens with others of their leaf."""
    frequent = saved(keys.select(F.explode(F.array_distinct(F.flatten("keys.leaves"))).alias("leaf")).groupBy("leaf")
                     .agg(F.count("*").alias("leaf_docs")).where(F.col("leaf_docs") >= min_docs))
    single = (docs.select(F.explode(F.array_distinct("lines")).alias("line")).select(tokens(F.col("line")).alias("words"))
              .select("words", F.explode(leaves(F.col("words"))).alias("leaf")))
    # Equal lines are counted first, so a line that a third of all documents share goes on as one row.
    lines = saved(single.join(bounded_broadcast(frequent, MAX_BROADCAST_ROWS), "leaf")
                  .groupBy("words", "leaf", "leaf_docs").agg(F.count("*").alias("docs")))
    fixed_words = F.size(F.filter("words", lambda word: word != FIELD))
    placed = lines.select("leaf", "leaf_docs", "docs", F.xxhash64("words").alias("line"), fixed_words.alias("n_words"),
                          F.posexplode("words").alias("at", "token")).where(F.col("token") != FIELD)
    votes = saved(placed.groupBy("leaf", "at", "token").agg(F.sum("docs").alias("votes")).where(F.col("votes") >= min_docs))
    usual = 2 * F.col("votes") > F.col("leaf_docs")
    fixed = (placed.join(bounded_broadcast(votes, MAX_BROADCAST_ROWS), ["leaf", "at", "token"])
             .groupBy("leaf", "line", "n_words")
             .agg(F.bit_xor(F.xxhash64("at", "token")).alias("tokens"), F.count("*").alias("n"),
                  F.count_if(usual).alias("n_usual")))
    enough = similarity * F.col("n_words")
    templates = F.array(F.when(F.col("n") >= enough, F.xxhash64("leaf", "tokens")),
                        F.when(F.col("n_usual") >= enough, F.col("leaf")))
    return fixed.select("line", F.explode(F.array_compact(templates)).alias("template"))


def recurring_lines(docs: DataFrame, keys: DataFrame, min_docs: int, similarity: float) -> DataFrame:
    """Hashes of the lines that are found, or whose template is found, in at least ``min_docs`` documents."""
    held = keys.select("doc_id", F.explode(F.array_distinct("keys.line")).alias("line"))
    equal = held.groupBy("line").agg(F.count("*").alias("docs")).where(F.col("docs") >= min_docs).select("line")
    similar = saved(similar_lines(docs, keys, min_docs, similarity))
    # A document counts once for a template, however many of its lines follow it.
    found = (held.join(bounded_broadcast(similar, MAX_BROADCAST_ROWS), "line").groupBy("template")
             .agg(F.count_distinct("doc_id").alias("docs")).where(F.col("docs") >= min_docs))
    return equal.union(similar.join(found, "template").select("line")).where("line IS NOT NULL").distinct()


def without_templates(docs: DataFrame, min_docs: int = 10, similarity: float = 0.7, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped and the text without the lines of recurring templates.

    ``similarity`` is the share of tokens without digits that a line must have in common with its template.  Lines without
    a word always stay.  A null text counts as empty.  Ids must be unique and not null; repeated rows
    would share their lines' verdicts.  Further columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col).alias("doc_id"), F.split(text, "\n").alias("lines"))
    key = F.transform(F.transform("lines", tokens), lambda words: F.struct(
        F.when(F.size(words) > 0, F.xxhash64(words)).alias("line"), leaves(words).alias("leaves")))
    shaped = docs.select(F.col(id_col).alias("doc_id"), shapes(text).alias("lines"))
    keys = saved(shaped.select("doc_id", key.alias("keys")))
    dropped = saved(recurring_lines(shaped, keys, min_docs, similarity))
    marks = (keys.select("doc_id", F.posexplode("keys.line").alias("at", "line"))
             .join(bounded_broadcast(dropped, MAX_BROADCAST_ROWS), "line")
             .groupBy("doc_id").agg(F.collect_set("at").alias("gone")))
    gone = F.coalesce("gone", F.array().cast("array<int>"))
    return split.join(marks, "doc_id", "left").select(
        "doc_id", F.size("lines").alias("n_lines"), F.size(gone).alias("n_dropped"),
        F.array_join(F.filter("lines", lambda _, i: ~F.array_contains(gone, i)), "\n").alias("text"))


def run_without_templates(spark: SparkSession, folder: str) -> DataFrame:
    return without_templates(read_table(spark, folder, "documents"))
