"""Manifest of a dataset as a Merkle tree: one root digest for all rows, and per row the path that proves it.

The rows of each group are numbered in order and cut into aligned blocks.  A block keeps every level of its
part of the tree as one string of hex digests.  Fixed-width pieces of a level are hashed to the next one, and
the pieces beside a node are its siblings.  The blocks' last nodes form the next, much smaller tree, until one
node per group is left; these nodes form the last tree in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medledger.llm.corpus import read_table, saved

WIDTH = 64  # hex digits of a digest
BLOCK_LEVELS = 8
BLOCK = 1 << BLOCK_LEVELS  # nodes that one row of blocks holds


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts' joint text, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A column's share in a leaf: its length in bytes, a colon and its text; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def ranked(nodes: DataFrame) -> DataFrame:
    """Number the nodes of each group from 0 as ``rank``, in order of place and digest; ``total`` counts them.

    The nodes are sorted over all tasks, and only the sizes of the sorted parts are summed up.
    """
    order = [F.col(c).asc_nulls_first() for c in ("group", "place", "digest")]
    placed = saved(saved(nodes).repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)))
    part = Window.partitionBy("group")
    before = part.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("group", "part").agg(F.min("at").alias("start"), F.count("*").alias("n")).select(
        F.col("group").alias("of"), F.col("part").alias("in"), F.sum("n").over(part).alias("total"),
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start")).alias("shift"))
    return placed.join(parts, F.col("group").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))).select(
        "group", (F.col("at") + F.col("shift")).alias("rank"), "total", "digest", "carried")


def next_level(level: Column) -> Column:
    """Every two digests of ``level`` hashed together; a last one alone is hashed by itself."""
    last = F.ceil(F.length(level) / (2 * WIDTH)) - 1
    return F.array_join(F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.sha2(
        F.substring(level, (i * (2 * WIDTH) + 1).cast("int"), F.lit(2 * WIDTH)), 256)), "")


def siblings(levels: Column, rises: Column, place: Column) -> Column:
    """What stands beside a block's node on each level: the text before and after it, either or both empty."""
    def beside(i: Column) -> Column:
        at = F.call_function("shiftright", place, i)
        other = F.substring(F.element_at(levels, i + 1), at.bitwiseXOR(F.lit(1)) * WIDTH + 1, F.lit(WIDTH))
        return F.struct(F.when(at % 2 == 1, other).otherwise("").alias("before"),
                        F.when(at % 2 == 0, other).otherwise("").alias("after"))

    return F.transform(F.slice(F.sequence(F.lit(0), F.lit(BLOCK_LEVELS - 1)), F.lit(1), rises), beside)


def blocks_of(nodes: DataFrame) -> DataFrame:
    """One row per block: its members, and each level of its tree in one string."""
    grouped = nodes.groupBy("group", F.floor(F.col("rank") / BLOCK).alias("block")).agg(
        F.first("total").alias("total"), F.sort_array(F.collect_list(F.struct(
            (F.col("rank") % BLOCK).cast("int").alias("place"), "digest", "carried"))).alias("members"))
    # A group in several blocks lifts each by all levels, so that their last nodes stand side by side.
    rises = F.when(F.col("total") > BLOCK, BLOCK_LEVELS).when(F.col("total") == 1, 0).otherwise(
        F.length(F.bin(F.col("total") - 1)))
    first = F.array_join(F.col("members.digest"), "")
    levels = F.aggregate(F.slice(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), F.lit(1), F.col("rises")), F.array(first),
                         lambda found, _: F.concat(found, F.array(next_level(F.element_at(found, -1)))))
    return grouped.withColumn("rises", rises).withColumn("levels", levels)


def climbed(nodes: DataFrame) -> DataFrame:
    """The blocks of ``nodes`` with what lies above them: ``path`` from the block to ``top``, its group's last node."""
    blocks = saved(blocks_of(nodes))
    own_top = F.element_at("levels", -1)
    if (blocks.agg(F.max("total")).first()[0] or 0) <= BLOCK:
        return blocks.withColumn("top", own_top).withColumn(
            "path", F.array().cast("array<struct<before:string,after:string>>"))
    above = members_of(climbed(blocks.select(
        "group", F.col("block").alias("rank"), F.ceil(F.col("total") / BLOCK).alias("total"),
        own_top.alias("digest"), F.struct(F.col("block").alias("of_block")).alias("carried"))))
    above = above.select(F.col("group").alias("of"), "carried.of_block", "top", "path")
    return blocks.join(above, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block"))).drop(
        "of", "of_block")


def members_of(blocks: DataFrame, *more: str) -> DataFrame:
    """One row per member of the blocks, with its path up to the top."""
    rows = F.transform("members", lambda m: F.struct(
        m["digest"].alias("digest"), m["carried"].alias("carried"),
        F.concat(siblings(F.col("levels"), F.col("rises"), m["place"]), F.col("path")).alias("path")))
    return blocks.select("group", "top", *more, F.explode(rows).alias("m")).select("group", "top", *more, "m.*")


def manifest(rows: DataFrame, leaf: Column, group: Column, place: Column, carry: dict[str, Column]) -> DataFrame:
    """One row per row of ``rows``: the ``carry`` columns, leaf, subroot, root and path.

    ``leaf`` is the row's digest.  The rows of a group form one tree in order of ``place`` (null first, equal
    places by digest), whose last node is the subroot; the subroots form a tree in byte order of their groups
    (null first), whose last node is the root.  ``path`` lists, from the leaf up, the text that stands before
    and after each node; see ``folded``.  A table without rows has no root and gives no rows.
    """
    leaves = rows.select(group.cast("string").alias("group"), place.alias("place"), leaf.alias("digest"),
                         F.struct(*(c.alias(name) for name, c in carry.items())).alias("carried"))
    blocks = climbed(ranked(leaves))
    subroots = blocks.groupBy("group").agg(F.first("top").alias("digest")).select(
        F.lit("").alias("group"), F.col("group").alias("place"), "digest", F.struct("group").alias("carried"))
    roots = members_of(climbed(ranked(subroots))).select(
        F.col("carried.group").alias("of"), F.col("top").alias("root"), F.col("path").alias("rest"))
    blocks = blocks.join(roots, F.col("group").eqNullSafe(F.col("of"))).withColumn("path", F.concat("path", "rest"))
    return members_of(blocks, "root").select(
        "carried.*", F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path; it equals the manifest's if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["before"], node, beside["after"]))


def run_checked_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the documents by language, and a check of it on rows of which every seventh or so was changed."""
    docs = read_table(spark, folder, "documents")

    def leaf(n_chars: Column) -> Column:
        return digest(*map(field, (F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))))

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    found = manifest(docs, leaf(F.col("n_chars")), F.col("lang"), F.col("doc_id"), {
        "doc_id": F.col("doc_id"), "changed_leaf": F.when(changed, leaf(F.col("n_chars") + 1))})
    root = folded(F.coalesce("changed_leaf", "leaf"), F.col("path"))
    proof = F.sha2(F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), ""), 256)
    return found.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), root.alias("folded_root")
                        ).withColumn("verified", F.col("folded_root") == F.col("root"))
