"""Near duplicates through a join on the coordinates of MinHash signatures.

Every distinct set of word n-grams is posted under each of its coordinate-value pairs.  Sets that share too few
pairs with any others drop out.  The rest stay posted only under their rarest shared pairs: two sets that agree
in enough coordinates meet in one of these lists.  In each list all members are first matched with the one that
has most company, which joins a group of near copies at once.  Only lists that still hold several groups are
merged member by member, in blocks of bounded size, and pairs within a group are skipped.  What agrees in enough
coordinates is confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm.components import connected_components
from medledger.llm.corpus import map_texts, read_table, saved
from medledger.llm.ngram_join import gram_set, new_links
from medledger.llm.shared_features import content_key

# At a similarity of 0.8, all but about one pair in a million agree in at least 14 of 32 coordinates.
COORDINATES = 32
MATCHES = 14
# Members of a list, and of a family, that one task compares with each other.
LIST_BLOCK = 4096
BLOCK = 1024
SALTS = 16
# Ids of texts that are read again are folded into so many cells, which are broadcast (16 MB at most).
CELLS = 1 << 20
# Odd factors, one per coordinate; each puts the n-grams into an order of its own.
FACTORS = np.random.default_rng(7).integers(1, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(grams: np.ndarray) -> np.ndarray:
    """Per coordinate the least n-gram in its order, with the coordinate's number in the last bits."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for start in range(0, len(grams), 4096):
        mixed = grams[start:start + 4096, None] * FACTORS
        mixed ^= mixed >> np.uint64(29)
        least = np.minimum(least, (mixed * FACTORS[::-1]).min(axis=0))
    return (least // np.uint64(COORDINATES) * np.uint64(COORDINATES) + np.arange(COORDINATES, dtype=np.uint64)).view(np.int64)


def signatures(docs: DataFrame, n: int, id_col: str, text_col: str) -> DataFrame:
    """doc_id, n_shingles, set_key and coordinate-value pairs of every document; marks are short forms of the pairs."""
    def make():
        def apply(ids, texts):
            sets = [gram_set(text, n) for text in texts]
            return {"doc_id": ids, "n_shingles": [len(s) for s in sets], "set_key": [content_key(s.tobytes()) for s in sets],
                    "pairs": [signature(s) if len(s) else None for s in sets]}
        return apply

    found = map_texts(docs, "doc_id long, n_shingles long, set_key binary, pairs array<long>", make, id_col, text_col)
    return found.withColumn("marks", F.transform("pairs", lambda pair: F.shiftright(pair, 48).cast("short")))


def coordinate_lists(sets: DataFrame) -> DataFrame:
    """Postings (pair, node, company) of the sets that agree in enough coordinates with others taken together.

    From the rarest shared pair on, a set keeps so many that no partner with enough matches can miss them all.
    """
    postings = sets.select("node", F.explode("pairs").alias("pair"))
    shared = postings.groupBy("pair").agg(F.count("*").alias("n")).where("n > 1")
    held = (postings.join(shared, "pair").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "pair"))).alias("held"))
            .where(F.size("held") >= MATCHES))
    company = F.aggregate("held", F.lit(0).cast("long"), lambda total, h: total + h["n"])
    return held.select("node", company.alias("company"),
                       F.explode(F.slice("held", F.lit(1), F.size("held") - MATCHES + 1)["pair"]).alias("pair"))


def first_matches(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b): for every set b, of the members with most company in its lists, the one that has most of all
    and the one most like b."""
    head = F.max(F.struct("company", "node"))
    heads = lists.groupBy("pair").agg(head.alias("head"), F.count("*").alias("n")).where("n > 1")
    met = lists.join(heads, "pair").select("head", F.col("node").alias("b")).where("head.node <> b").distinct()
    pairs = sets.select("node", "pairs")
    met = (met.select("head.company", F.col("head.node").alias("a"), "b").join(pairs.toDF("a", "of_a"), "a")
           .join(pairs.toDF("b", "of_b"), "b")
           .select("a", "b", "company", F.size(F.array_intersect("of_a", "of_b")).alias("matches")))
    chosen = met.where(F.col("matches") >= MATCHES).groupBy("b").agg(
        F.max_by("a", F.struct("company", "a")).alias("central"), F.max_by("a", F.struct("matches", "a")).alias("alike"))
    return chosen.select(F.explode(F.array("central", "alike")).alias("a"), "b").distinct()


def full_sets(nodes: DataFrame, sets: DataFrame, docs: DataFrame, n: int, id_col: str, text_col: str) -> DataFrame:
    """node and grams of the given nodes.

    Only their texts are read again: the ids are folded into cells of a number that is bounded, so that every task
    can leave out the other texts on its own.
    """
    wanted = saved(nodes.distinct().join(sets.select("node", "set_key", "doc_id"), "node"))
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS))
    some = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).join(
        F.broadcast(wanted.select(cell.alias("cell")).distinct()), cell == F.col("cell"), "left_semi")

    def make():
        def apply(_, texts):
            found = {content_key(s.tobytes()): s.view(np.int64) for s in (gram_set(text, n) for text in texts)}
            return {"set_key": list(found), "grams": list(found.values())}
        return apply

    found = map_texts(some, "set_key binary, grams array<long>", make).join(wanted.select("set_key", "node"), "set_key")
    return saved(found.dropDuplicates(["node"]).select("node", "grams"))


def confirmed(matches: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    common = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    return matches.join(full.toDF("a", "of_a"), "a").join(full.toDF("b", "of_b"), "b").where(
        100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def dealt(members: DataFrame, group: str, block: int) -> DataFrame:
    """The members once per task (i, j) of their group: large groups are cut into blocks, and each two of them meet."""
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / (block / 2)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, F.col("own")).alias("i"), F.greatest(other, F.col("own")).alias("j")))
    # The pairs within a block are covered wherever it meets another one.
    tasks = F.when(F.col("blocks") > 1, F.filter(tasks, lambda t: t["i"] != t["j"])).otherwise(tasks)
    return members.join(sizes, group).withColumn("own", own).select(*members.columns, F.explode(tasks).alias("t")).select(
        *members.columns, "t.*")


def agreeing(table: pa.Table) -> pa.Table:
    """Which members of a block agree in enough coordinates, directly or through others, outside their own groups?

    Each is paired with the smallest one that it reaches, so that blocks with the same members give the same pairs.
    """
    table = table.sort_by("node")
    nodes, parts = (table.column(c).to_numpy() for c in ("node", "part"))
    marks = table.column("marks").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
    label = np.arange(len(nodes))
    for i in range(len(nodes) - 1):
        others = np.flatnonzero((parts[i + 1:] != parts[i]) & (label[i + 1:] != label[i])) + i + 1
        hits = others[(marks[others] == marks[i]).sum(axis=1) >= MATCHES]
        if len(hits):
            joined = np.append(label[hits], label[i])
            label[np.isin(label, joined)] = joined.min()
    reached = np.flatnonzero(label != np.arange(len(nodes)))
    return pa.table({"a": nodes[label[reached]], "b": nodes[reached]})


def block_links(table: pa.Table, percent: int) -> pa.Table:
    grams = [np.sort(np.array(g, np.int64).view(np.uint64)) for g in table.column("grams").to_numpy()]
    return new_links(pa.table({"doc_id": table.column("node"), "total": [len(g) for g in grams],
                               "grams": [g.tobytes() for g in grams]}), percent)


def open_families(lists: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """node, family of the sets that agree in enough coordinates with a set outside their group."""
    members = lists.select("pair", "node").join(groups, F.col("node") == F.col("id"), "left").select(
        "pair", "node", F.coalesce("component", "node").alias("part"))
    still_open = members.groupBy("pair").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
    tasks = dealt(members.join(still_open.select("pair"), "pair", "left_semi"), "pair", LIST_BLOCK)
    edges = (tasks.join(sets.select("node", "marks"), "node").select("pair", "i", "j", "node", "part", "marks")
             .groupBy("pair", "i", "j").applyInArrow(lambda key, table: agreeing(table), "a long, b long"))
    return connected_components(edges.distinct()).toDF("node", "family")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of word n-grams have a Jaccard similarity of at least ``percent`` /
    100, which should not be below 80; component_id is the smallest id reachable through links, and the document
    that has it is kept.  Words are compared with A-Z in lower case; a text with fewer words than n counts as one
    n-gram.  Null and empty texts are linked with nothing.  Rows that repeat an id and its text are all kept or all
    dropped.  A null id is never a component_id unless all ids of the group are null; the row is kept only then.
    Further columns of ``docs`` are ignored.
    """
    table = saved(signatures(docs, n, id_col, text_col))
    some = table.where("n_shingles > 0")
    sets = saved(some.dropDuplicates(["set_key"]).withColumn("node", F.monotonically_increasing_id()))
    lists = saved(coordinate_lists(sets))
    source = (sets, docs, n, id_col, text_col)
    matches = saved(first_matches(lists, sets))
    links = saved(confirmed(matches, full_sets(matches.select(F.explode(F.array("a", "b")).alias("node")), *source), percent))
    families = saved(open_families(lists, sets, saved(connected_components(links))))
    more = (dealt(families, "family", BLOCK).join(full_sets(families.select("node"), *source), "node")
            .select("family", "i", "j", "node", "grams").groupBy("family", "i", "j")
            .applyInArrow(lambda key, table: block_links(table, percent), "a long, b long"))
    groups = connected_components(links.union(more))

    # Copies share a set; all sets of a component lead to the smallest id among their documents.
    first = some.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    grouped = sets.select("set_key", F.col("node").alias("id")).join(groups, "id", "left")
    first = first.join(grouped, "set_key").withColumn("component", F.coalesce("component", "id"))
    lowest = first.groupBy("component").agg(F.min("first_id").alias("component_id"), F.sum("n").alias("members"))
    named = first.join(lowest.where("members > 1"), "component").select(
        "set_key", "component_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    rows = table.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    component = F.coalesce("component_id", "doc_id")
    return rows.join(named, ["set_key", "salt"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(read_table(spark, folder, "documents"), n=2, percent=80)
