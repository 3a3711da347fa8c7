"""Documents linked by the Jaccard similarity of their word n-grams, joined fragment by fragment.

The order of all n-gram hashes is cut into fragments.  Every document sends each fragment the part of its
set that falls there, so no n-gram is sent twice.  A fragment sees all holders of its n-grams and tells
each document how many it shares with anyone; summed over the fragments, this bounds its overlap with any
other document, and most documents drop out.  This is done first with the head of each set, its smallest
hashes, and then with the whole sets of the documents that are left.  The rest form candidate groups through
their rarest n-grams.  Within a group the order is again cut into fragments, whose partial overlaps are counted
separately and summed per pair.  Only links that join something new leave a task.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm.components import connected_components
from medledger.llm.corpus import map_texts, read_table, saved
from medledger.llm.shared_features import content_key, shared_features, shared_sets

REMEMBERED = 1 << 16  # words whose hashes a worker keeps; more take longer to look up than to hash
# Documents of a candidate group that one task compares with each other or with as many others.
BLOCK = 1024
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@cache
def word_hashes() -> WordHashes:
    return WordHashes()


def gram_set(text: str, n: int) -> np.ndarray:
    """Sorted distinct hashes of the n-grams of ``text``; fewer than n words count as one n-gram."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    size = min(n, len(words))
    grams = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        grams += hashes[k:len(words) - size + 1 + k] * MIX[k]
    grams ^= grams >> np.uint64(32)
    grams *= MIX[0]
    grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def least_common(size: int, percent: int) -> int:
    """How many n-grams a set of ``size`` has at least in common with any set that it is linked with."""
    return (percent * size + 99) // 100


def head(grams: np.ndarray, percent: int) -> np.ndarray:
    """The smallest hashes of a set, enough to tell most sets without a link.

    Linked sets differ in at most size - least_common of either's members, so the k-th smallest common hash is
    among the first size - least_common + k of both.  With k = 1 + size // 10 the heads of linked sets have
    1 + least_common // 10 hashes in common: a partner has least_common members or more.
    """
    return grams[:len(grams) - least_common(len(grams), percent) + 1 + len(grams) // 10]


def heads_in_common(table: pa.Table) -> pa.Table:
    """Per set of one deal: how many hashes of its head other heads have too."""
    found = [(key, len(grams)) for key, _, grams, _ in shared_sets(table)]
    return pa.table({"set_key": pa.array([key for key, _ in found], pa.binary()),
                     "common": pa.array([n for _, n in found], pa.int64())})


def candidates(table: pa.Table, percent: int) -> pa.Table:
    """Sets that share enough n-grams to have a link at all, with their rarest shared n-grams.

    Two linked sets of which one has n members differ in at most (100 - percent) % of n, so they have a
    common member among the first of either in any fixed order; from rare to frequent, few others do.
    """
    out = {"set_key": [], "total": [], "grams": [], "rarest": []}
    for set_key, total, grams, _ in shared_sets(table):
        least = least_common(total, percent)
        if len(grams) >= least:
            for name, value in (("set_key", set_key), ("total", total), ("grams", np.sort(grams).tobytes()),
                                ("rarest", grams[:len(grams) - least + 1].view(np.int64))):
                out[name].append(value)
    return pa.table(out, schema=pa.schema([("set_key", pa.binary()), ("total", pa.int64()), ("grams", pa.binary()),
                                           ("rarest", pa.list_(pa.int64()))]))


def new_links(table: pa.Table, percent: int, width: int = 4096) -> pa.Table:
    """Links between the sets of one block pair that suffice to connect all that are linked.

    The n-grams of the block are cut into fragments of ``width``; a fragment's partial overlaps of all
    pairs are one matrix product, and the products add up to the overlaps.
    """
    ids, totals = table.column("doc_id").to_numpy(), table.column("total").to_numpy()
    order = np.argsort(ids, kind="stable")
    sets = [np.frombuffer(g, np.uint64) for g in table.column("grams").to_pylist()]
    ids, totals, sets = ids[order], totals[order], [sets[i] for i in order]
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    by_column = np.argsort(column, kind="stable")
    bounds = np.searchsorted(column[by_column], np.arange(0, len(grams) + width, width))
    overlap = np.zeros((len(ids), len(ids)), np.float32)  # whole numbers, exact below 2^24
    for f, (a, b) in enumerate(zip(bounds, bounds[1:])):
        part = by_column[a:b]
        members = np.zeros((len(ids), width), np.float32)
        members[owner[part], column[part] - f * width] = 1
        present = np.flatnonzero(members.any(axis=1))
        overlap[np.ix_(present, present)] += members[present] @ members[present].T
    linked = 100 * overlap.astype(np.int64) >= percent * (totals[:, None] + totals[None, :] - overlap.astype(np.int64))
    a, b = [], []
    waiting = np.ones(len(ids), bool)
    for root in range(len(ids)):  # one spanning tree per connected part
        if not waiting[root]:
            continue
        waiting[root], front = False, [root]
        while front:
            node = front.pop()
            reached = np.flatnonzero(linked[node] & waiting)
            waiting[reached] = False
            a.extend([ids[node]] * len(reached))
            b.extend(ids[reached])
            front.extend(reached.tolist())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def linked_documents(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents are linked when their sets of word n-grams have a Jaccard similarity of at least
    ``percent`` / 100; component_id is the smallest id reachable through links.  Words are compared with
    A-Z in lower case.  Null and empty texts have no n-grams and no links.  Ids are whole numbers, unique
    and not null.  Further columns of ``docs`` are ignored.
    """
    def make():
        def apply(ids, texts):
            sets = [gram_set(text, n) for text in texts]
            return {"doc_id": ids, "n_shingles": [len(s) for s in sets], "set_key": [content_key(s.tobytes()) for s in sets]}
        return apply

    sets = saved(map_texts(docs, "doc_id long, n_shingles long, set_key binary", make, id_col, text_col))
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0

    def keyed(text: str) -> tuple[bytes, np.ndarray]:
        grams = gram_set(text, n)
        return content_key(grams.tobytes()), grams

    def keyed_head(text: str) -> tuple[bytes, np.ndarray]:
        key, grams = keyed(text)
        return key, head(grams, percent)

    first = sets.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    # The heads lie in the first fragments, as densely as whole sets would.
    common = shared_features(docs, keyed_head, total, id_col, text_col).groupBy("deal").applyInArrow(
        lambda key, table: heads_in_common(table), "set_key binary, common long")
    likely = saved(first.join(common, "set_key").where(
        f"common >= 1 + ({percent} * n_shingles + 99) div 100 div 10"))  # what heads of linked sets share
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(
        likely.select("doc_id"), "doc_id", "left_semi")
    parts = shared_features(texts, keyed, likely.agg(F.sum("n_shingles")).first()[0] or 0, "doc_id", "text")
    found = parts.groupBy("deal").applyInArrow(
        lambda key, table: candidates(table, percent),
        "set_key binary, total long, grams binary, rarest array<bigint>")
    found = saved(found.join(first.select("set_key", "doc_id"), "set_key"))

    holders = found.select("doc_id", F.explode("rarest").alias("gram"))
    least = holders.groupBy("gram").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    groups = saved(connected_components(holders.join(least, "gram").select("a", F.col("doc_id").alias("b"))))
    # Groups are cut into blocks; every pair of blocks is compared in one task.
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / (BLOCK / 2)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0))), lambda other: F.struct(
        F.least(other, F.col("own")).alias("i"), F.greatest(other, F.col("own")).alias("j")))
    tasks = F.when(F.col("blocks") > 1, F.filter(others, lambda t: t["i"] != t["j"])).otherwise(others)
    members = groups.join(sizes, "component").withColumn("own", own).select(
        F.col("id").alias("doc_id"), "component", F.explode(tasks).alias("t"))
    links = (found.select("doc_id", "total", "grams").join(members, "doc_id")
             .select("component", "t.i", "t.j", "doc_id", "total", "grams").groupBy("component", "i", "j")
             .applyInArrow(lambda key, table: new_links(table, percent), "a long, b long"))
    joined = connected_components(links).withColumnRenamed("id", "first_id")
    # Copies follow the first document with their set.
    components = first.join(joined, F.col("doc_id") == F.col("first_id"), "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return sets.join(saved(components), "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def run_linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    return linked_documents(read_table(spark, folder, "documents"), n=4, percent=85)
