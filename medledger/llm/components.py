"""Connected components of links between ids: within tasks first, then by repeated exchange of smallest labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.llm.corpus import saved

# Links that one task joins at once.
LINKS_PER_TASK = 1_000_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked id but the smallest of its component, and that smallest one."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    label = np.arange(len(ids))
    while True:
        left, right = label[left], label[right]
        apart = left != right
        if not apart.any():
            break
        left, right = left[apart], right[apart]
        np.minimum.at(label, np.maximum(left, right), np.minimum(left, right))
        while (label[label] != label).any():
            label = label[label]
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return ids[moved], ids[label[moved]]


def joined_in_tasks(links: DataFrame) -> DataFrame:
    """Links (high, low) with the same components: every ``LINKS_PER_TASK`` links of a partition become stars."""
    limit = LINKS_PER_TASK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0

        def stars() -> pa.RecordBatch:
            high, low = smallest_reachable(*(np.concatenate([b.column(k).to_numpy() for b in waiting]) for k in (0, 1)))
            return pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64())], ["high", "low"])

        for batch in batches:
            if waiting and n + batch.num_rows > limit:
                yield stars()
                waiting, n = [], 0
            waiting.append(batch)
            n += batch.num_rows
        if n:
            yield stars()

    return links.mapInArrow(run, "high long, low long")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id per linked id: columns id, component.  ``links`` has columns a and b.

    Every task first joins its own links, which leaves at most one per id.  If one task can hold what is left, it
    finishes the work.  Otherwise each round links every node's neighbours to the smallest of them: first its
    larger neighbours, then, from each node down, its smaller ones.  The links turn into stars around the smallest
    ids in a number of rounds that grows with the logarithm of the longest path.  A node with very many neighbours
    is only ever reduced to a minimum, which Spark combines before the shuffle, and joined back.
    """
    links = saved(joined_in_tasks(links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long"))))
    if links.count() <= LINKS_PER_TASK:
        links = saved(joined_in_tasks(links.coalesce(1)))
    else:
        links = exchanged(links.distinct())
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct().toDF("id", "component"))


def exchanged(links: DataFrame) -> DataFrame:
    """The links (high, low) as stars around the smallest id of each component."""
    links = saved(links)
    before = None
    while True:
        both = links.union(links.select("low", "high").toDF("high", "low"))
        smallest = both.groupBy("high").agg(F.min("low").alias("m")).select(
            F.col("high").alias("node"), F.least("high", "m").alias("m"))
        large = (both.where("low > high").join(smallest, F.col("high") == F.col("node"))
                 .select(F.col("low").alias("high"), F.col("m").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("m")).withColumnRenamed("high", "node")
        small = (large.join(lowest, F.col("high") == F.col("node"))
                 .select(F.explode(F.array(F.struct("high", F.col("m").alias("low")),
                                           F.struct(F.col("low").alias("high"), F.col("m").alias("low")))).alias("l"))
                 .select("l.*").where("high <> low").distinct())
        links = saved(small)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state
