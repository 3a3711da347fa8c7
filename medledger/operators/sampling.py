"""Exact, repeatable percentage samples (``TOP (p) PERCENT``)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Rows are ranked by a 64-bit hash of their key.  The top bits of the hash
# split them into this many ordered buckets; only the one bucket that holds
# the cut is sorted row by row.
HASH_BUCKET_BITS = 10


def take_percent(df: DataFrame, percent: float, key: str) -> DataFrame:
    """Exactly ``ceil(n * percent / 100)`` rows of ``df``, the same rows on every run.

    Rows are ordered by ``(xxhash64(key), key)``.  Counting rows per hash
    bucket (at most 2**HASH_BUCKET_BITS rows, so the cumulative window over
    them is small) locates the bucket holding the cut; whole buckets below it
    are kept by a broadcast join of the bucket table, and only the cut bucket
    is ranked.  No step gathers the input into one task.
    """
    if percent >= 100:
        return df
    h = F.xxhash64(F.col(key))
    with_bucket = df.withColumn("__h", h).withColumn("__b", F.shiftright(F.col("__h"), 64 - HASH_BUCKET_BITS))
    counts = with_bucket.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    total = F.sum("__n").over(Window.partitionBy(F.lit(1)))
    upto = F.sum("__n").over(Window.partitionBy(F.lit(1)).orderBy("__b")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    plan = (counts.select("__b", "__n", total.alias("__total"), upto.alias("__upto"))
            .withColumn("__k", F.ceil(F.col("__total") * F.lit(percent) / F.lit(100)).cast("long"))
            .withColumn("__before", F.col("__upto") - F.col("__n"))
            .filter(F.col("__before") < F.col("__k"))
            .select("__b", (F.col("__k") - F.col("__before")).alias("__take"), "__n"))
    joined = with_bucket.join(F.broadcast(plan), "__b")
    whole = joined.filter(F.col("__take") >= F.col("__n"))
    partial = joined.filter(F.col("__take") < F.col("__n"))
    ranked = partial.withColumn("__r", F.row_number().over(
        Window.partitionBy("__b").orderBy("__h", key))).filter(F.col("__r") <= F.col("__take")).drop("__r")
    return whole.unionByName(ranked).drop("__h", "__b", "__take", "__n")


def expected_count(n: int, percent: float) -> int:
    """How many rows :func:`take_percent` returns for ``n`` input rows."""
    return n if percent >= 100 else math.ceil(n * percent / 100)
