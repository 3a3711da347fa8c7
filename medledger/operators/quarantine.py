"""Split a feed into accepted and rejected rows, with the first failed check as reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medledger.operators.reshape import first_match

COPIES_PER_BLOCK = 10_000


def with_reason(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reason`` (first check whose failure condition holds) and ``status``."""
    reason = first_match([(F.coalesce(cond, F.lit(False)), name) for name, cond in checks], None)
    return (df.withColumn("reason", reason.cast("string"))
            .withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")))


def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows of a frame carrying ``status``."""
    return df.filter(F.col("status") == "accepted"), df.filter(F.col("status") == "rejected")


def mark_repeats(df: DataFrame, flag_col: str = "repeated") -> DataFrame:
    """Flag every copy after the first among rows identical in all columns.

    Identical rows are counted, partly before the shuffle, so copies travel as
    one row.  The counts are turned back into rows in blocks, so a row sent
    very often never builds one huge array.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    blocks = counted.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__n") - 1,
                                                      F.lit(COPIES_PER_BLOCK).cast("long"))).alias("__from"))
    last = F.least(F.col("__from") + COPIES_PER_BLOCK, F.col("__n")) - 1
    return blocks.select(*cols, F.explode(F.sequence("__from", last)).alias("__copy")) \
        .select(*cols, (F.col("__copy") > 0).alias(flag_col))
