"""Reshaping: slot columns to rows, ranked values to columns, rule labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def unpivot_codes(df: DataFrame, keep: Sequence[str], slots: Sequence[str],
                  code_col: str = "code", slot_col: str = "slot") -> DataFrame:
    """One row per filled slot: ``keep`` columns, the 1-based slot number and the code.

    Slots are expected normalised (blank already NULL); NULL slots produce no row.
    The same code in two slots gives two rows.
    """
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("s"), F.col(c).alias("c")) for i, c in enumerate(slots)])
    return (df.select(*keep, F.inline(pairs))
            .filter(F.col("c").isNotNull())
            .withColumnRenamed("s", slot_col).withColumnRenamed("c", code_col))


def first_match(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Label of the first rule whose condition is TRUE (a searched CASE)."""
    expr = None
    for cond, label in rules:
        value = label if isinstance(label, Column) else F.lit(label)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def pivot_top_n(df: DataFrame, key: str | Sequence[str], value: str, order: Sequence[Column], n: int,
                prefix: str) -> DataFrame:
    """The first ``n`` values of each key by ``order`` into columns ``prefix1..prefixN``.

    The window is partitioned by the key, so each task sorts only its keys'
    rows, and the filter right after the ranking lets Spark keep only the
    top ``n`` per key while sorting.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ranked = df.withColumn("__rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    top = ranked.filter(F.col("__rank") <= n)
    return top.groupBy(*keys).agg(*[
        F.max(F.when(F.col("__rank") == i, F.col(value))).alias(f"{prefix}{i}") for i in range(1, n + 1)])
