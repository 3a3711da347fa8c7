"""First rule wins: several kinds of evidence per key, resolved in priority order.

Chains of guarded updates ("set the flag unless an earlier rule already set
it") become one tagged union of evidence and one aggregation per key that
keeps the lowest-ranked rule, so each rule is evaluated once over its own
rows and the winner is chosen with a partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_rule(key: str, evidence: Sequence[tuple[str, DataFrame, str]], label: str = "rule",
               value: str = "value") -> DataFrame:
    """``evidence`` is (rule name, frame with ``key``, value column), highest priority first.

    Returns one row per key with the winning rule's name and value; ties
    within a rule take the smallest value.
    """
    parts = None
    for rank, (name, df, col) in enumerate(evidence):
        part = df.select(key, F.lit(rank).alias("__rank"), F.lit(name).alias("__name"), F.col(col).alias("__value"))
        parts = part if parts is None else parts.unionByName(part)
    best = parts.groupBy(key).agg(F.min(F.struct("__rank", "__name", "__value")).alias("__b"))
    return best.select(key, F.col("__b.__name").alias(label), F.col("__b.__value").alias(value))
