"""Latest-per-key, first event, sequence numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (a total order pins ties).

    ``row_number`` followed directly by ``= 1`` is planned as a per-partition
    group limit, so each key keeps one row while it is sorted.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def first_event(df: DataFrame, key: str | Sequence[str], date_col: str, alias: str) -> DataFrame:
    """Earliest ``date_col`` per key (partial aggregation before the shuffle)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.min(date_col).alias(alias))


def sequence_within(df: DataFrame, key: str | Sequence[str], order: Sequence[Column],
                    alias: str = "seq") -> DataFrame:
    """Number rows 1, 2, 3 ... within each key by ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.withColumn(alias, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
