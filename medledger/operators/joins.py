"""Joins: checked broadcasts, code-set semi joins, anti joins, effective dating."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_CHECKED: dict[tuple[int, int, frozenset[str], int], bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, once per distinct plan, set
    of files and session.  Beyond the bound the frame is returned unhinted and Spark plans a
    shuffle join instead (adaptive execution can still switch to a broadcast
    from runtime sizes).
    """
    key = (id(df.sparkSession), df.semanticHash(), frozenset(df.inputFiles()), max_rows)
    if key not in _CHECKED:
        _CHECKED[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _CHECKED[key] else df


def value_set_members(value_sets: DataFrame, oids: Iterable[str], column: str = "code",
                      max_rows: int = 100_000) -> DataFrame:
    """Distinct members (``code`` or ``medid``) of the given value sets, broadcast when small."""
    members = (value_sets.filter(F.col("value_set_oid").isin(list(oids)) & F.col(column).isNotNull())
               .select(column).distinct())
    return bounded_broadcast(members, max_rows)


def in_value_set(df: DataFrame, df_col: str, members: DataFrame, member_col: str = "code") -> DataFrame:
    """Rows of ``df`` whose ``df_col`` is a member (semi join; NULL never matches)."""
    return df.join(members.withColumnRenamed(member_col, "__member"),
                   F.col(df_col) == F.col("__member"), "left_semi")


def exclude_matching(df: DataFrame, other: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` with no match in ``other`` (anti join)."""
    return df.join(other, on, "left_anti")


def in_effect(at: Column, start: Column, end: Column, start_blank: Column | None = None,
              end_blank: Column | None = None) -> Column:
    """Point-in-interval test, both ends inclusive; never NULL.

    With a ``*_blank`` flag (from a text date), NULL or blank text leaves that
    side open and text that is not a date fails.  Without it, a NULL side is open.
    """
    if start_blank is None:
        start_ok = start.isNull() | F.coalesce(start <= at, F.lit(False))
    else:
        start_ok = F.coalesce(start_blank, F.lit(True)) | F.coalesce(start <= at, F.lit(False))
    if end_blank is None:
        end_ok = end.isNull() | F.coalesce(end >= at, F.lit(False))
    else:
        end_ok = F.coalesce(end_blank, F.lit(True)) | F.coalesce(end >= at, F.lit(False))
    return F.coalesce(start_ok & end_ok & at.isNotNull(), F.lit(False))


def left_join_nonnull(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join on one text key that may be missing in many rows of ``left``.

    A NULL key can never match, yet a hash shuffle sends every NULL-key row
    to the same task; here such rows are dealt by their contents instead.
    """
    dealt = F.coalesce(F.col(left_key), F.xxhash64(*left.columns).cast("string"))
    return (left.withColumn("__dealt", dealt)
            .join(right, (F.col("__dealt") == F.col(right_key)) & F.col(left_key).isNotNull(), "left").drop("__dealt"))
