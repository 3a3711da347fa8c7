"""Writing results: whole-table publication, run snapshots, keyed updates.

Parquet files cannot be updated in place, so every change is expressed as a
new DataFrame (an update is a left join that picks the new value for matched
rows) and written to a location owned by the run.  A rerun writes the same
rows to the same place, which makes every writer here idempotent.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _partition_path(table_dir: str, keys: Mapping[str, object]) -> str:
    parts = [f"{name}={value}" for name, value in keys.items()]
    return os.path.join(table_dir, *parts)


def replace_snapshot(rows: DataFrame, table_dir: str, keys: Mapping[str, object]) -> None:
    """Replace the rows of one run in a table partitioned by the run ``keys``.

    The run's rows are written to exactly its own partition folder with
    overwrite, so rows of other runs stay, a rerun leaves the table unchanged,
    and a run with no rows empties its partition (a dynamic partition
    overwrite would leave the old rows in that case).
    """
    rows.drop(*keys.keys()).write.mode("overwrite").parquet(_partition_path(table_dir, keys))


def read_snapshot(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """Read a run-partitioned table with its declared schema (partition columns included)."""
    return spark.read.schema(schema).option("basePath", table_dir).parquet(table_dir)


def update_from(target: DataFrame, updates: DataFrame, on: str | Sequence[str],
                set_cols: Mapping[str, Column]) -> DataFrame:
    """Rows of ``target``, with ``set_cols`` replaced on rows matched in ``updates``.

    ``updates`` must hold at most one row per key.  Matched rows take the new
    value even when it is NULL; other rows keep theirs.
    """
    keys = [on] if isinstance(on, str) else list(on)
    marked = updates.select(*keys, *[v.alias(f"__new_{k}") for k, v in set_cols.items()],
                            F.lit(True).alias("__matched"))
    joined = target.join(marked, keys, "left")
    matched = F.coalesce(F.col("__matched"), F.lit(False))
    out = [F.when(matched, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in set_cols else F.col(c)
           for c in target.columns]
    return joined.select(*out, matched.alias("__matched"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Save ``df`` in the session's shared checkpoint folder and continue from the saved rows.

    Used for small intermediate results (one row per patient, say) that many
    later rules read: the plans of the rules then start from the saved rows
    instead of repeating the whole computation, and a lost executor recovers
    from the saved files rather than from the full lineage.  The frame is
    cached while it is checkpointed, so its input is computed once (a bare
    checkpoint computes it twice: once to count, once to save).
    """
    from medledger.session import shared_dir

    shared_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def publish_counted(df: DataFrame, path: str, counts: Mapping[str, Column],
                    without: Sequence[str] = ()) -> tuple[DataFrame, dict[str, int]]:
    """Publish ``df`` (``without`` some columns) and return the written table with ``counts``, aggregates taken
    while it is written, so that nothing is computed twice."""
    seen = Observation()
    observed = df.observe(seen, *[F.coalesce(value, F.lit(0)).alias(name) for name, value in counts.items()])
    return publish(observed.drop(*without), path), seen.get
