"""Spark session defaults and the shared folder jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing and
# skew-join splitting), UTC session clock and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "medledger",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts, stream checkpoints and published tables live below it.  When
    the setting is absent and Spark runs in local mode (tests, a laptop), a
    fresh scratch folder is made and registered; on a cluster the setting is
    required, because a machine-local folder would not survive an executor.
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="medledger-")
    sc.setCheckpointDir(folder)
    # setCheckpointDir appends a unique child folder; use what Spark reports.
    return (sc.getCheckpointDir() or folder).rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that Spark uses for it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def source_key(spark: SparkSession, path: str) -> str:
    """A short stable key of a source path as Spark resolves it, the same from every working directory for a URI."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hashlib.md5(files.makeQualified(target).toString().encode()).hexdigest()[:16]


def output_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder for the published table ``name`` (per source folder when ``source`` is given).

    ``medledger.output.dir`` overrides the default ``<shared_dir>/tables``.
    Keying by source keeps runs over different data folders apart.
    """
    base = spark.conf.get("medledger.output.dir", None) or os.path.join(shared_dir(spark), "tables")
    if source is None:
        return os.path.join(base, name)
    return os.path.join(base, name, source_key(spark, source))
