"""A keyed table maintained from a stream's update-mode output.

Each micro-batch's updated rows are written to the batch's own folder
(``batch_id=<n>``) with overwrite, so replaying a batch after a restart
rewrites the same rows.  A key's current row is the one from its highest
batch: the table is read back with one aggregation over the batch folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from medledger.session import shared_dir, source_key


def batch_writer(table_dir: str):
    """A ``foreachBatch`` function that writes each batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch_id={batch_id}"))

    return write


def read_current(spark: SparkSession, table_dir: str, value_schema: StructType, keys: list[str]) -> DataFrame:
    """Current row per key: the row of the key's highest batch."""
    schema = StructType(list(value_schema.fields) + [StructField("batch_id", LongType())])
    log = spark.read.schema(schema).option("basePath", table_dir).parquet(table_dir)
    values = [f.name for f in value_schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def checkpoint_path(spark: SparkSession, name: str, source: str) -> str:
    """A checkpoint folder per job and source, so different sources never share state.

    The stream's result table must be keyed the same way (its batch folders
    are numbered by this checkpoint)."""
    return os.path.join(shared_dir(spark), "streams", name, source_key(spark, source))


def stream_source(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int = 1000) -> DataFrame:
    """A Parquet file stream over ``source``: a folder of arriving files, or one table file
    (then its folder is watched for files of that name)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(target).isFile():
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)
