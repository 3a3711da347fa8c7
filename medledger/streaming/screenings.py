"""Latest screening status per patient, maintained from the screening forms as a stream.

Forms stream in; encounters are a static table (stream-static join).  The
state is one small struct per patient (latest date, positive first, then
the smallest status text), kept in the checkpoint; each micro-batch's
updated patients are appended to the upsert log, so a form that arrives
after later ones still updates its patient when its encounter date is later.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from medledger.plans.depression import SCREENING_STATUS_SQL, MeasureParams, screening_status
from medledger.session import output_dir
from medledger.sources.tables import SCHEMAS, ClinicalTables, table_path
from medledger.streaming.upserts import batch_writer, checkpoint_path, read_current, stream_source

LATEST_SCHEMA = StructType([StructField("person_id", StringType()), StructField("screen_date", DateType()),
                            StructField("status", StringType())])


class _StreamTables(ClinicalTables):
    """Clinical tables whose screening forms come from a stream."""

    def __init__(self, spark: SparkSession, base_dir: str, forms: DataFrame):
        super().__init__(spark, base_dir)
        self._cache[("depression_screening", False)] = forms


def latest_status_stream(t: ClinicalTables, p: MeasureParams = MeasureParams()) -> DataFrame:
    st = screening_status(t, p)
    order = F.struct((-F.datediff(F.col("screen_date"), F.lit(dt.date(1970, 1, 1)))).alias("age"),
                     F.when(F.col("status") == "positive", 0).otherwise(1).alias("rank"), F.col("status"))
    best = st.groupBy("person_id").agg(F.min(order).alias("b"))
    return best.select("person_id", F.date_sub(F.lit(dt.date(1970, 1, 1)), F.col("b.age")).alias("screen_date"),
                       F.col("b.status").alias("status"))


def run_latest_status(spark: SparkSession, base_dir: str, source: str, table_dir: str, checkpoint: str) -> DataFrame:
    forms = stream_source(spark, source, SCHEMAS["depression_screening"])
    plan = latest_status_stream(_StreamTables(spark, base_dir, forms))
    query = (plan.writeStream.outputMode("update").foreachBatch(batch_writer(table_dir))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_current(spark, table_dir, LATEST_SCHEMA, ["person_id"])


def run_screening_stream_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    source = table_path(base_dir, "depression_screening")
    return run_latest_status(spark, base_dir, source, output_dir(spark, "screening_latest", source),
                             checkpoint_path(spark, "screening_latest", source))


SCREENING_STREAM_LATEST_SQL = f"""
WITH st AS ({SCREENING_STATUS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY screen_date DESC,
                                   CASE WHEN status = 'positive' THEN 0 ELSE 1 END, status) AS rn FROM st)
SELECT person_id, screen_date, status FROM r WHERE rn = 1
"""
