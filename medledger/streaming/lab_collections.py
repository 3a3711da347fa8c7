"""Ordered lab tests followed as a stream until their sample is collected.

A test can be collected long after its visit, and may arrive again then.  The stream's state remembers which tests
were seen waiting and which were seen collected, so each enters the log at most once as either.  Billing takes the
collected ones of each batch: whatever the order of arrival, and after any restart, a test is handed over once.
A batch writes its own folder; a replay rewrites the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from medledger.plans import sqltext as q
from medledger.plans.labs import LAST_DAY, unbilled_tests
from medledger.session import output_dir, path_exists
from medledger.sources import normalize
from medledger.sources.tables import SCHEMAS, ClinicalTables, table_path
from medledger.streaming.upserts import batch_writer, checkpoint_path, stream_source

LOG_SCHEMA = StructType([StructField("order_test_id", StringType()), StructField("visit_date", DateType()),
                         StructField("collected", DateType()), StructField("batch_id", LongType())])
EXCLUDED_TESTS = ("NG999125",)


def follow_tests(t: ClinicalTables, source: str, table_dir: str, checkpoint: str, max_files_per_trigger: int = 1000) -> None:
    """Process the tests that have arrived under ``source`` since the last run."""
    arriving = stream_source(t.spark, source, SCHEMAS["lab_order_tests"], max_files_per_trigger)
    visits = t.patient_encounter.select("enc_id", F.col("enc_date").alias("visit_date"))
    seen = (unbilled_tests(normalize.lab_order_tests(arriving), EXCLUDED_TESTS).join(visits, "enc_id")
            .select("order_test_id", "visit_date", F.to_date("collection_time").alias("collected"),
                    F.col("collection_time").isNotNull().alias("is_collected"))
            .dropDuplicates(["order_test_id", "is_collected"]).drop("is_collected"))
    query = (seen.writeStream.outputMode("append").foreachBatch(batch_writer(table_dir))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def arrival_log(spark: SparkSession, table_dir: str) -> DataFrame:
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).option("basePath", table_dir).parquet(table_dir)


def ready_for_billing(spark: SparkSession, table_dir: str, after_batch: int = -1) -> DataFrame:
    """Tests whose collection arrived after the given batch; over all batches, each test once."""
    return arrival_log(spark, table_dir).where((F.col("batch_id") > after_batch) & F.col("collected").isNotNull())


def collection_status(spark: SparkSession, table_dir: str, as_of: dt.date, patience: int = 14) -> DataFrame:
    """Every followed test: 'ready' once collected, else 'overdue' more than ``patience`` days after its visit, else 'open'."""
    known = arrival_log(spark, table_dir).where(F.col("visit_date") <= F.lit(as_of)).groupBy("order_test_id").agg(
        F.min("visit_date").alias("visit_date"), F.min(F.when(F.col("collected") <= F.lit(as_of), F.col("collected"))).alias("collected"))
    status = F.when(F.col("collected").isNotNull(), "ready").when(
        F.date_diff(F.lit(as_of), "visit_date") > patience, "overdue").otherwise("open")
    return known.select("order_test_id", "visit_date", status.alias("status"),
                        F.date_diff("collected", "visit_date").alias("days_waited"))


def run_lab_collection_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    source = table_path(base_dir, "lab_order_tests")
    table_dir = output_dir(spark, "lab_collections", source)
    follow_tests(ClinicalTables(spark, base_dir), source, table_dir, checkpoint_path(spark, "lab_collections", source))
    return collection_status(spark, table_dir, LAST_DAY)


LAB_COLLECTION_STREAM_SQL = f"""
WITH t AS (SELECT {q.nid('order_test_id')} AS order_test_id, {q.nid('enc_id')} AS enc_id,
                  CASE WHEN collection_time < TIMESTAMP '2019-01-01' THEN CAST(collection_time AS DATE) END AS collected
           FROM lab_order_tests WHERE {q.nid('charge_id')} IS NULL AND {q.flag('delete_ind')} <> 'Y'
             AND coalesce({q.ncode('test_code_id')} <> 'NG999125', true)),
v AS (SELECT {q.nid('enc_id')} AS enc_id, CAST(enc_timestamp AS DATE) AS visit_date FROM patient_encounter
      WHERE enc_timestamp < TIMESTAMP '2019-01-01')
SELECT order_test_id, visit_date, CASE WHEN collected IS NOT NULL THEN 'ready'
                                       WHEN visit_date < DATE '2018-12-31' - 14 THEN 'overdue' ELSE 'open' END AS status,
       CAST(collected - visit_date AS INTEGER) AS days_waited
FROM t JOIN v ON v.enc_id = t.enc_id
"""
