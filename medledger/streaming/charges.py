"""Charge feed as a stream, and incremental posting in repeated runs.

Daily totals per service item are kept by Structured Streaming.  Each micro-batch drops the charges that
earlier batches have recorded, records its own and writes their sums; the totals add up the sums of all
batches.  Copies of a charge share their posting time, so a batch looks them up among the charges of its
own posting months only, however late or out of order its files arrive.  A replayed batch rewrites its own
folders, so a restart never counts twice.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from medledger.functions.dates import wall_clock
from medledger.session import output_dir, path_exists
from medledger.sources import normalize
from medledger.sources.tables import SCHEMAS, ClinicalTables, table_path
from medledger.streaming.upserts import checkpoint_path, stream_source

TOTALS_SCHEMA = StructType([
    StructField("service_date", DateType()), StructField("service_item_id", StringType()),
    StructField("lines", LongType()), StructField("total_amt", DecimalType(22, 2)),
])
CHARGE_COLUMNS = ["charge_id", "service_date", "service_item_id", "amt"]
RECORDED_SCHEMA = StructType([StructField("charge_id", StringType()), StructField("posted_in", DateType()),
                              StructField("batch_id", LongType())])


def record_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Record the batch's new charges and write their sums, each in folders that the batch owns."""
    spark = batch.sparkSession
    charges = (normalize.charges(batch).filter(F.col("service_date").isNotNull())
               .select(*CHARGE_COLUMNS, F.to_date(F.trunc("create_timestamp", "month")).alias("posted_in"))
               .dropDuplicates(["charge_id", "posted_in"]))
    recorded = os.path.join(table_dir, "recorded")
    if path_exists(spark, recorded):
        months = [r.posted_in for r in charges.select("posted_in").distinct().collect()]  # few
        seen = spark.read.schema(RECORDED_SCHEMA).option("basePath", recorded).parquet(recorded).filter(
            F.col("posted_in").isin(months) & (F.col("batch_id") != batch_id))
        charges = charges.join(seen.select("charge_id", "posted_in"), ["charge_id", "posted_in"], "left_anti")
    charges = charges.persist()
    try:
        sums = charges.groupBy("service_date", "service_item_id").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("amt").cast(DecimalType(22, 2)).alias("total_amt"))
        sums.write.mode("overwrite").parquet(os.path.join(table_dir, "sums", f"batch_id={batch_id}"))
        (charges.select("charge_id", "posted_in").write.mode("overwrite").partitionBy("posted_in")
         .parquet(os.path.join(recorded, f"batch_id={batch_id}")))
    finally:
        charges.unpersist()


def run_daily_totals(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                     max_files_per_trigger: int = 1000) -> DataFrame:
    """Process everything that has arrived under ``source`` and return the current totals."""
    stream = stream_source(spark, source, SCHEMAS["charges"], max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda batch, batch_id: record_batch(batch, batch_id, table_dir))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_totals(spark, table_dir)


def current_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Totals over the sums of all batches; no rows before the first batch."""
    sums = os.path.join(table_dir, "sums")
    if not path_exists(spark, sums):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(sums).groupBy("service_date", "service_item_id").agg(
        F.sum("lines").alias("lines"), F.sum("total_amt").cast(DecimalType(22, 2)).alias("total_amt"))


def run_charges_stream_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    source = table_path(base_dir, "charges")
    return run_daily_totals(spark, source, output_dir(spark, "charge_daily_totals", source),
                            checkpoint_path(spark, "charge_daily_totals", source))


# ---------------------------------------------------------------------------
# Incremental posting: each run posts the rows created since the cut-off before its own.

POSTED_SCHEMA = StructType([StructField("charge_id", StringType()), StructField("amt", DecimalType(12, 2)),
                            StructField("run", DateType())])


def posted_charges(spark: SparkSession, table_dir: str) -> DataFrame:
    """charge_id, amt and posted_run of the rows posted by committed runs (a run's folder appears when its write commits)."""
    posted = (spark.read.schema(POSTED_SCHEMA).option("basePath", table_dir).parquet(table_dir)
              if path_exists(spark, table_dir) else spark.createDataFrame([], POSTED_SCHEMA))
    return posted.withColumnRenamed("run", "posted_run")


def post_run(charges: DataFrame, after: dt.date | None, cutoff: dt.date, table_dir: str) -> None:
    """Post the charges created after the day ``after`` up to the day ``cutoff``, each id once.

    Copies of a charge share their creation time, so they meet in one run, which reads its own days only.  The run
    owns its folder: repeating it, after a stop or for copies that arrived since, writes the same charges again.
    """
    def day_after(day: dt.date) -> dt.datetime:
        return dt.datetime.combine(day + dt.timedelta(days=1), dt.time())

    new = charges.where((F.col("create_timestamp") < wall_clock(day_after(cutoff))) & F.col("charge_id").isNotNull())
    if after is not None:
        new = new.where(F.col("create_timestamp") >= wall_clock(day_after(after)))
    (new.groupBy("charge_id").agg(F.min_by("amt", "create_timestamp").alias("amt"))
     .write.mode("overwrite").parquet(os.path.join(table_dir, f"run={cutoff.isoformat()}")))


def post_missing(charges: DataFrame, cutoffs: list[dt.date], table_dir: str, at_once: int = 4) -> list[dt.date]:
    """Run every cut-off that has not been posted yet, several ``at_once``; returns those that ran."""
    spark, cutoffs = charges.sparkSession, sorted(cutoffs)
    todo = [(after, cutoff) for after, cutoff in zip([None, *cutoffs], cutoffs)
            if not path_exists(spark, os.path.join(table_dir, f"run={cutoff.isoformat()}", "_SUCCESS"))]
    with ThreadPoolExecutor(at_once) as runs:
        list(runs.map(lambda days: post_run(charges, *days, table_dir), todo))
    return [cutoff for _, cutoff in todo]


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    out, y, m = [], first.year, first.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > last:
            return out
        out.append(end)
        y, m = nxt.year, nxt.month


def run_charges_incremental_posting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post the month-end runs 2016-01-31 to 2020-12-31, as after a stop at the end of 2017."""
    charges = ClinicalTables(spark, base_dir).charges
    table_dir = os.path.join(output_dir(spark, "posted_charges", base_dir), spark.sparkContext.applicationId)
    ends = month_ends(dt.date(2016, 1, 1), dt.date(2020, 12, 31))
    post_missing(charges, [day for day in ends if day.year < 2018], table_dir)
    post_missing(charges, ends, table_dir)
    return posted_charges(spark, table_dir)


CHARGES_STREAM_DAILY_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT (CASE WHEN upper(trim(charge_id)) IN ('', '00000000-0000-0000-0000-000000000000') THEN NULL
                                 ELSE upper(trim(charge_id)) END) AS cid,
                  CASE WHEN regexp_full_match(trim(begin_date_of_service), '[0-9]{8}')
                       THEN CAST(try_strptime(trim(begin_date_of_service), '%Y%m%d') AS DATE) END AS sd,
                  (CASE WHEN upper(trim(service_item_id)) IN ('', '00000000-0000-0000-0000-000000000000') THEN NULL
                        ELSE upper(trim(service_item_id)) END) AS sid, amt, create_timestamp
           FROM charges)
SELECT sd AS service_date, sid AS service_item_id, count(*) AS lines, CAST(sum(amt) AS DECIMAL(22, 2)) AS total_amt
FROM d WHERE sd IS NOT NULL GROUP BY 1, 2
"""

CHARGES_INCREMENTAL_POSTING_SQL = """
WITH c AS (SELECT (CASE WHEN upper(trim(charge_id)) IN ('', '00000000-0000-0000-0000-000000000000') THEN NULL
                        ELSE upper(trim(charge_id)) END) AS charge_id, amt, create_timestamp FROM charges),
f AS (SELECT charge_id, arg_min(amt, create_timestamp) AS amt, min(create_timestamp) AS ts FROM c
      WHERE charge_id IS NOT NULL AND create_timestamp < TIMESTAMP '2021-01-01' GROUP BY charge_id)
SELECT charge_id, amt, greatest(last_day(CAST(ts AS DATE)), DATE '2016-01-31') AS posted_run FROM f
"""
