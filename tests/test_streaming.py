"""Streams resume from their checkpoints without double counting and end equal to the batch result."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from medledger.functions.dates import wall_clock
from medledger.sources.tables import read_table
from medledger.streaming import charges as charge_streams
from medledger.streaming import screenings
from tests.compare import rows_of_spark


def test_daily_totals_resume_after_stop(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    work = tempfile.mkdtemp(prefix="stream-")
    source, table, ckpt = (os.path.join(work, n) for n in ("source", "totals", "ckpt"))
    charges = read_table(spark, base, "charges")
    # files arrive in no order of posting time, one per batch, and the stream stops in between
    parts = charges.repartition(4, F.xxhash64("charge_id", F.rand(7))).randomSplit([1.0, 1.0], seed=3)
    for part in parts:
        part.write.mode("append").parquet(source)
        got = charge_streams.run_daily_totals(spark, source, table, ckpt, max_files_per_trigger=1)
    again = charge_streams.run_daily_totals(spark, source, table, ckpt)
    expected = (charges.dropDuplicates(["charge_id"])
                .select(F.try_to_date(F.trim("begin_date_of_service"), "yyyyMMdd").alias("service_date"),
                        F.upper(F.trim("service_item_id")).alias("service_item_id"), "amt")
                .where("service_date IS NOT NULL").groupBy("service_date", "service_item_id")
                .agg(F.count("*").alias("lines"), F.sum("amt").alias("total_amt")))
    assert rows_of_spark(got) == rows_of_spark(expected) == rows_of_spark(again)


def test_latest_screening_stream_with_late_forms(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    work = tempfile.mkdtemp(prefix="stream-")
    source, table, ckpt = (os.path.join(work, n) for n in ("forms", "latest", "ckpt"))
    forms = read_table(spark, base, "depression_screening")
    cut = F.col("create_timestamp") >= wall_clock(dt.datetime(2017, 6, 1))
    # later forms arrive first; earlier forms arrive after a restart and must not displace later results
    forms.filter(cut).write.mode("append").parquet(source)
    screenings.run_latest_status(spark, base, source, table, ckpt)
    forms.filter(~cut).write.mode("append").parquet(source)
    got = screenings.run_latest_status(spark, base, source, table, ckpt)
    expected = screenings.run_screening_stream_latest(spark, base)
    assert rows_of_spark(got) == rows_of_spark(expected)
