"""Invariants: results do not depend on partitioning; a dry run writes only the log."""

import os

from medledger.plans import depression, labs, safetynet
from medledger.sources.tables import ClinicalTables
from tests.compare import rows_of_spark
from tests.test_jobs import lab_case


def test_results_do_not_depend_on_shuffle_partitions(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        t = ClinicalTables(spark, base)
        results.append((rows_of_spark(depression.measure_compliance(t)),
                        rows_of_spark(safetynet.coverage_flags(t, safetynet.candidate_appointments(t)))))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_dry_run_writes_only_the_log(spark, tmp_path):
    t, p = lab_case(spark)
    dry = labs.LabParams(**{**p.__dict__, "dry_run": True})
    out = str(tmp_path / "lab")
    run = labs.lab_charges(t, dry)
    labs.write_lab_run(run, out, dry)
    assert sorted(os.listdir(out)) == ["log"]
    log = spark.read.parquet(os.path.join(out, "log"))
    assert log.filter("error_code = 1").count() > 0
    assert {r.error_desc for r in log.filter("isError = 0").collect()} == {labs.DRY_RUN_TEXT}
