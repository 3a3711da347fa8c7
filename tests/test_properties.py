"""Queries whose exact rows are open, checked against brute-force computations."""

import math
import os

from pyspark.sql import functions as F

from medledger.plans import panel, reports
from medledger.sources.tables import ClinicalTables
from tests.compare import duck


def test_approx_monthly_patients_within_five_percent(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = os.path.join(data_root, folder)
        got = {(r.location_id, r.month): (r.patients, r.visits)
               for r in reports.run_approx_monthly_patients(spark, base).collect()}
        exact = duck(base).execute("""
            SELECT CASE WHEN upper(trim(location_id)) IN ('', '00000000-0000-0000-0000-000000000000') THEN NULL
                        ELSE upper(trim(location_id)) END AS loc,
                   CAST(date_trunc('month', enc_timestamp) AS DATE) AS m,
                   count(DISTINCT upper(trim(person_id))) AS p, count(*) AS v
            FROM patient_encounter GROUP BY 1, 2""").fetchall()
        assert len(got) == len(exact)
        for loc, m, p, v in exact:
            approx, visits = got[(loc, m)]
            assert visits == v and abs(approx - p) <= 0.05 * p


def test_panel_candidates_exact_share_of_eligible_rows(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    t = ClinicalTables(spark, base)
    params = panel.default_params(t, percent=25)
    eligible = panel.current_rows(t).filter(F.col("provider_id") == params.old_provider)
    n = eligible.count()
    first = {r.pat_provider_id for r in panel.run_panel_candidates(spark, base).collect()}
    again = {r.pat_provider_id for r in panel.run_panel_candidates(spark, base).collect()}
    assert len(first) == math.ceil(n * 25 / 100) and first == again
    assert first <= {r.pat_provider_id for r in eligible.collect()}
    counts = panel.current_rows(t).groupBy("provider_id").count().collect()
    ranked = sorted(counts, key=lambda r: (-r["count"], r.provider_id))
    assert (params.old_provider, params.new_provider) == (ranked[0].provider_id, ranked[1].provider_id)
