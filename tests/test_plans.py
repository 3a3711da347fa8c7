"""Plan shape: scans are pruned and filtered at the source, no Python runs per row, and no
query pairs every row with every row."""

import io
import os
import re
from contextlib import redirect_stdout

import pytest

from medledger.plans import billing, depression, panel, reports, safetynet, supply
from medledger.sources.tables import ClinicalTables

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return ClinicalTables(spark, os.path.join(data_root, "sf0.01"))


def test_job_plans_have_no_python_or_cartesian_steps(tables):
    t = tables
    plans = [depression.measure_compliance(t), billing.price_on_service_date(t), billing.quarantine_charges(t),
             reports.encounter_coverage(t), supply.days_supply(t.patient_medication, t.dosage_order_def),
             panel.last_primary_visit(t), billing.late_charge_posting(t)]
    for df in plans:
        text = plan_text(df)
        assert not [b for b in BANNED if b in text], text[:2000]


def test_cohort_scan_prunes_columns_and_pushes_the_year_filter(tables):
    text = plan_text(depression.measure_cohort(tables))
    scan = text[text.index("Scan parquet"):]
    assert "PushedFilters: [IsNotNull(enc_timestamp), GreaterThanOrEqual(enc_timestamp" in text
    assert "ReadSchema: struct<person_id:string,enc_timestamp:timestamp_ntz>" in scan


def test_catalogue_lookup_is_broadcast(tables):
    text = plan_text(billing.price_on_service_date(tables))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_charge_feed_is_read_once(tables):
    for df in (billing.quarantine_charges(tables), billing.charge_encounter_enrichment(tables)):
        text = plan_text(df)
        assert len(re.findall(r"Location: .*/charges\.parquet", text)) == 1


def test_date_windows_reach_the_scan(tables):
    candidates = safetynet.candidate_appointments(tables)
    for df, pushed in ((candidates, "LessThan(appt_date,20180131)"),
                       (reports.appointment_kept_rate(tables), "LessThan(appt_date,20180630)"),
                       (panel.last_primary_visit(tables), "GreaterThanOrEqual(begin_date_of_service,20160630)"),
                       (safetynet.qualifying_diagnosis(tables, candidates),
                        "GreaterThanOrEqual(begin_date_of_service,20171030)")):
        assert any(pushed in line for line in plan_text(df).splitlines() if line.startswith("PushedFilters"))
