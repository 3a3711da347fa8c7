"""Every query with a SQL restatement returns the same rows as DuckDB over the same tables,
on the sf0.01 tables and on the small tables with nulls, repeated rows and repeated keys."""

import importlib
import os

import pytest

from tests.compare import assert_same

QUERIES = {
    "medledger.plans.diagnoses": ["diagnosis_history", "first_diagnosis", "procedure_diagnosis_slots",
                                  "latest_diagnoses_pivot", "diagnosis_sequence", "merged_diagnosis_sources"],
    "medledger.plans.depression": ["measure_cohort", "screening_status", "latest_screening", "measure_exclusions",
                                   "behavioral_services", "followup_services", "bh_appointment_followup",
                                   "drug_followup", "screening_snapshot", "depression_drug_patients",
                                   "referral_followup", "followup_within_14_days",
                                   "followup_cascade", "measure_compliance", "depression_measure",
                                   "depression_measure_snapshot"],
    "medledger.plans.billing": ["load_normalized_charges", "quarantine_charges", "distinct_charges",
                                "monthly_charge_summary", "late_charge_posting", "charge_amount_quantiles",
                                "charge_encounter_enrichment", "price_on_service_date"],
    "medledger.plans.reports": ["rate_report", "appointment_kept_rate", "screening_positive_rate", "first_encounter",
                                "provider_workload", "encounter_coverage", "age_on_date", "deterministic_ids",
                                "appointment_start_times"],
    "medledger.plans.supply": ["days_supply", "resolve_dosage", "validate_rx_numbers", "days_supply_by_drug"],
    "medledger.plans.text_fields": ["extract_tagged_fields"],
    "medledger.plans.safetynet": ["candidate_appointments", "qualifying_diagnosis", "coverage_flags",
                                  "household_income"],
    "medledger.plans.labs": ["lab_worklist", "lab_bundle_lines"],
    "medledger.plans.histories": ["appointment_last_visit", "coverage_history", "primary_care_history",
                                  "care_continuity"],
    "medledger.plans.summary": ["patient_summary", "reduced_fee_visits"],
    "medledger.plans.panel": ["last_primary_visit", "panel_filter", "panel_history", "person_pcp_update",
                              "panel_change_counts", "provider_panel_sizes", "unassigned_patients"],
    "medledger.streaming.charges": ["charges_stream_daily_totals", "charges_incremental_posting"],
    "medledger.streaming.lab_collections": ["lab_collection_stream"],
    "medledger.streaming.screenings": ["screening_stream_latest"],
}
CASES = [(m, n) for m, names in QUERIES.items() for n in names]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql(spark, data_root, module, name, folder):
    base = os.path.join(data_root, folder)
    mod = importlib.import_module(module)
    df = getattr(mod, f"run_{name}")(spark, base)
    assert_same(df, base, getattr(mod, f"{name.upper()}_SQL"))
