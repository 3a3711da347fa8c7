"""Jobs over the patients' records and the practice's lists, on hand-written rows."""

import datetime as dt
from decimal import Decimal

from medledger.plans import depression, diagnoses, panel, supply
from tests.builders import tables

DX = "2.16.840.1.113883.3.600.450"


def record(person, **lists):
    return {"person_id": person, **lists}


def test_problem_list_moves_the_onset_forward_only(spark):
    entered = dt.datetime(2016, 5, 4, 9)
    t = tables(
        spark, value_set_codes=[{"value_set_oid": DX, "code": "F32.9"}], charges=[],
        patient_procedure=[{"person_id": p, "service_date": "20170301", "amount": Decimal(1), "diagnosis_code_id_1": "f32.9 "}
                           for p in ("A", "B", "C")],
        patient_records=[record("a", problems=[("1", "F32.9", "20170301", entered)]),
                         record("B", problems=[("2", " f32.9", "", entered), ("3", None, "20100101", entered)]),
                         record("C", problems=[("4", "F32.9", "2017130", entered)])])
    got = {r.person_id: (r.onset, r.sources) for r in diagnoses.diagnosis_onset(t).collect()}
    assert got == {"A": (dt.date(2017, 3, 1), ["problem", "procedure"]), "B": (dt.date(2016, 5, 4), ["problem"]),
                   "C": (dt.date(2017, 3, 1), ["procedure"])}


def test_reporting_cohort_takes_one_report_type(spark):
    t = tables(spark, person=[{"person_id": "A", "date_of_birth": "19900101"}, {"person_id": "B", "date_of_birth": "20100101"}],
               patient_records=[record("A", report_visits=[("20170203", "FQHC ", "2017", "med"), ("", "fqhc", "2017", "MED"),
                                                           ("20160101", "fqhc", "2016", "MED")]),
                                record("B", report_visits=[("20170203", "fqhc", "2017", "MED")]),
                                record("C", report_visits=[("bad", "fqhc", "2017", "MED")]),
                                record("D", report_visits=[("20170203", "homeless", "2017", "MED")])])
    got = {r.person_id: r.first_visit for r in depression.reporting_cohort(t).collect()}
    assert got == {"A": dt.date(2017, 2, 3), "C": None}  # B is a child


def test_overlapping_prescriptions_cover_a_day_once(spark):
    rows = [("A", 1, dt.date(2016, 12, 30), 5), ("A", 1, dt.date(2017, 1, 2), 4), ("A", 1, dt.date(2017, 1, 3), 1),
            ("A", 1, dt.date(2017, 12, 31), 90), ("A", 2, dt.date(2018, 1, 1), 9)]
    df = spark.createDataFrame([(*r[:3], False, None, "OK", Decimal(r[3])) for r in rows],
                               "person_id string, medid long, start_date date, start_date_blank boolean, "
                               "create_timestamp timestamp_ntz, status string, total_days decimal(38,6)")
    got = [tuple(r) for r in supply.medication_days_covered(df).collect()]
    assert got == [("A", 1, dt.date(2017, 1, 1), 6, Decimal("1.64"))]


def test_quantity_beyond_any_supply_is_invalid(spark):
    t = tables(spark, patient_medication=[{"uniq_id": str(i), "poeostrid": 1, "rx_quanity": q, "rx_refills": "11"}
                                          for i, q in enumerate(["1e20", "1e31", "5"])],
               dosage_order_def=[{"poeostrid": 1, "frequency_low": Decimal(1), "interval_low": Decimal(2),
                                  "dosage_form_amount_low": Decimal(1)}])
    got = {r.uniq_id: (r.status, r.days) for r in supply.days_supply(t.patient_medication, t.dosage_order_def).collect()}
    assert got == {"0": ("Invalid Value", None), "1": ("Invalid Value", None), "2": ("OK", 3)}


def test_last_seen_provider_must_be_licensed_active_primary_care(spark):
    people = [("A", "P1"), ("B", "P2"), ("C", "P3"), ("D", "P4"), ("E", None), ("F", "P5")]
    t = tables(spark, patient_records=[{"person_id": a, "last_provider_id": b} for a, b in people], master_files=[
        {"item_id": p, "kind": "provider", "description": p, "delete_ind": d, "provider_type_provider6_ind": y, "licences": ls}
        for p, d, y, ls in (("p1", "N", "Y", ["EHR"]), ("P2", "Y", "Y", ["EHR"]), ("P3", "N", "N", ["EHR"]), ("P4", "N", "Y", []),
                                 ("P5", "N", "Y", ["EHR"]))])
    selected = spark.createDataFrame([(a,) for a, _ in people], "person_id string")
    params = panel.TransferParams(old_provider="P5", new_provider=None)
    got = panel.resolve_provider(selected, params, *panel.provider_lists(t)).collect()
    assert {r.person_id: r.new_provider_id for r in got} == {"A": "P1", "B": None, "C": None, "D": None, "E": None,
                                                                "F": None}
