"""Golden cases of the jobs on small tables the tests build.

All ids, names and values below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from medledger.plans import depression, labs, panel, safetynet, supply
from medledger.sources.tables import ClinicalTables
from tests.builders import table_folder

D = dt.date
TS = dt.datetime


def enc(eid, pid, when, **kw):
    return {"enc_id": eid, "person_id": pid, "enc_timestamp": when, **kw}


def test_measure_boundaries(spark):
    people = [{"person_id": f"p{i}", "date_of_birth": dob, "first_name": "A", "last_name": "B"} for i, dob in
              enumerate(["20050101", "20050102", "20000101", "20000101", "20000101", "20000101", "20000101",
                         "20000101", "20000101", "", None])]
    e = [enc(f"e{i}", f"p{i}", TS(2017, 3, 1, 9)) for i in range(11)]
    e += [enc("e2b", "p2", TS(2017, 5, 1, 9)), enc(" E3 ", "p3", TS(2017, 3, 1, 9))]
    screens = [
        {"enc_id": "e2", "person_id": "p2", "txt_score": "Positive "},         # positive, then negative later
        {"enc_id": "e2b", "person_id": "p2", "txt_score": "negative"},
        {"enc_id": "e3", "person_id": "p3", "txt_score": "positive"},          # positive, BH appointment that day
        {"enc_id": "e4", "person_id": "p4", "txt_score": "positive"},          # positive, appointment booked next day
        {"enc_id": "e5", "person_id": "p5", "txt_score": None, "opt_item_1": 2},  # positive by PHQ item
        {"enc_id": "e6", "person_id": "p6", "txt_score": "negative"},
        {"enc_id": "e7", "person_id": "p7", "txt_score": "negative"},
    ]
    appts = [
        {"appt_id": "a1", "person_id": "p3", "appt_date": "20170305", "event": "bh Counseling", "delete_ind": "N",
         "resource_id": "r", "create_timestamp": TS(2017, 3, 1, 10)},
        {"appt_id": "a2", "person_id": "p4", "appt_date": "20170305", "event": "BH Intake", "delete_ind": "N",
         "resource_id": "r", "create_timestamp": TS(2017, 3, 2, 10)},
    ]
    procs = [  # p5: depression diagnosis the day before screening -> excluded; p6: same day -> kept
        {"uniq_id": "u1", "person_id": "p5", "enc_id": "x", "service_date": "20170228", "service_item_id": "99213",
         "amount": Decimal("1"), "delete_ind": "N", "diagnosis_code_id_1": " f32.9"},
        {"uniq_id": "u2", "person_id": "p6", "enc_id": "x", "service_date": "20170301", "service_item_id": "99213",
         "amount": Decimal("1"), "delete_ind": "N", "diagnosis_code_id_3": "F32.9"},
    ]
    meds = [  # p7 blank start -> excluded; p8 NULL start -> kept
        {"uniq_id": "m1", "person_id": "p7", "medid": 111, "start_date": "", "create_timestamp": TS(2016, 1, 1)},
        {"uniq_id": "m2", "person_id": "p8", "medid": 111, "start_date": None, "create_timestamp": TS(2016, 1, 1)},
    ]
    vs = [{"value_set_oid": "2.16.840.1.113883.3.600.450", "code": "F32.9"},
          {"value_set_oid": "2.16.840.1.113883.3.600.470", "code": "RX1", "medid": 111}]
    t = ClinicalTables(spark, table_folder(spark, person=people, patient_encounter=e, depression_screening=screens,
                                           appointments=appts, patient_procedure=procs, patient_medication=meds,
                                           value_set_codes=vs))
    cohort = {r.person_id for r in depression.measure_cohort(t).collect()}
    assert "P0" in cohort and "P1" not in cohort            # turns 12 on the start date / a day later
    assert {"P9", "P10"} <= cohort                            # unknown birth date stays
    excl = {r.person_id: r.reason for r in depression.measure_exclusions(t).collect()}
    assert excl["P5"] == "prior_diagnosis" and excl["P6"] is None
    assert excl["P7"] == "prior_medication" and excl["P8"] is None
    comp = {r.person_id: (r.compliant, r.measure_details) for r in depression.measure_compliance(t).collect()}
    assert comp["P2"] == (1, "Member is compliant.")
    assert comp["P3"] == (1, "Member is compliant.")
    assert comp["P4"] == (0, "Positive depression screening found with no follow-up")
    assert comp["P8"] == (0, "No depression screening found.")
    assert "P5" not in comp and "P7" not in comp


def test_poverty_boundaries(spark):
    rows = [(Decimal("990.00"), "M", 1), (Decimal("990.01"), "M", 1), (Decimal("45050"), "A", 9),
            (Decimal("45051"), "A", 9), (None, "A", 2), (Decimal("7610"), "A", 0), (Decimal("40890"), "A", None)]
    df = spark.createDataFrame(rows, "family_income decimal(19,2), income_interval string, family_size int")
    got = [r.eligible for r in safetynet.poverty_test(df).collect()]
    assert got == [True, False, True, False, None, True, True]


def test_coverage_ends_inclusive(spark):
    people = [{"person_id": "p1", "first_name": "A", "last_name": "B"}, {"person_id": "p2", "first_name": "A",
                                                                         "last_name": "B"}]
    appts = [{"appt_id": f"a{i}", "person_id": f"p{i}", "appt_date": "20180110", "delete_ind": "N", "cancel_ind": "N",
              "resched_ind": "N", "resource_id": "r", "create_timestamp": TS(2018, 1, 1)} for i in (1, 2)]
    payers = [{"person_id": "p1", "payer_id": "x", "financial_class": " medicaid", "policy_eff_date": "",
               "policy_exp_date": "20180110", "active_ind": "Y"},
              {"person_id": "p2", "payer_id": "x", "financial_class": "Medicaid", "policy_eff_date": "20170101",
               "policy_exp_date": "20180109", "active_ind": "Y"}]
    t = ClinicalTables(spark, table_folder(spark, person=people, appointments=appts, person_payer=payers))
    flags = {r.person_id: r.uninsured for r in safetynet.coverage_flags(t, safetynet.candidate_appointments(t))
             .collect()}
    assert flags == {"P1": False, "P2": True}


def test_panel_percentage_and_stop_date(spark):
    rows = [{"pat_provider_id": f"pp{i}", "practice_id": "1", "person_id": f"p{i}", "provider_id": "old",
             "eff_date": "20150101", "exp_date": "", "ud_pat_prov_nbr": 6} for i in range(10)]
    charges = [{"charge_id": f"c{i}", "person_id": f"p{i}", "source_id": f"e{i}",
                "begin_date_of_service": "20171231" if i == 0 else "20180105", "service_item_id": "99213",
                "amt": Decimal("1")} for i in range(10)]
    encs = [enc(f"e{i}", f"p{i}", TS(2018, 1, 5, 9)) for i in range(10)]
    t = ClinicalTables(spark, table_folder(spark, patient_provider=rows, charges=charges, patient_encounter=encs))
    p = panel.TransferParams(old_provider="OLD", new_provider="NEW", percent=25, date_stop=D(2017, 12, 31))
    assert panel.panel_candidates(t, p).count() == 3
    p100 = panel.TransferParams(old_provider="OLD", new_provider="NEW", percent=100, date_stop=D(2017, 12, 31))
    result = panel.panel_transfer(t, p100)
    moved = {r.person_id for r in result.selected.collect()}
    assert "P0" not in moved and len(moved) == 9          # visit on the stop date is not moved
    hist = result.history
    assert hist.filter("change = 'opened'").count() == 9
    current_new = hist.filter((F.col("provider_id") == "NEW") & (F.col("exp_date") == "")).groupBy("person_id").count()
    assert current_new.filter("count != 1").count() == 0
    again = panel.panel_transfer(t, p100).history
    assert sorted(map(tuple, hist.collect())) == sorted(map(tuple, again.collect()))


def test_keep_unassigned_reopens_rows(spark):
    rows = [{"pat_provider_id": "pp1", "practice_id": "1", "person_id": "p1", "provider_id": "old",
             "eff_date": "20150101", "exp_date": "", "ud_pat_prov_nbr": 6}]
    charges = [{"charge_id": "c1", "person_id": "p1", "source_id": "e1", "begin_date_of_service": "20180105",
                "service_item_id": "99213", "amt": Decimal("1")}]
    t = ClinicalTables(spark, table_folder(spark, patient_provider=rows, charges=charges,
                                           patient_encounter=[enc("e1", "p1", TS(2018, 1, 5))]))
    off = panel.panel_transfer(t, panel.TransferParams(old_provider="OLD", new_provider=None))
    on = panel.panel_transfer(t, panel.TransferParams(old_provider="OLD", new_provider=None, keep_unassigned=True))
    assert off.history.filter("pat_provider_id = 'PP1'").first().exp_date == "20180630"
    assert on.history.filter("pat_provider_id = 'PP1'").first().exp_date == ""


def test_days_supply_golden(spark):
    cases = [("30", 1, 1, 1, "day", "0", 30, "30"), ("60", 1, 2, 1, "day", "2", 30, "60"),
             ("40", 1, 1, 6, "hour", "0", 10, "10"), ("4", 1, 1, 1, "week", "0", 28, "28"),
             ("4", 1, 1, 2, "weeks", "0", 28, "28"), ("30", 1, 1, 2, "day", "0", 15, "15"),
             ("5", 2, 1, 1, "day", "0", 3, "3"), ("0.0", 1, 1, 1, "day", "0", 0, "0"),
             (" 30 ", 1, 1, 1, " Day", "1.5", 30, "45")]
    meds, defs = [], []
    for i, (q, form, freq, iv, unit, refills, _, _) in enumerate(cases):
        meds.append((f"m{i}", i + 1, None, q, refills))
        defs.append((i + 1, Decimal(freq), Decimal(iv), Decimal(form), unit))
    meds += [("z", 1, None, "0", "0"), ("abc", 1, None, "abc", "0"),
             ("cus", 1, "406C35B3-A71E-4207-0000-000000000111", "30", "0"), ("none", 0, None, "30", "0"),
             ("zero-guid", None, "00000000-0000-0000-0000-000000000000", "30", "0")]
    m = spark.createDataFrame(meds, "uniq_id string, poeostrid long, custom_dosage_order_id string, "
                                    "rx_quanity string, rx_refills string")
    d = spark.createDataFrame(defs, "poeostrid long, frequency_low decimal(3,0), interval_low decimal(3,0), "
                                    "dosage_form_amount_low decimal(12,4), interval_unit_low string")
    got = {r.uniq_id: (r.status, r.days, r.total_days) for r in supply.days_supply(m, d).collect()}
    for i, case in enumerate(cases):
        assert got[f"m{i}"] == ("OK", case[6], Decimal(case[7])), (case, got[f"m{i}"])
    assert got["z"][0] == "RX quantity is zero" and got["abc"][0] == "Invalid Value"
    assert got["cus"][0] == "Invalid Value"
    assert got["none"][0] == "Sig Missing" and got["zero-guid"][0] == "Sig Missing"


def lab_case(spark):
    """A day of made-up lab orders exercising the billing rules."""
    day = TS(2018, 6, 30, 9)
    tests = [("t1", "2290", "QWTEST", day, "N"), ("t2", "3270", "PTINR", day, "N"), ("t3", "3270", "OTHER", day, "N"),
             ("t4", "1001", "PANEL", day, "N"), ("t5", "1001", "NG999125", day, "N"), ("t6", "1001", "GLU", day, "N"),
             ("t7", "1001", "PTINR", None, "N"), ("t8", "1001", "PTINR", day, "Y"), ("t9", "1001", "PTINR", day, None)]
    orders = [{"order_test_id": i, "order_num": "o", "person_id": "p1", "enc_id": "e1", "order_type": "L", "lab_id": lab,
               "test_code_id": code, "collection_time": at, "delete_ind": deleted,
               "diagnoses": [(n, f"Z0{n}") for n in range(1, 6)] if i == "t4" else None} for i, lab, code, at, deleted in tests]

    def test(code, *mappings):
        return {"item_id": code, "kind": "lab_test", "mappings": [("L", *m) for m in mappings]}

    lists = [
        test("QWTEST", ("2290", "WAIVED", "N")), test("PANEL", ("1001", "LABP1", "N")),
        # the deleted mapping and the larger of two codes don't count
        test("PTINR", ("3270", "11111", "Y"), ("3270", "85610", "N"), ("3270", "99999", "N")), test("OTHER", ("3270", "80053", "N")),
        {"item_id": "LABP1", "kind": "bundle", "members": ["85025", "LABP2"]},
        {"item_id": "LABP2", "kind": "bundle", "members": ["36415", "80053", "LABP1"]},
        {"item_id": "pay1", "kind": "payer", "financial_class": "Medicare FQHC"},
        {"item_id": "loc1", "kind": "location", "place_of_service": "22"}]
    cat = [("WAIVED", "LIB-A", "lab", "WAIVED", "", Decimal("10.00"), "QW", None, "20160101", "", "N", "LAB", "Y"),
           ("85610", "LIB-A", "pt", "85610", "11", Decimal("20.00"), None, None, "20160101", "", "N", "LAB", "Y"),
           ("80053", "LIB-A", "cmp", "80053", "11", Decimal("30.00"), None, None, "20160101", "", "N", "LAB", "Y"),
           ("36415", "LIB-A", "draw", "36415", "11", Decimal("5.00"), None, None, "20160101", "", "N", "LAB", "Y"),
           ("85025", "LIB-A", "cbc", "85025", "11", Decimal("7.00"), None, None, "20160101", "", "N", "LAB", "Y")]
    t = ClinicalTables(spark, table_folder(
        spark, person=[{"person_id": "p1", "first_name": "A", "last_name": "B"}], lab_order_tests=orders, master_files=lists,
        patient_encounter=[enc("e1", "p1", day, location_id="loc1", cob1_payer_id="pay1")],
        service_item_mstr=[dict(zip(["service_item_id", "service_item_lib_id", "description", "cpt4_code_id",
                                     "place_of_service", "current_price", "modifier_1", "modifier_2", "eff_date",
                                     "exp_date", "delete_ind", "department", "fqhc_enc_ind"], c)) for c in cat]))
    return t, labs.LabParams(as_of=D(2018, 6, 30), lab_library_id="LIB-A")


def test_lab_billing_rules(spark):
    t, p = lab_case(spark)
    run = labs.lab_charges(t, p)
    procs = {(r.order_test_id, r.service_item_id) for r in run.procedures.collect()}
    charged = {r.uniq_id for r in run.pending.collect()}
    by_test = {}
    for r in run.procedures.collect():
        by_test.setdefault(r.order_test_id, []).append(r)
    assert ("T1", "WAIVED") in procs                       # lab 2290: procedure ...
    assert not {r.uniq_id for r in by_test["T1"]} & charged  # ... but no charge
    assert {r.uniq_id for r in by_test["T2"]} <= charged     # 3270, Medicare, 85610: charge
    assert not {r.uniq_id for r in by_test["T3"]} & charged  # 3270, Medicare, other code: none
    assert sorted(r.service_item_id for r in by_test["T4"]) == ["36415", "80053", "85025"]
    assert [(r.dx_code_1, r.dx_code_2, r.dx_code_3, r.dx_code_4) for r in by_test["T4"]][0] == \
        ("Z05", "Z04", "Z03", "Z02")
    assert {r.place_of_service for r in by_test["T1"]} == {"22"}   # blank place of service: location's
    stamps = {r.order_test_id: r.charge_id for r in run.stamps.collect()}
    assert set(stamps) == {"T1", "T2", "T3", "T4"}                 # excluded, unmapped, uncollected, deleted: none
    assert stamps["T2"] == by_test["T2"][0].uniq_id and stamps["T4"] not in {r.uniq_id for r in by_test["T4"]}
    log = {r.sim_code: r for r in run.log.collect() if r.labtest_key == "GLU"}
    assert log[None].isError == 1
    lines = run.lines.count()
    assert run.log.count() == lines


def test_lab_rerun_bills_each_test_once(spark, tmp_path):
    t, p = lab_case(spark)
    out = str(tmp_path / "lab")
    for days in (p, p, labs.LabParams(**{**p.__dict__, "offset": -1, "last_offset": 0})):
        labs.bill(t, out, days)
    stamps = labs.committed(spark, out, "stamps")
    assert stamps.count() == stamps.select("order_test_id").distinct().count() == 4
    procs = labs.committed(spark, out, "procedures")
    assert procs.count() == procs.select("uniq_id").distinct().count() == 6
