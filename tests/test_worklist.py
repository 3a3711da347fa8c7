"""The safety-net worklist on hand-written rows; people, places and incomes are made up for the test."""

import datetime as dt
from decimal import Decimal

from medledger.plans import safetynet
from tests.builders import tables

P = safetynet.EligibilityParams(as_of=dt.date(2018, 1, 15), location_prefix_removed="Harbour ")
# person: appointment date, time, kept, location, birth date, monthly income
PATIENTS = {
    "1": ("20180110", "0905", "Y", "north", "19800101", 900),
    "2": ("20180120", "0800", "N", "north", "19800101", None),   # still to come, income unknown
    "3": ("20180110", "0800", "N", "north", "19800101", 100),    # not kept
    "4": ("20180110", "0800", "Y", "north", "19990116", 100),    # 18 years old
    "5": ("20180110", "0800", "Y", "jail", "19800101", 100),     # excluded subgroup
    "6": ("20180110", "0800", "Y", "attic", "19800101", 100),    # no subgroup
    "7": ("20180110", "1500", "Y", "north", "19800101", 500),
    "8": ("20180110", "0800", "Y", "north", "19800101", 100),    # insured
    "9": ("20180111", "0800", "Y", "east", "19990115", 900),     # 19 that day
    "10": ("20180110", "0830", "Y", "north", "19800101", 900),
    "11": ("20180109", "1600", "Y", "north", "19800101", 990),
    "12": ("20180110", "0800", "Y", "north", "19800101", 991),   # 11,892 a year is over the limit
}


def test_worklist_rows_and_their_order(spark):
    t = tables(
        spark,
        person=[{"person_id": k, "med_rec_nbr": f" {k} ", "first_name": "Ann ", "last_name": f"Lee{k}",
                 "date_of_birth": v[4]} for k, v in PATIENTS.items()],
        appointments=[{"appt_id": k, "person_id": k, "appt_date": v[0], "begintime": v[1], "appt_kept_ind": v[2],
                       "location_id": v[3], "event": "Intake", "resource_id": "room", "delete_ind": "N",
                       "cancel_ind": "N", "resched_ind": "N"} for k, v in PATIENTS.items()],
        patient_procedure=[{"uniq_id": k, "person_id": k, "service_date": " 20180102", "service_item_id": "BH1",
                            "delete_ind": "N", "diagnosis_code_id_2": "f41.1"} for k in PATIENTS],
        service_item_mstr=[{"service_item_id": "BH1", "department": "BH"}],
        value_set_codes=[{"value_set_oid": safetynet.PROGRAMME_DX_SET, "code": "F41.1"}],
        person_payer=[{"person_id": "8", "financial_class": safetynet.MEDICARE_CLASSES[0], "active_ind": "Y",
                       "policy_eff_date": "20170101", "policy_exp_date": ""}] * 2,
        patient_records=[{"person_id": k, "incomes": [(k, Decimal(v[5]), "M", 1, "20180101", "20181231", "N")] if v[5] else None}
                         for k, v in PATIENTS.items()],
        master_files=[{"item_id": i, "kind": kind, "description": name, "location_subgrouping1_id": group} for i, kind, name, group in (
            ("north", "location", "Harbour North", "g1"), ("east", "location", "Harbour East", "g1"),
            ("attic", "location", "Harbour Attic", None), ("jail", "location", "Harbour Jail", "g3"),
            ("room", "room", "Blue room", None), ("doc", "provider", "Dr. Day", None), ("F41.1", "diagnosis", "Worry", None))],
        appointment_members=[{"appt_id": k, "resource_id": r} for k in PATIENTS for r in ("room", "unlisted")]
        + [{"appt_id": "1", "resource_id": "doc"}])
    got = safetynet.safetynet_eligibility(t, p=P).collect()
    # by location, then pending before kept, date, income, time
    assert [r.MRN for r in got] == [9, 2, 11, 7, 10, 1, 1]
    assert tuple(got[-1]) == (
        1, "Lee1, Ann", "Jan 10 2018  9:05AM", "Kept", "Intake", "Dr. Day", "North", Decimal("10800.00"), 1,
        dt.date(2018, 1, 1), dt.date(2018, 12, 31), "F41.1", "Worry", dt.date(2018, 1, 2))
    assert [r.ApptResource for r in got[-2:]] == ["Blue room", "Dr. Day"]
    assert (got[1].Status, got[1].AnnualIncome, got[1].FamilySize) == ("Pending", None, None)
