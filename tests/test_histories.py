"""State over time on made-up rows, against searches that look at every day or every row."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from medledger.operators.hierarchy import expanded_members
from medledger.operators.timeline import disjoint_periods, last_event
from medledger.plans import depression, histories, panel, summary
from medledger.sources.cleaned import cleaned
from medledger.sources.tables import ClinicalTables, read_table
from medledger.streaming import charges as charge_streams
from medledger.streaming import lab_collections
from tests.builders import tables
from tests.test_plans import plan_text

DAY = dt.date(2018, 1, 1)
Y = dt.timedelta(days=1)


def test_last_event_equals_a_search(spark):
    rng = random.Random(3)
    asked = [(rng.choice("abc"), DAY + rng.randrange(40) * Y) for _ in range(80)] + [(None, DAY), ("a", None)]
    events = {(rng.choice("abd"), DAY + rng.randrange(40) * Y): i for i in range(50)}
    days = spark.createDataFrame(asked, "k string, d date")
    known = spark.createDataFrame([(k, d, v) for (k, d), v in events.items()], "k string, d date, v int")
    for same_day in (False, True):
        expected = set()
        for k, d in asked[:-2]:
            before = [(e, v) for (o, e), v in events.items() if o == k and (e < d or same_day and e == d)]
            if before:
                expected.add((k, d, max(before)[1]))
        got = last_event(days, known, "k", "d", "v", same_day).collect()
        assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_disjoint_periods_equal_a_look_at_every_day(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(60):
        a, b = (DAY + rng.randrange(60) * Y for _ in range(2))
        rows.append((rng.choice("abc"), rng.choice([a, a, a, None]), rng.choice([b, b, b, None]), rng.choice(["x", "y", "z", None])))
    rows += rows[:10] + [("one", DAY, DAY, "x"), ("one", DAY + Y, DAY + Y, "x"), ("one", DAY + 5 * Y, DAY + 4 * Y, "x"), (None, DAY, DAY, "x")]
    periods = spark.createDataFrame(rows, "k string, a date, b date, label string")
    got = disjoint_periods(periods, "k", F.col("a"), F.col("b"), "label").collect()
    first, last = DAY - 3 * Y, DAY + 70 * Y
    for key in {r[0] for r in rows if r[0]}:
        own = [r for r in got if r.k == key]
        day = first
        while day <= last:
            held = [r for r in rows if r[0] == key and (r[1] or first) <= day <= (r[2] or last)
                    and not (r[1] and r[2] and r[1] > r[2])]
            found = [r for r in own if (r.start_date or first) <= day <= (r.end_date or last)]
            assert len(found) == bool(held) and (not held or found[0].labels == sorted({r[3] for r in held if r[3]}))
            day += Y
        own.sort(key=lambda r: r.start_date or first)
        assert all(a.end_date + Y < b.start_date or a.labels != b.labels for a, b in zip(own, own[1:]))
    assert [(r.start_date, r.end_date) for r in got if r.k == "one"] == [(DAY, DAY + Y)]


def test_patient_with_very_many_policies_is_reduced_to_days(spark):
    many = spark.range(200_000).select(F.lit("a").alias("k"), F.date_add(F.lit(DAY), (F.col("id") % 300).cast("int")).alias("a"),
                                       F.date_add(F.lit(DAY), (F.col("id") % 300 + F.col("id") % 50).cast("int")).alias("b"),
                                       F.lit("x").alias("label"))
    assert [tuple(r) for r in disjoint_periods(many, "k", F.col("a"), F.col("b"), "label").collect()] == [
        ("a", DAY, DAY + 348 * Y, ["x"])]


def test_history_equals_entering_the_changes_in_turn(spark):
    rng = random.Random(11)
    rows = []
    for i in range(120):
        start = rng.randrange(1, 28)
        end = rng.choice(["", f"201801{rng.randrange(1, 29):02d}", "soon"])
        rows.append({"pat_provider_id": f"A{i:03d}", "practice_id": "1", "person_id": rng.choice("PQRS"), "provider_id": f"D{i % 7}",
                     "ud_pat_prov_nbr": 6, "eff_date": f"201801{start:02d}", "exp_date": end, "create_timestamp": dt.datetime(2018, 1, 1 + i % 5)})
    t = tables(spark, patient_provider=rows)
    entered = {}
    order = sorted(rows, key=lambda r: (r["eff_date"], r["create_timestamp"], r["pat_provider_id"]))
    for row in order:
        chain = entered.setdefault(row["person_id"], [])
        start = dt.datetime.strptime(row["eff_date"], "%Y%m%d").date()
        end = dt.datetime.strptime(row["exp_date"], "%Y%m%d").date() if row["exp_date"].isdigit() else None
        if chain and chain[-1][0] == start:
            chain.pop()
        if chain and (chain[-1][1] is None or chain[-1][1] > start):
            chain[-1][1] = start
        chain.append([start, end, row["provider_id"], row["pat_provider_id"]])
    expected = {(k, *c) for k, chain in entered.items() for c in chain if c[1] is None or c[1] > c[0]}
    table, counts = histories.write_primary_care_history(t, tempfile.mkdtemp(prefix="history-"))
    assert set(map(tuple, table.collect())) == expected
    assert counts["kept"] + counts["shortened"] == len(expected)
    assert sum(counts.values()) == len({(r["person_id"], r["eff_date"]) for r in rows})


def test_groups_inside_groups_and_in_a_circle(spark):
    rows = [("a", "b"), ("a", "1"), ("b", "c"), ("b", "2"), ("c", "3"), ("c", "a"), ("c", None), ("d", "d"), ("d", None), ("e", "2"), ("e", "2")]
    got = expanded_members(spark.createDataFrame(rows, "group_id string, member_id string")).collect()
    assert sorted(map(tuple, got)) == [("a", "1", 1), ("a", "2", 2), ("a", "3", 3), ("b", "1", 3), ("b", "2", 1), ("b", "3", 2),
                                       ("c", "1", 2), ("c", "2", 3), ("c", "3", 1), ("e", "2", 1)]


def test_followup_window_includes_both_borders(spark):
    days = {"p0": 0, "p14": 14, "p15": 15, "early": -1}
    start = dt.datetime(2018, 1, 10, 9)
    t = tables(
        spark, patient_encounter=[{"enc_id": p, "person_id": p, "enc_timestamp": start} for p in days],
        depression_screening=[{"enc_id": p, "person_id": p, "txt_score": "positive"} for p in days],
        patient_procedure=[{"uniq_id": p, "person_id": p, "service_item_id": "BHC1", "diagnosis_code_id_1": "F32",
                            "service_date": (start + d * Y).strftime("%Y%m%d")} for p, d in days.items()],
        service_item_mstr=[{"service_item_id": "BHC1"}],
        value_set_codes=[{"value_set_oid": "2.16.840.1.113883.3.600.450", "code": "F32"}])
    assert {r.person_id: r.days for r in depression.followup_within(t).collect()} == {"P0": 0, "P14": 14, "P15": None, "EARLY": None}


def test_a_referral_alone_makes_a_patient_compliant(spark):
    t = tables(
        spark, person=[{"person_id": p, "date_of_birth": "19800101"} for p in ("sent", "not")],
        patient_encounter=[{"enc_id": p, "person_id": p, "enc_timestamp": dt.datetime(2017, 3, 1, 9)} for p in ("sent", "not")],
        depression_screening=[{"enc_id": p, "person_id": p, "txt_score": "positive"} for p in ("sent", "not")],
        patient_records=[{"person_id": p, "referrals": [("r", "refr", "ord", "Clinical Psychology", 1, day)]}
                         for p, day in (("sent", "20170301"), ("not", "20170302"))])
    got = {r.person_id: (r.compliant, r.followup_kind) for r in depression.measure_compliance(t).collect()}
    assert got == {"SENT": (1, "referral"), "NOT": (0, None)}


def test_a_rerun_replaces_its_own_rows_only(spark):
    folder = tempfile.mkdtemp(prefix="measure-")
    rows = spark.createDataFrame([("a", 1, "x")], "person_id string, compliant int, measure_details string")
    older = depression.MeasureParams(as_of=dt.date(2018, 5, 31))
    for p in (older, depression.DEFAULT, depression.DEFAULT):
        depression.publish_run(rows.withColumns({"measure": F.lit(1), "run_date": F.lit(1), "uds_year": F.lit(1), "uds_type": F.lit(1)}), folder, p)
    assert depression.published_run(spark, folder, older).count() == depression.published_run(spark, folder, depression.DEFAULT).count() == 1


@pytest.mark.parametrize("job", [summary.patient_summary, summary.reduced_fee_visits])
def test_cleaned_tables_need_no_shuffle(spark, data_root, job):
    t = ClinicalTables(spark, os.path.join(data_root, "sf0.01"))
    job(t)  # writes the tables
    visits = cleaned(t, "patient_encounter").groupBy("person_id").count()
    assert "Exchange" not in plan_text(visits)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with tables too large for a broadcast
    try:
        lines = [line for line in plan_text(job(t)).splitlines() if line.startswith("Bucketed:")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert lines and all(line == "Bucketed: true" for line in lines)


def test_late_collections_are_billed_once(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    t = ClinicalTables(spark, base)
    work = tempfile.mkdtemp(prefix="collections-")
    source, table, checkpoint = (os.path.join(work, n) for n in ("source", "log", "checkpoint"))
    tests = read_table(spark, base, "lab_order_tests")
    # Every test arrives uncollected first; most arrive again later, some of them twice.
    waiting = tests.withColumn("collection_time", F.lit(None).cast("timestamp_ntz"))
    for part in (waiting, tests, tests.where("lab_id = '3270'")):
        part.write.mode("append").parquet(source)
        lab_collections.follow_tests(t, source, table, checkpoint, max_files_per_trigger=1)
    ready = lab_collections.ready_for_billing(spark, table)
    assert ready.count() == ready.select("order_test_id").distinct().count() > 0
    got = lab_collections.collection_status(spark, table, dt.date(2018, 12, 31))
    expected = lab_collections.run_lab_collection_stream(spark, base)
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_posting_resumes_and_repeats_nothing(spark, data_root):
    charges = ClinicalTables(spark, os.path.join(data_root, "sf0.01")).charges
    folder = tempfile.mkdtemp(prefix="posting-")
    ends = charge_streams.month_ends(dt.date(2018, 1, 1), dt.date(2018, 6, 30))
    assert charge_streams.post_missing(charges, ends[:2], folder) == ends[:2]
    assert charge_streams.post_missing(charges, ends, folder) == ends[2:]
    assert charge_streams.post_missing(charges, ends, folder) == []
    posted = charge_streams.posted_charges(spark, folder)
    until = charges.where(F.to_date("create_timestamp") <= ends[-1]).select("charge_id").distinct()
    assert posted.count() == posted.select("charge_id").distinct().count() == until.count()


def test_transfer_counts_what_it_writes(spark, data_root):
    t = ClinicalTables(spark, os.path.join(data_root, "sf0.01"))
    result = panel.panel_transfer(t, panel.last_seen_params(t, keep_unassigned=True), *panel.provider_lists(t))
    _, _, counts = panel.write_transfer(result, tempfile.mkdtemp(), tempfile.mkdtemp())
    found = {r.change: r["count"] for r in result.history.where("change IS NOT NULL").groupBy("change").count().collect()}
    assert {k: v for k, v in counts.items() if v and k != "person_updated"} == found
    assert counts["person_updated"] == result.persons.where("updated").count()
