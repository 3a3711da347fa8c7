"""Encounter, appointment and patient reports, rates and the legacy text forms.

All are single-pass aggregations over one fact table (partial aggregation
before the shuffle, so a location holding a quarter of the visits is
pre-summed map-side), or per-row projections with no shuffle at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.dates import age_in_years, legacy_datetime_text, month_start, start_timestamp
from medledger.functions.numbers import percent_decimal, percent_hundredths, percent_text
from medledger.operators.ids import deterministic_guid
from medledger.operators.joins import in_effect
from medledger.operators.tables import publish
from medledger.plans import sqltext as q
from medledger.plans.depression import SCREENING_STATUS_SQL, screening_status
from medledger.session import output_dir
from medledger.sources.tables import ClinicalTables

AS_OF = dt.date(2018, 6, 30)


def rate_report(df: DataFrame, by: list[str], numerator, denominator=None) -> DataFrame:
    """Grouped rate: counts of rows meeting ``numerator`` over all rows (or ``denominator``).

    Adds ``numerator``, ``denominator``, ``percent`` (decimal(18,2), half up,
    NULL for an empty denominator) and ``percent_text`` (two decimals and ``%``).
    """
    den = F.lit(True) if denominator is None else denominator
    agg = df.groupBy(*by).agg(F.count(F.when(numerator & den, F.lit(1))).alias("numerator"),
                              F.count(F.when(den, F.lit(1))).alias("denominator"))
    h = percent_hundredths("numerator", "denominator")
    return agg.select(*by, "numerator", "denominator", percent_decimal(h).alias("percent"),
                      percent_text(h).alias("percent_text"))


def billable_rate_by_location(t: ClinicalTables) -> DataFrame:
    """Share of encounters marked billable, per location."""
    return rate_report(t.patient_encounter, ["location_id"], F.coalesce(F.col("billable_ind") == "Y", F.lit(False)))


def appointment_kept_rate(t: ClinicalTables, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of past live appointments that were kept, per location and month."""
    live = F.lit(True)
    for c in ("delete_ind", "cancel_ind", "resched_ind"):
        live = live & F.coalesce(F.col(c) != "Y", F.lit(False))
    past = t.dated("appointments", "appt_date", last=as_of - dt.timedelta(days=1))
    appts = past.filter((F.col("appt_date") < F.lit(as_of)) & live)
    r = rate_report(appts.withColumn("month", month_start("appt_date")), ["location_id", "month"],
                    F.coalesce(F.col("appt_kept_ind") == "Y", F.lit(False)))
    return r.select("location_id", "month", F.col("denominator").alias("booked"), F.col("numerator").alias("kept"),
                    "percent")


def screening_positive_rate(t: ClinicalTables) -> DataFrame:
    """Share of standardised screenings that were positive, per encounter location and year."""
    st = screening_status(t).withColumn("year", F.year("screen_date").cast("int"))
    r = rate_report(st, ["location_id", "year"], F.col("status") == "positive")
    return r.select("location_id", "year", F.col("denominator").alias("screenings"),
                    F.col("numerator").alias("positives"), "percent_text")


def first_encounter(t: ClinicalTables) -> DataFrame:
    """Each person's first and last visit dates and visit count."""
    return t.patient_encounter.groupBy("person_id").agg(
        F.to_date(F.min("enc_timestamp")).alias("first_visit"), F.to_date(F.max("enc_timestamp")).alias("last_visit"),
        F.count(F.lit(1)).alias("visits"))


def provider_workload(t: ClinicalTables) -> DataFrame:
    """Encounters, distinct patients and billable encounters per rendering provider and month."""
    enc = t.patient_encounter.withColumn("month", month_start("enc_date"))
    return enc.groupBy("rendering_provider_id", "month").agg(
        F.count(F.lit(1)).alias("encounters"), F.countDistinct("person_id").alias("patients"),
        F.count(F.when(F.col("billable_ind") == "Y", F.lit(1))).alias("billable"))


def approx_monthly_patients(t: ClinicalTables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients (HyperLogLog, relative error ``rsd``) and exact visits
    per location and month.  Sketches merge across partitions, so no person list is gathered."""
    enc = t.patient_encounter.withColumn("month", month_start("enc_date"))
    return enc.groupBy("location_id", "month").agg(
        F.approx_count_distinct("person_id", rsd).alias("patients"), F.count(F.lit(1)).alias("visits"))


def encounter_coverage(t: ClinicalTables) -> DataFrame:
    """Insurance policies in force on each encounter's date, and their distinct classes.

    A person's active policies are first collapsed to distinct shapes (dates
    and class) with a row count, then folded into one small array per person,
    so each encounter meets its person's policies in a key-to-key join and the
    in-force test is an array filter.  Repeated policy rows (even millions for
    one placeholder patient) cost one array entry; the encounters are
    shuffled once.
    """
    shape = ["policy_eff_date", "policy_eff_date_blank", "policy_exp_date", "policy_exp_date_blank", "cls"]
    pol = (t.person_payer.filter(F.col("active_ind") == "Y").withColumn("cls", F.trim("financial_class"))
           .groupBy("person_id", *shape).agg(F.count(F.lit(1)).alias("n"))
           .groupBy("person_id").agg(F.collect_list(F.struct(*shape, "n")).alias("pols")))
    enc = t.patient_encounter.select("enc_id", "person_id", "enc_date")
    joined = enc.join(pol, "person_id", "left")
    d = F.col("enc_date")
    in_force = F.filter(F.coalesce("pols", F.array()), lambda p: in_effect(
        d, p["policy_eff_date"], p["policy_exp_date"], p["policy_eff_date_blank"], p["policy_exp_date_blank"]))
    policies = F.aggregate("f", F.lit(0).cast("long"), lambda acc, p: acc + p["n"])
    return joined.select("enc_id", in_force.alias("f")).select(
        "enc_id", policies.alias("policies"),
        F.array_sort(F.array_distinct(F.filter(F.transform("f", lambda p: p["cls"]), lambda c: c.isNotNull())))
        .alias("classes"),
        (F.size("f") > 0).alias("covered"))


def age_on_date(t: ClinicalTables, as_of: dt.date = AS_OF) -> DataFrame:
    """Every person's age in completed years on ``as_of`` (NULL for unknown or future births)."""
    dob = F.col("date_of_birth")
    age = F.when(dob <= F.lit(as_of), age_in_years(dob, as_of))
    return t.person.select("person_id", age.cast("int").alias("age"))


def deterministic_ids(t: ClinicalTables, run_date: dt.date = AS_OF) -> DataFrame:
    """A repeatable new id per distinct person for the run date (the business key)."""
    people = t.person.select("person_id").distinct()
    return people.select("person_id", deterministic_guid(F.col("person_id"), F.lit(run_date.isoformat()))
                         .alias("new_id"))


def appointment_start_times(t: ClinicalTables) -> DataFrame:
    """Each appointment's start timestamp and its legacy date-time text."""
    start = start_timestamp("appt_date", "begintime")
    return t.appointments.select("appt_id", start.alias("appt_start")) \
        .select("appt_id", "appt_start", legacy_datetime_text("appt_start").alias("appt_text"))


def run_rate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    out = billable_rate_by_location(ClinicalTables(spark, base_dir))
    return publish(out, output_dir(spark, "billable_rate_by_location", base_dir))


def run_appointment_kept_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return appointment_kept_rate(ClinicalTables(spark, base_dir))


def run_screening_positive_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return screening_positive_rate(ClinicalTables(spark, base_dir))


def run_first_encounter(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_encounter(ClinicalTables(spark, base_dir))


def run_provider_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    return provider_workload(ClinicalTables(spark, base_dir))


def run_approx_monthly_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_monthly_patients(ClinicalTables(spark, base_dir))


def run_encounter_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return encounter_coverage(ClinicalTables(spark, base_dir))


def run_age_on_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return age_on_date(ClinicalTables(spark, base_dir))


def run_deterministic_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return deterministic_ids(ClinicalTables(spark, base_dir))


def run_appointment_start_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return appointment_start_times(ClinicalTables(spark, base_dir))


# ---------------------------------------------------------------------------
# The same results restated in DuckDB SQL over the raw tables.

_ENC_H = q.hundredths("num", "den")

RATE_REPORT_SQL = f"""
WITH g AS (SELECT {q.nid('location_id')} AS location_id,
                  count(CASE WHEN {q.flag('billable_ind')} = 'Y' THEN 1 END) AS num, count(*) AS den
           FROM patient_encounter GROUP BY 1)
SELECT location_id, num AS numerator, den AS denominator, CAST({_ENC_H} / 100 AS DECIMAL(18, 2)) AS percent,
       {q.pct_text(_ENC_H)} AS percent_text
FROM g
"""

APPOINTMENT_KEPT_RATE_SQL = f"""
WITH a AS (SELECT {q.nid('location_id')} AS location_id, date_trunc('month', {q.d8('appt_date')})::DATE AS month,
                  {q.flag('appt_kept_ind')} = 'Y' AS kept
           FROM appointments
           WHERE {q.d8('appt_date')} < DATE '2018-06-30' AND coalesce({q.flag('delete_ind')} <> 'Y', false)
             AND coalesce({q.flag('cancel_ind')} <> 'Y', false) AND coalesce({q.flag('resched_ind')} <> 'Y', false)),
g AS (SELECT location_id, month, count(*) AS den, count(CASE WHEN kept THEN 1 END) AS num FROM a GROUP BY 1, 2)
SELECT location_id, month, den AS booked, num AS kept, CAST({_ENC_H} / 100 AS DECIMAL(18, 2)) AS percent FROM g
"""

SCREENING_POSITIVE_RATE_SQL = f"""
WITH st AS ({SCREENING_STATUS_SQL}),
e AS (SELECT {q.nid('enc_id')} AS enc_id, {q.nid('location_id')} AS location_id FROM patient_encounter),
g AS (SELECT e.location_id, CAST(year(st.screen_date) AS INTEGER) AS year, count(*) AS den,
             count(CASE WHEN st.status = 'positive' THEN 1 END) AS num
      FROM st JOIN e ON st.enc_id = e.enc_id GROUP BY 1, 2)
SELECT location_id, year, den AS screenings, num AS positives, {q.pct_text(_ENC_H)} AS percent_text FROM g
"""

FIRST_ENCOUNTER_SQL = f"""
SELECT {q.nid('person_id')} AS person_id, CAST(min(enc_timestamp) AS DATE) AS first_visit,
       CAST(max(enc_timestamp) AS DATE) AS last_visit, count(*) AS visits
FROM patient_encounter GROUP BY 1
"""

PROVIDER_WORKLOAD_SQL = f"""
SELECT {q.nid('rendering_provider_id')} AS rendering_provider_id,
       date_trunc('month', enc_timestamp)::DATE AS month, count(*) AS encounters,
       count(DISTINCT {q.nid('person_id')}) AS patients,
       count(CASE WHEN {q.flag('billable_ind')} = 'Y' THEN 1 END) AS billable
FROM patient_encounter GROUP BY 1, 2
"""

ENCOUNTER_COVERAGE_SQL = f"""
WITH e AS (SELECT {q.nid('enc_id')} AS enc_id, {q.nid('person_id')} AS person_id,
                  CAST(enc_timestamp AS DATE) AS d FROM patient_encounter),
p AS (SELECT {q.nid('person_id')} AS person_id, {q.d8('policy_eff_date')} AS eff,
             policy_eff_date IS NULL OR trim(policy_eff_date) = '' AS eff_open,
             {q.d8('policy_exp_date')} AS exp, policy_exp_date IS NULL OR trim(policy_exp_date) = '' AS exp_open,
             trim(financial_class) AS cls
      FROM person_payer WHERE {q.flag('active_ind')} = 'Y'),
m AS (SELECT e.enc_id, p.cls FROM e JOIN p ON p.person_id = e.person_id
      AND (p.eff_open OR p.eff <= e.d) AND (p.exp_open OR p.exp >= e.d))
SELECT e.enc_id, count(m.enc_id) AS policies,
       coalesce(list_sort(list_distinct(list(m.cls) FILTER (WHERE m.cls IS NOT NULL))), []::VARCHAR[]) AS classes,
       count(m.enc_id) > 0 AS covered
FROM e LEFT JOIN m ON m.enc_id = e.enc_id GROUP BY e.enc_id
"""

AGE_ON_DATE_SQL = f"""
SELECT {q.nid('person_id')} AS person_id,
       CAST(CASE WHEN {q.d8('date_of_birth')} <= DATE '2018-06-30'
                 THEN {q.age(q.d8('date_of_birth'), "DATE '2018-06-30'")} END AS INTEGER) AS age
FROM person
"""

DETERMINISTIC_IDS_SQL = f"""
WITH p AS (SELECT DISTINCT {q.nid('person_id')} AS person_id FROM person),
h AS (SELECT person_id, upper(md5(coalesce(person_id, chr(0)) || chr(1) || '2018-06-30')) AS x FROM p)
SELECT person_id, substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-' || substr(x, 13, 4) || '-' || substr(x, 17, 4)
       || '-' || substr(x, 21, 12) AS new_id
FROM h
"""

APPOINTMENT_START_TIMES_SQL = f"""
WITH a AS (SELECT {q.nid('appt_id')} AS appt_id,
                  CASE WHEN regexp_full_match(trim(begintime), '([01][0-9]|2[0-3])[0-5][0-9]')
                            AND {q.d8('appt_date')} IS NOT NULL
                       THEN CAST({q.d8('appt_date')} AS TIMESTAMP)
                            + to_minutes(CAST(substr(trim(begintime), 1, 2) AS INTEGER) * 60
                                         + CAST(substr(trim(begintime), 3, 2) AS INTEGER)) END AS appt_start
           FROM appointments)
SELECT appt_id, appt_start,
       CASE WHEN appt_start IS NOT NULL THEN
         strftime(appt_start, '%b') || ' ' || lpad(CAST(day(appt_start) AS VARCHAR), 2, ' ') || ' '
         || strftime(appt_start, '%Y') || ' '
         || lpad(CAST(CASE WHEN hour(appt_start) % 12 = 0 THEN 12 ELSE hour(appt_start) % 12 END AS VARCHAR), 2, ' ')
         || ':' || strftime(appt_start, '%M') || CASE WHEN hour(appt_start) < 12 THEN 'AM' ELSE 'PM' END
       END AS appt_text
FROM a
"""
