"""Patients over time: who looks after them, how they are insured, and when they were last seen.

The tables these jobs read hold overlapping, repeated and contradicting periods.  Each job turns them into one
clean line of periods per patient, or looks up what held on a given day.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.window import Window

from medledger.functions.dates import parse_d8
from medledger.functions.numbers import percent_decimal, percent_hundredths
from medledger.operators.tables import publish_counted
from medledger.operators.timeline import disjoint_periods, last_event
from medledger.plans import sqltext as q
from medledger.plans.panel import PRIMARY_CARE_ROLE
from medledger.session import output_dir
from medledger.sources.tables import ClinicalTables

LOG = logging.getLogger(__name__)


def appointment_last_visit(t: ClinicalTables) -> DataFrame:
    """Every appointment with the patient's last visit before its day, and the days between."""
    visits = (t.patient_encounter.groupBy("person_id", "enc_timestamp").agg(F.min("enc_id").alias("enc_id"))
              .groupBy("person_id", F.to_date("enc_timestamp").alias("appt_date"))
              .agg(F.max(F.struct("enc_timestamp", "enc_id")).alias("visit")))
    seen = last_event(t.appointments, visits, "person_id", "appt_date", "visit")
    last = F.to_date("visit.enc_timestamp")
    return t.appointments.select("appt_id", "person_id", "appt_date").join(seen, ["person_id", "appt_date"], "left").select(
        "appt_id", F.col("visit.enc_id").alias("last_enc_id"), last.alias("last_visit"),
        F.date_diff("appt_date", last).alias("days_since"))


def coverage_history(t: ClinicalTables) -> DataFrame:
    """Each patient's insurance as periods without overlaps, with the payer classes in force."""
    dated = [F.coalesce(F.col(f"{c}_blank"), F.lit(True)) | F.col(c).isNotNull() for c in ("policy_eff_date", "policy_exp_date")]
    policies = t.person_payer.where((F.col("active_ind") == "Y") & dated[0] & dated[1]).withColumn(
        "class", F.trim("financial_class"))
    return disjoint_periods(policies, "person_id", F.col("policy_eff_date"), F.col("policy_exp_date"), "class").withColumnRenamed(
        "labels", "classes")


def entered_assignments(t: ClinicalTables) -> DataFrame:
    """Primary-care assignments as if entered one after the other by date, with their ``outcome``.

    One assignment counts per patient and first day: the last created.  It ends with its own end date or when the
    next one starts.  'kept' ones end as entered, 'shortened' ones earlier, and 'dropped' ones never held.
    """
    rows = t.patient_provider.where(F.col("ud_pat_prov_nbr") == PRIMARY_CARE_ROLE).select(
        "person_id", parse_d8("eff_date").alias("start_date"), parse_d8("exp_date").alias("exp_date"),
        F.struct("create_timestamp", "pat_provider_id", "provider_id").alias("entry"), )
    counting = rows.where("person_id IS NOT NULL AND start_date IS NOT NULL").groupBy("person_id", "start_date").agg(
        F.max(F.struct("entry", "exp_date")).alias("last"))
    following = F.lead("start_date").over(Window.partitionBy("person_id").orderBy("start_date"))
    ended = counting.select("person_id", "start_date", F.col("last.exp_date").alias("exp_date"), following.alias("next"),
                            "last.entry.provider_id", "last.entry.pat_provider_id")
    end = F.least("exp_date", "next")
    outcome = F.when(end <= F.col("start_date"), "dropped").when(end < F.coalesce("exp_date", F.lit("9999-12-31").cast("date")),
                                                                 "shortened").otherwise("kept")
    return ended.select("person_id", "start_date", end.alias("end_date"), "provider_id", "pat_provider_id",
                        outcome.alias("outcome"))


def primary_care_history(t: ClinicalTables) -> DataFrame:
    """One chain of primary-care providers per patient; ``end_date`` is the first day on which one no longer holds."""
    return entered_assignments(t).where("outcome <> 'dropped'").drop("outcome")


def write_primary_care_history(t: ClinicalTables, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write the history; returns it with the numbers of assignments kept, shortened and dropped."""
    outcomes = {name: F.count_if(F.col("outcome") == name) for name in ("kept", "shortened", "dropped")}
    table, counts = publish_counted(entered_assignments(t), path, outcomes)
    return table.where("outcome <> 'dropped'").drop("outcome"), counts


def care_continuity(t: ClinicalTables) -> DataFrame:
    """Per provider and year: visits of their own patients, and how many of these they saw themselves."""
    chain = primary_care_history(t).select("person_id", F.col("start_date").alias("enc_date"),
                                           F.struct("provider_id", "end_date").alias("care"))
    visits = t.patient_encounter.groupBy("person_id", "enc_date", "rendering_provider_id").agg(F.count("*").alias("n"))
    in_care = last_event(visits, chain, "person_id", "enc_date", "care", same_day=True)
    held = F.col("care.provider_id").isNotNull() & (F.col("care.end_date").isNull() | (F.col("care.end_date") > F.col("enc_date")))
    own = F.when(F.col("rendering_provider_id") == F.col("provider_id"), F.col("n"))
    found = visits.join(in_care.where(held), ["person_id", "enc_date"]).withColumn("provider_id", F.col("care.provider_id"))
    # First per patient, so that counting patients needs no second look at the visits.
    patients = found.groupBy("provider_id", F.year("enc_date").alias("year"), "person_id").agg(
        F.sum("n").alias("visits"), F.coalesce(F.sum(own), F.lit(0)).alias("own_visits"))
    sums = patients.groupBy("provider_id", "year").agg(F.sum("visits").alias("visits"), F.count("*").alias("patients"),
                                                       F.sum("own_visits").alias("own_visits"))
    percent = percent_decimal(percent_hundredths("own_visits", "visits")).cast(DecimalType(5, 2))
    return sums.withColumn("percent", percent)


def run_appointment_last_visit(spark: SparkSession, base_dir: str) -> DataFrame:
    return appointment_last_visit(ClinicalTables(spark, base_dir))


def run_coverage_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return coverage_history(ClinicalTables(spark, base_dir))


def run_primary_care_history(spark: SparkSession, base_dir: str) -> DataFrame:
    table, counts = write_primary_care_history(ClinicalTables(spark, base_dir),
                                               output_dir(spark, "primary_care_history", base_dir))
    LOG.info("primary-care assignments: %s", counts)
    return table


def run_care_continuity(spark: SparkSession, base_dir: str) -> DataFrame:
    return care_continuity(ClinicalTables(spark, base_dir))


# ---------------------------------------------------------------------------
# The same results restated in DuckDB SQL over the raw tables.

APPOINTMENT_LAST_VISIT_SQL = f"""
WITH a AS (SELECT {q.nid('appt_id')} AS appt_id, {q.nid('person_id')} AS person_id, {q.d8('appt_date')} AS d FROM appointments),
v AS (SELECT {q.nid('enc_id')} AS enc_id, {q.nid('person_id')} AS person_id, enc_timestamp AS ts FROM patient_encounter),
r AS (SELECT a.appt_id, a.d, v.enc_id, CAST(v.ts AS DATE) AS seen,
             row_number() OVER (PARTITION BY a.appt_id ORDER BY v.ts DESC NULLS LAST, v.enc_id) AS rn
      FROM a LEFT JOIN v ON v.person_id = a.person_id AND CAST(v.ts AS DATE) < a.d)
SELECT appt_id, enc_id AS last_enc_id, seen AS last_visit, CAST(d - seen AS INTEGER) AS days_since FROM r WHERE rn = 1
"""

# Day by day instead of by steps: every day on which the policies in force can change starts a segment.
COVERAGE_HISTORY_SQL = f"""
WITH p AS (SELECT DISTINCT {q.nid('person_id')} AS person_id, trim(financial_class) AS class,
                  coalesce({q.d8('policy_eff_date')}, DATE '0001-01-01') AS a,
                  coalesce({q.d8('policy_exp_date')} + 1, DATE '20000-01-01') AS b
           FROM person_payer
           WHERE {q.flag('active_ind')} = 'Y'
             AND ({q.d8('policy_eff_date')} IS NOT NULL OR coalesce(trim(policy_eff_date), '') = '')
             AND ({q.d8('policy_exp_date')} IS NOT NULL OR coalesce(trim(policy_exp_date), '') = '')),
ok AS (SELECT * FROM p WHERE a < b AND person_id IS NOT NULL),
cut AS (SELECT person_id, a AS d FROM ok UNION SELECT person_id, b FROM ok),
seg AS (SELECT person_id, d, lead(d) OVER (PARTITION BY person_id ORDER BY d) AS e FROM cut),
state AS (SELECT seg.person_id, seg.d, seg.e, coalesce(list_sort(list_distinct(list(ok.class) FILTER (WHERE ok.class IS NOT NULL))),
                                                       []::VARCHAR[]) AS classes
          FROM seg JOIN ok ON ok.person_id = seg.person_id AND ok.a <= seg.d AND ok.b > seg.d GROUP BY ALL),
marked AS (SELECT *, CASE WHEN lag(e) OVER w = d AND lag(classes) OVER w = classes THEN 0 ELSE 1 END AS fresh
           FROM state WINDOW w AS (PARTITION BY person_id ORDER BY d)),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY person_id ORDER BY d) AS run FROM marked)
SELECT person_id, nullif(min(d), DATE '0001-01-01') AS start_date,
       CAST(nullif(max(e), DATE '20000-01-01') - 1 AS DATE) AS end_date, any_value(classes) AS classes
FROM runs GROUP BY person_id, run
"""

PRIMARY_CARE_HISTORY_SQL = f"""
WITH a AS (SELECT {q.nid('person_id')} AS person_id, {q.d8('eff_date')} AS start_date, {q.d8('exp_date')} AS stop,
                  {q.nid('provider_id')} AS provider_id, {q.nid('pat_provider_id')} AS pat_provider_id, create_timestamp
           FROM patient_provider WHERE ud_pat_prov_nbr = 6),
c AS (SELECT * FROM a WHERE start_date IS NOT NULL AND person_id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY person_id, start_date ORDER BY create_timestamp DESC, pat_provider_id DESC) = 1),
e AS (SELECT *, least(stop, lead(start_date) OVER (PARTITION BY person_id ORDER BY start_date)) AS end_date FROM c)
SELECT person_id, start_date, end_date, provider_id, pat_provider_id FROM e WHERE end_date IS NULL OR end_date > start_date
"""

CARE_CONTINUITY_SQL = f"""
WITH h AS ({PRIMARY_CARE_HISTORY_SQL}),
v AS (SELECT {q.nid('person_id')} AS person_id, CAST(enc_timestamp AS DATE) AS d,
             {q.nid('rendering_provider_id')} AS seen_by FROM patient_encounter),
m AS (SELECT h.provider_id, CAST(year(v.d) AS INTEGER) AS year, v.person_id, coalesce(v.seen_by = h.provider_id, false) AS own
      FROM v JOIN h ON h.person_id = v.person_id AND h.start_date <= v.d AND (h.end_date IS NULL OR h.end_date > v.d)
      WHERE h.provider_id IS NOT NULL),
g AS (SELECT provider_id, year, count(*) AS visits, count(DISTINCT person_id) AS patients,
             CAST(count(CASE WHEN own THEN 1 END) AS BIGINT) AS own_visits FROM m GROUP BY 1, 2)
SELECT *, CAST({q.hundredths('own_visits', 'visits')} / 100 AS DECIMAL(5, 2)) AS percent FROM g
"""
