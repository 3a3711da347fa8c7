"""Diagnosis history: every coded diagnosis of procedures and charges as dated rows.

Procedures carry twelve diagnosis slots and charges four.  Stacking them into
``(person_id, dx_date, code, source)`` rows once lets the measure, the
safety-net report and the patient summaries share one shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.dates import d8_blank, parse_d8
from medledger.functions.text import norm_code
from medledger.operators.joins import in_value_set, value_set_members
from medledger.operators.latest import sequence_within
from medledger.operators.reshape import pivot_top_n, unpivot_codes
from medledger.plans import sqltext as q
from medledger.sources.normalize import CHARGE_SLOTS, PROCEDURE_SLOTS
from medledger.sources.tables import ClinicalTables

# Value sets listing depression diagnoses.
DEPRESSION_DX_SETS = ("2.16.840.1.113883.3.600.450", "2.16.840.1.113883.3.600.145")


def procedure_evidence(t: ClinicalTables) -> DataFrame:
    """Live procedures (not deleted, amount >= 0) as dated diagnosis rows."""
    proc = t.patient_procedure.filter(F.coalesce(F.col("delete_ind") != "Y", F.lit(True))
                                      & (F.col("amount") >= 0))
    return (unpivot_codes(proc.select("person_id", F.col("service_date").alias("dx_date"), *PROCEDURE_SLOTS),
                          ["person_id", "dx_date"], PROCEDURE_SLOTS)
            .select("person_id", "dx_date", "code", F.lit("procedure").alias("source")))


def charge_evidence(t: ClinicalTables) -> DataFrame:
    """Original charges (no EMR id, not linked, amount >= 0) as dated diagnosis rows."""
    ch = t.charges.filter(F.col("emr_uniq_id").isNull() & F.col("link_id").isNull() & (F.col("amt") >= 0))
    return (unpivot_codes(ch.select("person_id", F.col("service_date").alias("dx_date"), *CHARGE_SLOTS),
                          ["person_id", "dx_date"], CHARGE_SLOTS)
            .select("person_id", "dx_date", "code", F.lit("charge").alias("source")))


def diagnosis_history(t: ClinicalTables) -> DataFrame:
    """Every filled diagnosis slot of live procedures and original charges, undated rows included."""
    return procedure_evidence(t).unionByName(charge_evidence(t))


def problem_evidence(t: ClinicalTables) -> DataFrame:
    """Problem-list entries as diagnosis rows, dated by their onset or else by their entry."""
    problem = t.patient_records.select("person_id", F.explode("problems").alias("p"))
    date = F.when(F.coalesce(d8_blank("p.onset_date"), F.lit(True)), F.to_date("p.create_timestamp")).otherwise(
        parse_d8(F.col("p.onset_date")))
    return problem.select("person_id", date.alias("dx_date"), norm_code(F.col("p.concept_id")).alias("code"),
                          F.lit("problem").alias("source"))


def diagnosis_onset(t: ClinicalTables, dx_sets=DEPRESSION_DX_SETS) -> DataFrame:
    """Earliest dated diagnosis per person over procedures, charges and the problem list, with its sources."""
    codes = value_set_members(t.value_set_codes, dx_sets)
    evidence = diagnosis_history(t).unionByName(problem_evidence(t)).where("dx_date IS NOT NULL")
    days = in_value_set(evidence, "code", codes).groupBy("person_id", "dx_date").agg(
        F.array_sort(F.collect_set("source")).alias("sources"))
    return days.groupBy("person_id").agg(F.min("dx_date").alias("onset"),
                                         F.min_by("sources", "dx_date").alias("sources"))


def first_diagnosis(t: ClinicalTables, dx_sets=DEPRESSION_DX_SETS) -> DataFrame:
    """Earliest dated diagnosis per person whose code is in ``dx_sets``."""
    codes = value_set_members(t.value_set_codes, dx_sets)
    hist = in_value_set(diagnosis_history(t).filter(F.col("dx_date").isNotNull()), "code", codes)
    return hist.groupBy("person_id").agg(F.min("dx_date").alias("first_dx_date"))


def procedure_diagnosis_slots(t: ClinicalTables) -> DataFrame:
    """One row per filled diagnosis slot of every procedure, deleted or not."""
    return unpivot_codes(t.patient_procedure.select("uniq_id", *PROCEDURE_SLOTS), ["uniq_id"], PROCEDURE_SLOTS) \
        .select("uniq_id", F.col("slot").cast("int").alias("slot"), "code")


def _code_dates(t: ClinicalTables, agg) -> DataFrame:
    dated = diagnosis_history(t).filter(F.col("dx_date").isNotNull())
    return dated.groupBy("person_id", "code").agg(agg)


def latest_diagnoses_pivot(t: ClinicalTables, n: int = 4) -> DataFrame:
    """Each person's ``n`` most recent distinct codes, newest first (ties by code)."""
    latest = _code_dates(t, F.max("dx_date").alias("last_date"))
    return pivot_top_n(latest, "person_id", "code", [F.col("last_date").desc(), F.col("code")], n, "dx_")


def diagnosis_sequence(t: ClinicalTables) -> DataFrame:
    """Each person's distinct codes numbered by first appearance (ties by code)."""
    first = _code_dates(t, F.min("dx_date").alias("first_date"))
    return sequence_within(first, "person_id", [F.col("first_date"), F.col("code")]) \
        .select("person_id", "code", "first_date", F.col("seq").cast("int").alias("seq"))


def merged_diagnosis_sources(t: ClinicalTables) -> DataFrame:
    """Distinct ``(person_id, dx_date, code)`` over both sources; NULL dates group together."""
    return diagnosis_history(t).select("person_id", "dx_date", "code").distinct()


def run_diagnosis_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnosis_history(ClinicalTables(spark, base_dir))


def run_diagnosis_onset(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnosis_onset(ClinicalTables(spark, base_dir))


def run_first_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_diagnosis(ClinicalTables(spark, base_dir))


def run_procedure_diagnosis_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    return procedure_diagnosis_slots(ClinicalTables(spark, base_dir))


def run_latest_diagnoses_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_diagnoses_pivot(ClinicalTables(spark, base_dir))


def run_diagnosis_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnosis_sequence(ClinicalTables(spark, base_dir))


def run_merged_diagnosis_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return merged_diagnosis_sources(ClinicalTables(spark, base_dir))


# ---------------------------------------------------------------------------
# The same results restated in DuckDB SQL over the raw tables.

_PROC_SLOTS_SQL = ", ".join(PROCEDURE_SLOTS)
_CHARGE_SLOTS_SQL = ", ".join(CHARGE_SLOTS)

DIAGNOSIS_HISTORY_SQL = f"""
WITH p AS (
  SELECT {q.nid('person_id')} AS person_id, {q.d8('service_date')} AS dx_date,
         unnest([{_PROC_SLOTS_SQL}]) AS raw_code
  FROM patient_procedure
  WHERE coalesce({q.flag('delete_ind')} <> 'Y', true) AND amount >= 0
), c AS (
  SELECT {q.nid('person_id')} AS person_id, {q.d8('begin_date_of_service')} AS dx_date,
         unnest([{_CHARGE_SLOTS_SQL}]) AS raw_code
  FROM charges
  WHERE {q.nid('emr_uniq_id')} IS NULL AND {q.nid('link_id')} IS NULL AND amt >= 0
)
SELECT person_id, dx_date, {q.ncode('raw_code')} AS code, 'procedure' AS source
FROM p WHERE {q.ncode('raw_code')} IS NOT NULL
UNION ALL
SELECT person_id, dx_date, {q.ncode('raw_code')} AS code, 'charge' AS source
FROM c WHERE {q.ncode('raw_code')} IS NOT NULL
"""

FIRST_DIAGNOSIS_SQL = f"""
WITH h AS ({DIAGNOSIS_HISTORY_SQL}),
s AS (SELECT DISTINCT {q.ncode('code')} AS code FROM value_set_codes
      WHERE trim(value_set_oid) IN ('2.16.840.1.113883.3.600.450', '2.16.840.1.113883.3.600.145'))
SELECT person_id, min(dx_date) AS first_dx_date
FROM h WHERE dx_date IS NOT NULL AND code IN (SELECT code FROM s WHERE code IS NOT NULL)
GROUP BY person_id
"""

PROCEDURE_DIAGNOSIS_SLOTS_SQL = f"""
WITH u AS (
  SELECT {q.nid('uniq_id')} AS uniq_id,
         unnest(range(1, 13)) AS slot, unnest([{_PROC_SLOTS_SQL}]) AS raw_code
  FROM patient_procedure
)
SELECT uniq_id, CAST(slot AS INTEGER) AS slot, {q.ncode('raw_code')} AS code
FROM u WHERE {q.ncode('raw_code')} IS NOT NULL
"""

LATEST_DIAGNOSES_PIVOT_SQL = f"""
WITH h AS ({DIAGNOSIS_HISTORY_SQL}),
l AS (SELECT person_id, code, max(dx_date) AS d FROM h WHERE dx_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY d DESC, code) AS rk FROM l)
SELECT person_id,
       max(CASE WHEN rk = 1 THEN code END) AS dx_1, max(CASE WHEN rk = 2 THEN code END) AS dx_2,
       max(CASE WHEN rk = 3 THEN code END) AS dx_3, max(CASE WHEN rk = 4 THEN code END) AS dx_4
FROM r GROUP BY person_id
"""

DIAGNOSIS_SEQUENCE_SQL = f"""
WITH h AS ({DIAGNOSIS_HISTORY_SQL}),
f AS (SELECT person_id, code, min(dx_date) AS first_date FROM h WHERE dx_date IS NOT NULL GROUP BY 1, 2)
SELECT person_id, code, first_date,
       CAST(row_number() OVER (PARTITION BY person_id ORDER BY first_date, code) AS INTEGER) AS seq
FROM f
"""

MERGED_DIAGNOSIS_SOURCES_SQL = f"""
WITH h AS ({DIAGNOSIS_HISTORY_SQL})
SELECT DISTINCT person_id, dx_date, code FROM h
"""
