"""One line per patient for the care team, and the visits that qualify for the reduced fee.

Both read the cleaned tables of :mod:`medledger.sources.cleaned`, so visits, charges and prescriptions are grouped
and joined by patient where they lie.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from medledger.functions.dates import parse_d8
from medledger.operators.joins import in_effect
from medledger.plans import sqltext as q
from medledger.plans.depression import coming_appointments
from medledger.plans.safetynet import ANNUAL, INCOME, YEARLY_LIMITS, annual_income, poverty_limit
from medledger.sources.cleaned import cleaned
from medledger.sources.tables import ClinicalTables

AS_OF = dt.date(2018, 6, 30)


def patient_summary(t: ClinicalTables, as_of: dt.date = AS_OF) -> DataFrame:
    """Visits, charges, drugs, coverage and next appointment of every patient on ``as_of``.

    Each kind of record is summed up per patient before the parts meet, so none multiplies another.
    """
    until = F.lit(as_of)
    visits = cleaned(t, "patient_encounter").where(F.col("enc_date") <= until).groupBy("person_id").agg(
        F.count("*").alias("visits"), F.max("enc_date").alias("last_visit"))
    money = cleaned(t, "charges").where(F.col("service_date") <= until).groupBy("person_id").agg(
        F.sum("amt").cast(DecimalType(22, 2)).alias("net_charges"))
    prescribed = F.when(F.coalesce("start_date_blank", F.lit(True)), F.to_date("create_timestamp")).otherwise(F.col("start_date"))
    drugs = (cleaned(t, "patient_medication").where(prescribed <= until).groupBy("person_id", "medid").agg(F.lit(1).alias("one"))
             .groupBy("person_id").agg(F.count("medid").alias("drugs")))
    in_force = in_effect(until, F.col("policy_eff_date"), F.col("policy_exp_date"), F.col("policy_eff_date_blank"),
                         F.col("policy_exp_date_blank"))
    covered = t.person_payer.where((F.col("active_ind") == "Y") & in_force).groupBy("person_id").agg(F.lit(True).alias("covered"))
    coming = coming_appointments(t, as_of).groupBy("person_id").agg(F.min("appt_date").alias("next_appt"))
    people = t.person.select("person_id")
    for part in (visits, money, drugs, covered, coming):
        people = people.join(part, "person_id", "left")
    return people.select(
        "person_id", F.coalesce("visits", F.lit(0)).alias("visits"), "last_visit",
        F.coalesce("net_charges", F.lit(0).cast(DecimalType(22, 2))).alias("net_charges"),
        F.coalesce("drugs", F.lit(0)).alias("drugs"), F.coalesce("covered", F.lit(False)).alias("covered"), "next_appt")


def reduced_fee_visits(t: ClinicalTables) -> DataFrame:
    """Visits with a household income statement in force, and whether the income is within that year's limit.

    Of several statements in force the latest counts (by start, then end, then income); a refusal to report an
    income leaves the visit out.  Without an income or an interval, the household counts as one without income.
    """
    s = F.explode(F.array_distinct("incomes")).alias("s")
    statements = t.patient_records.select("person_id", s).select("person_id", F.struct(
        parse_d8(F.col("s.eff_date")).alias("eff"), parse_d8(F.col("s.exp_date")).alias("exp"),
        F.col("s.family_income").alias("income"), F.upper(F.trim("s.family_income_interval")).alias("interval"),
        F.col("s.family_size_nbr").alias("size"), F.upper(F.trim("s.refused_to_report_ind")).alias("refused")).alias("s"))
    by_person = statements.where("s.eff <= s.exp").groupBy("person_id").agg(F.collect_set("s").alias("statements"))
    visits = cleaned(t, "patient_encounter").select("enc_id", "person_id", "enc_date")
    chosen = visits.join(by_person, "person_id").select("enc_id", "enc_date", F.array_max(F.filter(
        "statements", lambda s: F.col("enc_date").between(s["eff"], s["exp"]))).alias("s"))
    known = F.col("s.interval").isNotNull()
    income = F.coalesce(F.when(known, annual_income(F.col("s.income").cast(INCOME), F.col("s.interval"))), F.lit(0).cast(ANNUAL))
    found = chosen.where(F.col("s").isNotNull() & F.coalesce(F.col("s.refused") != "Y", F.lit(True))).select(
        "enc_id", "enc_date", income.alias("annual_income"), F.when(known, F.col("s.size")).alias("family_size"))
    limit = poverty_limit(F.col("family_size"), F.year("enc_date"))
    return found.select("enc_id", "annual_income", "family_size", limit.alias("poverty_limit"),
                        (F.col("annual_income") <= limit).alias("eligible"))


def run_patient_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return patient_summary(ClinicalTables(spark, base_dir))


def run_reduced_fee_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return reduced_fee_visits(ClinicalTables(spark, base_dir))


# ---------------------------------------------------------------------------
# The same results restated in DuckDB SQL over the raw tables.

PATIENT_SUMMARY_SQL = f"""
WITH v AS (SELECT {q.nid('person_id')} AS person_id, count(*) AS visits, max(CAST(enc_timestamp AS DATE)) AS last_visit
           FROM patient_encounter WHERE enc_timestamp < TIMESTAMP '2018-07-01' GROUP BY 1),
c AS (SELECT {q.nid('person_id')} AS person_id, sum(amt) AS net FROM (SELECT DISTINCT * FROM charges)
      WHERE {q.d8('begin_date_of_service')} <= DATE '2018-06-30' GROUP BY 1),
m AS (SELECT {q.nid('person_id')} AS person_id, count(DISTINCT medid) AS drugs FROM patient_medication
      WHERE CASE WHEN coalesce(trim(start_date), '') = '' THEN CAST(create_timestamp AS DATE)
                 ELSE {q.d8('start_date')} END <= DATE '2018-06-30' GROUP BY 1),
p AS (SELECT DISTINCT {q.nid('person_id')} AS person_id FROM person_payer WHERE {q.flag('active_ind')} = 'Y'
        AND (coalesce(trim(policy_eff_date), '') = '' OR {q.d8('policy_eff_date')} <= DATE '2018-06-30')
        AND (coalesce(trim(policy_exp_date), '') = '' OR {q.d8('policy_exp_date')} >= DATE '2018-06-30')),
a AS (SELECT {q.nid('person_id')} AS person_id, min({q.d8('appt_date')}) AS next_appt FROM appointments
      WHERE {q.d8('appt_date')} >= DATE '2018-06-30' AND {q.flag('delete_ind')} <> 'Y' AND {q.flag('cancel_ind')} <> 'Y'
        AND {q.flag('resched_ind')} <> 'Y' GROUP BY 1),
i AS (SELECT {q.nid('person_id')} AS person_id FROM person)
SELECT i.person_id, coalesce(v.visits, 0) AS visits, v.last_visit, CAST(coalesce(c.net, 0) AS DECIMAL(22, 2)) AS net_charges,
       coalesce(m.drugs, 0) AS drugs, p.person_id IS NOT NULL AS covered, a.next_appt
FROM i LEFT JOIN v USING (person_id) LEFT JOIN c USING (person_id) LEFT JOIN m USING (person_id)
LEFT JOIN p ON p.person_id = i.person_id LEFT JOIN a ON a.person_id = i.person_id
"""

_LIMITS_SQL = " ".join(f"WHEN {year} THEN CASE {' '.join(f'WHEN size = {n} THEN {limit}' for n, limit in enumerate(limits, 1))} "
                       f"ELSE {limits[-1]} + (coalesce(size, 8) - {len(limits)}) * {step} END"
                       for year, (limits, step) in YEARLY_LIMITS.items())
REDUCED_FEE_VISITS_SQL = f"""
WITH s AS (SELECT {q.nid('person_id')} AS person_id, unnest(incomes) AS s FROM patient_records),
st AS (SELECT person_id, {q.d8('s.eff_date')} AS eff, {q.d8('s.exp_date')} AS exp, s.family_income AS income,
              upper(trim(s.family_income_interval)) AS per, s.family_size_nbr AS size,
              coalesce(upper(trim(s.refused_to_report_ind)) = 'Y', false) AS refused FROM s),
v AS (SELECT {q.nid('enc_id')} AS enc_id, {q.nid('person_id')} AS person_id, CAST(enc_timestamp AS DATE) AS d
      FROM patient_encounter),
r AS (SELECT v.enc_id, v.d, st.* FROM v JOIN st ON st.person_id = v.person_id AND v.d BETWEEN st.eff AND st.exp
      QUALIFY row_number() OVER (PARTITION BY v.enc_id ORDER BY eff DESC, exp DESC, income DESC NULLS LAST) = 1),
h AS (SELECT enc_id, d, CAST(CASE WHEN per IS NULL OR income IS NULL THEN 0 WHEN per = 'M' THEN income * 12 ELSE income END
                             AS DECIMAL(21, 2)) AS annual_income, CASE WHEN per IS NOT NULL THEN size END AS size
      FROM r WHERE NOT refused),
l AS (SELECT *, CAST(CASE year(d) {_LIMITS_SQL} END AS DECIMAL(21, 2)) AS poverty_limit FROM h)
SELECT enc_id, annual_income, size AS family_size, poverty_limit, annual_income <= poverty_limit AS eligible FROM l
"""
