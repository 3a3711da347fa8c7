"""Safety-net eligibility worklist.

Which uninsured, low-income behavioural-health patients have an appointment
in the report window?  Each stage narrows the worklist of one appointment per
patient, in the order the rules were designed (ranking comes first, so a
patient whose latest appointment is covered or missed leaves the list even if
an earlier one would qualify):

candidate appointments -> qualifying diagnosis -> no coverage on the day
-> household income on the run date -> poverty limit -> attendance, age and
location -> report columns, sorted.

Every join is keyed by ``person_id`` against per-person aggregates or
checked-broadcast catalogues; the final sort runs over the small worklist.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from medledger.functions.dates import age_in_years, legacy_datetime_text, parse_d8, start_timestamp, stored_between
from medledger.functions.text import norm_id
from medledger.operators.joins import bounded_broadcast, in_effect, in_value_set, value_set_members
from medledger.operators.latest import latest_per_key
from medledger.operators.reshape import unpivot_codes
from medledger.operators.tables import cut_lineage, publish
from medledger.plans import sqltext as q
from medledger.session import output_dir
from medledger.sources.normalize import CHARGE_SLOTS, PROCEDURE_SLOTS
from medledger.sources.tables import ClinicalTables

# Payer class groups: any covering policy in one of them removes the patient.
MEDICARE_CLASSES = ("Medicare FQHC", "Medicare HMO")
STATE_CLASSES = ("MD Tenncare", "Medicaid", "DD Tenncare")
COMMERCIAL_CLASSES = ("Commercial", "Safety Net", "SBG Special Billing Group")
# Poverty limits of annual family income for family sizes 1 to 8, and the
# step added for each person beyond eight.
POVERTY_LIMITS = (11880, 16020, 20160, 24300, 28440, 32580, 36730, 40890)
POVERTY_STEP = 4160
# Per year: the limits from family size 1 on, and the step for every further person.
YEARLY_LIMITS = {2016: (POVERTY_LIMITS, POVERTY_STEP), 2017: ((12060,), 4180), 2018: ((12140,), 4320)}
PROGRAMME_DX_SET = "safety_net_bh"
INCOME = DecimalType(19, 2)
ANNUAL = DecimalType(21, 2)


@dataclasses.dataclass(frozen=True)
class EligibilityParams:
    """Report window, run date and site settings."""

    window_start: dt.date = dt.date(2018, 1, 1)
    window_end: dt.date = dt.date(2018, 1, 30)
    as_of: dt.date = dt.date(2018, 6, 30)
    dx_lookback_months: int = 8
    min_age_exclusive: int = 18
    # Ending of the ids of location subgroups whose appointments the programme does not serve.
    excluded_subgroup: str = "3"
    # Text that the report leaves out of location names, such as the practice's own name.
    location_prefix_removed: str = ""


DEFAULT = EligibilityParams()


def _not_y(c: str) -> Column:
    """Indicator is present and not 'Y' (a NULL indicator fails)."""
    return F.coalesce(F.upper(F.trim(F.col(c))) != "Y", F.lit(False))


def candidate_appointments(t: ClinicalTables, p: EligibilityParams = DEFAULT,
                           exclusions: DataFrame | None = None) -> DataFrame:
    """Each known person's latest live appointment in the window (date, time text, then smallest id)."""
    raw = t.raw("appointments").filter(stored_between("appt_date", p.window_start, p.window_end))
    appts = raw.select(norm_id("person_id").alias("person_id"), norm_id("appt_id").alias("appt_id"),
                       parse_d8("appt_date").alias("appt_date"), "begintime", "appt_kept_ind",
                       norm_id("location_id").alias("location_id"), "event", norm_id("resource_id").alias("resource_id"),
                       _not_y("delete_ind").alias("d"), _not_y("cancel_ind").alias("c"),
                       _not_y("resched_ind").alias("r"))
    live = appts.filter(F.col("d") & F.col("c") & F.col("r") & F.col("person_id").isNotNull()
                        & F.col("appt_date").between(F.lit(p.window_start), F.lit(p.window_end)))
    known = live.join(t.person.select("person_id").distinct(), "person_id", "left_semi")
    if exclusions is not None:
        known = known.join(exclusions.select(norm_id("person_id").alias("person_id")), "person_id", "left_anti")
    latest = latest_per_key(known, "person_id", [F.col("appt_date").desc(), F.col("begintime").desc_nulls_last(),
                                                 F.col("appt_id").asc_nulls_last()])
    # location, type and resource ride along so later stages need not read appointments again
    return latest.select("person_id", "appt_id", "appt_date", "begintime", "appt_kept_ind", "location_id", "event",
                         "resource_id")


def qualifying_diagnosis(t: ClinicalTables, candidates: DataFrame, p: EligibilityParams = DEFAULT) -> DataFrame:
    """Latest programme diagnosis in the look-back per candidate person; ties take the smallest code.

    Evidence: live procedures (delete flag present and not 'Y'), and original
    charges (not linked, amount >= 0) of an FQHC service item; in both the
    item must have a behavioural-health version in the catalogue.
    """
    since = F.add_months(F.lit(p.as_of), -p.dx_lookback_months)
    mstr = t.service_item_mstr
    bh = bounded_broadcast(mstr.filter(F.col("department") == "BH").select("service_item_id").distinct(), 100_000)
    fqhc = bounded_broadcast(mstr.filter(F.col("fqhc_enc_ind") == "Y").select("service_item_id").distinct(), 100_000)
    codes = value_set_members(t.value_set_codes, [PROGRAMME_DX_SET])
    people = candidates.select("person_id").distinct()
    proc = (t.dated("patient_procedure", "service_date", since).filter(F.coalesce(F.col("delete_ind") != "Y", F.lit(False))
                                       & (F.col("service_date") >= since))
            .join(bh, "service_item_id", "left_semi").join(people, "person_id", "left_semi"))
    ch = (t.dated("charges", "begin_date_of_service", since)
          .filter(F.col("link_id").isNull() & (F.col("amt") >= 0) & (F.col("service_date") >= since))
          .join(fqhc, "service_item_id", "left_semi").join(bh, "service_item_id", "left_semi")
          .join(people, "person_id", "left_semi"))
    ev = unpivot_codes(proc.select("person_id", F.col("service_date").alias("dx_date"), *PROCEDURE_SLOTS),
                       ["person_id", "dx_date"], PROCEDURE_SLOTS).select("person_id", "dx_date", "code") \
        .unionByName(unpivot_codes(ch.select("person_id", F.col("service_date").alias("dx_date"), *CHARGE_SLOTS),
                                   ["person_id", "dx_date"], CHARGE_SLOTS).select("person_id", "dx_date", "code"))
    ev = in_value_set(ev, "code", codes)
    key = F.struct(F.datediff(F.lit(dt.date(9999, 12, 31)), F.col("dx_date")).alias("k"), "code", "dx_date")
    best = ev.groupBy("person_id").agg(F.min(key).alias("b"))
    return best.select("person_id", F.col("b.code").alias("last_qual_dx"), F.col("b.dx_date").alias("dx_date"))


def _class_in(names: tuple[str, ...]) -> Column:
    return F.upper(F.trim("financial_class")).isin([n.upper() for n in names])


def coverage_flags(t: ClinicalTables, candidates: DataFrame) -> DataFrame:
    """Coverage of each candidate on the appointment date by payer class group.

    Policies with equal dates and class count once, so a patient with very many is reduced before the join.
    """
    pol = t.person_payer.filter(F.col("active_ind") == "Y").select(
        "person_id", "policy_eff_date", "policy_eff_date_blank", "policy_exp_date", "policy_exp_date_blank",
        "financial_class").distinct()
    joined = candidates.select("person_id", "appt_date").join(pol, "person_id", "left")
    covers = in_effect(F.col("appt_date"), F.col("policy_eff_date"), F.col("policy_exp_date"),
                       F.col("policy_eff_date_blank"), F.col("policy_exp_date_blank"))

    def any_of(names):
        return F.coalesce(F.max(covers & _class_in(names)), F.lit(False))

    flags = joined.groupBy("person_id").agg(any_of(MEDICARE_CLASSES).alias("has_medicare"),
                                            any_of(STATE_CLASSES).alias("has_state"),
                                            any_of(COMMERCIAL_CLASSES).alias("has_commercial"))
    return flags.withColumn("uninsured", ~(F.col("has_medicare") | F.col("has_state") | F.col("has_commercial")))


def household_income(t: ClinicalTables, candidates: DataFrame, p: EligibilityParams = DEFAULT) -> DataFrame:
    """Candidates with the household income statement in effect on ``as_of``; refusals dropped.

    Both ends must be dates around ``as_of`` (a blank end date fails).  With no interval, income and size become
    NULL.  Several statements in effect: the latest start wins, then the latest end.
    """
    fi = t.patient_records.select("person_id", F.explode("incomes").alias("i")).select(
        "person_id", F.col("i.family_income").cast(INCOME).alias("family_income"),
        F.upper(F.trim("i.family_income_interval")).alias("income_interval"), F.col("i.family_size_nbr").alias("family_size"),
        parse_d8(F.col("i.eff_date")).alias("inc_eff_date"), parse_d8(F.col("i.exp_date")).alias("inc_exp_date"),
        F.upper(F.trim("i.refused_to_report_ind")).alias("refused"))
    on = F.lit(p.as_of)
    fi = fi.filter((F.col("inc_eff_date") <= on) & (F.col("inc_exp_date") >= on))
    fi = latest_per_key(fi, "person_id", [F.col("inc_eff_date").desc(), F.col("inc_exp_date").desc(),
                                          F.col("family_income").desc_nulls_last()])
    out = candidates.join(fi, "person_id", "left")
    no_interval = F.col("income_interval").isNull()
    out = out.withColumn("family_income", F.when(no_interval, F.lit(None).cast(INCOME)).otherwise(F.col("family_income"))) \
        .withColumn("family_size", F.when(no_interval, F.lit(None).cast("int")).otherwise(F.col("family_size")))
    return out.filter(F.coalesce(F.col("refused") != "Y", F.lit(True))).drop("refused")


def poverty_limit(size: Column, year: Column | None = None) -> Column:
    """Annual income limit for a family size; NULL size counts as eight.

    A size beyond the listed ones, or 0, is reached from the last listed one in steps.  With a ``year`` its own
    limits apply, and a year without limits gives NULL; without one, those of the programme do.
    """
    size = F.coalesce(size, F.lit(8))

    def limit(listed: tuple[int, ...], step: int) -> Column:
        within = size.between(1, len(listed))
        return F.when(within, F.element_at(F.array(*map(F.lit, listed)), F.when(within, size).otherwise(1))).otherwise(
            F.lit(listed[-1]) + (size - len(listed)) * step)

    if year is None:
        return limit(POVERTY_LIMITS, POVERTY_STEP).cast(ANNUAL)
    return F.coalesce(*[F.when(year == y, limit(*scale)) for y, scale in YEARLY_LIMITS.items()]).cast(ANNUAL)


def annual_income(income: Column, interval: Column) -> Column:
    """Income times 12 when the interval is monthly ('M'), else as given."""
    return F.when(F.upper(F.trim(interval)) == "M", income * 12).otherwise(income).cast(ANNUAL)


def poverty_test(households: DataFrame) -> DataFrame:
    """Add ``annual_income``, ``poverty_limit`` and ``eligible`` (NULL without an income)."""
    annual = annual_income(F.col("family_income"), F.col("income_interval"))
    limit = poverty_limit(F.col("family_size"))
    return households.select("*", annual.alias("annual_income"), limit.alias("poverty_limit"),
                             (annual <= limit).alias("eligible"))


def listed_names(t: ClinicalTables, kinds: list[str], key: str, name: str) -> DataFrame:
    """Ids and descriptions of the practice's lists, deleted entries included."""
    return bounded_broadcast(t.master_files.where(F.col("kind").isin(kinds)).select(
        F.col("item_id").alias(key), F.col("description").alias(name)), 1_000_000)


def attendance_filter(t: ClinicalTables, rows: DataFrame, p: EligibilityParams = DEFAULT) -> DataFrame:
    """Keep candidates over the age limit whose past appointment was kept, outside the excluded subgroup.

    ``rows`` carry the appointment's location_id (as from :func:`candidate_appointments`).  A NULL subgroup is
    excluded as well.  Adds the location and person columns.
    """
    loc = bounded_broadcast(t.master_files.where("kind = 'location'").select(
        F.col("item_id").alias("location_id"), F.col("description").alias("location_name"),
        F.col("location_subgrouping1_id").alias("subgroup")), 1_000_000)
    people = t.person.select("person_id", "date_of_birth", "first_name", "last_name", "med_rec_nbr")
    on = F.lit(p.as_of)
    joined = rows.join(loc, "location_id").join(people, "person_id")
    past = F.col("appt_date") < on
    kept = F.coalesce(F.upper(F.trim("appt_kept_ind")) == "Y", F.lit(False))
    return joined.filter((~past | kept)
                         & F.coalesce(~F.col("subgroup").endswith(p.excluded_subgroup.upper()), F.lit(False))
                         & F.coalesce(age_in_years("date_of_birth", p.as_of) > p.min_age_exclusive, F.lit(False)))


def eligibility_report(t: ClinicalTables, rows: DataFrame, p: EligibilityParams = DEFAULT) -> DataFrame:
    """The fourteen report columns, one row per resource booked for the appointment, in worklist order.

    A resource that the practice's lists lack is left out.
    """
    booked = t.appointment_members.distinct().join(listed_names(t, ["provider", "room"], "resource_id", "resource_name"), "resource_id")
    rows = rows.drop("resource_id").join(booked, "appt_id")
    status = F.when(F.col("appt_date") < F.lit(p.as_of), "Kept").otherwise("Pending")
    name = F.concat_ws(", ", F.trim("last_name"), F.trim("first_name"))
    report = rows.select(
        F.trim("med_rec_nbr").try_cast("bigint").alias("MRN"), name.alias("Patient"),
        legacy_datetime_text(start_timestamp("appt_date", "begintime")).alias("ApptDate"),
        status.alias("Status"), F.col("event").alias("ApptType"), F.col("resource_name").alias("ApptResource"),
        F.replace(F.col("location_name"), F.lit(p.location_prefix_removed), F.lit("")).alias("Location")
        if p.location_prefix_removed else F.col("location_name").alias("Location"),
        F.col("annual_income").cast(INCOME).alias("AnnualIncome"), F.col("family_size").alias("FamilySize"),
        F.col("inc_eff_date").alias("IncEffDate"), F.col("inc_exp_date").alias("IncExpDate"),
        F.col("last_qual_dx").alias("LastQualDX"), F.col("dx_description").alias("DXDescription"),
        F.col("dx_date").alias("DXDate"),
        F.col("location_name").alias("__loc"), F.col("appt_date").alias("__date"),
        F.coalesce(F.col("family_income"), F.lit(999999999).cast(INCOME)).alias("__income"),
        F.col("begintime").alias("__time"), F.col("person_id").alias("__person"))
    ordered = report.orderBy(F.col("__loc").asc_nulls_last(), F.col("Status").desc(), F.col("__date").asc(),
                             F.col("__income").asc(), F.col("__time").asc_nulls_last(), F.col("__person").asc(),
                             F.col("ApptResource").asc_nulls_last())
    return ordered.drop("__loc", "__date", "__income", "__time", "__person")


def eligible_patients(t: ClinicalTables, exclusions: DataFrame | None = None, p: EligibilityParams = DEFAULT) -> DataFrame:
    """Uninsured, low-income behavioural-health patients with an appointment: the rows of the worklist.

    A patient whose latest qualifying code the practice's lists lack leaves the worklist.
    """
    # one row per patient, read by every later stage: saved once instead of recomputed in each
    cands = cut_lineage(candidate_appointments(t, p, exclusions))
    dx = qualifying_diagnosis(t, cands, p).join(listed_names(t, ["diagnosis"], "last_qual_dx", "dx_description"), "last_qual_dx")
    flags = coverage_flags(t, cands).filter(F.col("uninsured")).select("person_id")
    rows = household_income(t, cands.join(dx, "person_id").join(flags, "person_id", "left_semi"), p)
    # a household without a known income counts as one without income
    rows = poverty_test(rows).filter(F.coalesce(F.col("eligible"), F.col("poverty_limit") >= 0))
    return attendance_filter(t, rows, p)


def safetynet_eligibility(t: ClinicalTables, exclusions: DataFrame | None = None, p: EligibilityParams = DEFAULT) -> DataFrame:
    """The whole worklist, selected and laid out as a report."""
    return eligibility_report(t, eligible_patients(t, exclusions, p), p)


def worklist_details(t: ClinicalTables, p: EligibilityParams = DEFAULT) -> DataFrame:
    """Candidates with a qualifying diagnosis, by booked resource, with resource, location and diagnosis in words.

    A resource, location or diagnosis that the practice's lists lack drops the row.
    """
    candidates = candidate_appointments(t, p)

    members = t.appointment_members.where("resource_id IS NOT NULL").distinct()
    return (candidates.drop("resource_id").join(qualifying_diagnosis(t, candidates, p), "person_id")
            .join(members, "appt_id").join(listed_names(t, ["provider", "room"], "resource_id", "resource"), "resource_id")
            .join(listed_names(t, ["location"], "location_id", "location"), "location_id")
            .join(listed_names(t, ["diagnosis"], "last_qual_dx", "dx_description"), "last_qual_dx")
            .select("person_id", "appt_id", "resource_id", "resource", "location", "last_qual_dx", "dx_description"))


def run_household_income(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    return household_income(t, candidate_appointments(t)).select(
        "person_id", "appt_id", "family_income", "income_interval", "family_size", "inc_eff_date", "inc_exp_date")


def run_attendance_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    return attendance_filter(t, candidate_appointments(t)).select(
        "person_id", "appt_id", "appt_date", "appt_kept_ind", "location_id", "location_name")


def run_safetynet_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    return safetynet_eligibility(ClinicalTables(spark, base_dir))


def run_eligibility_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report from worklist rows that were selected and published before, as for a reprint."""
    t = ClinicalTables(spark, base_dir)
    return eligibility_report(t, publish(eligible_patients(t), output_dir(spark, "eligible_patients", base_dir)))


def run_worklist_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return worklist_details(ClinicalTables(spark, base_dir))


def run_candidate_appointments(spark: SparkSession, base_dir: str) -> DataFrame:
    return candidate_appointments(ClinicalTables(spark, base_dir)) \
        .select("person_id", "appt_id", "appt_date", "begintime", "appt_kept_ind")


def run_qualifying_diagnosis(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    return qualifying_diagnosis(t, candidate_appointments(t))


def run_coverage_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    return coverage_flags(t, candidate_appointments(t))


# ---------------------------------------------------------------------------
# The same results restated in DuckDB SQL over the raw tables (default parameters).

CANDIDATE_APPOINTMENTS_SQL = f"""
WITH a AS (SELECT {q.nid('person_id')} AS person_id, {q.nid('appt_id')} AS appt_id, {q.d8('appt_date')} AS appt_date,
                  begintime, appt_kept_ind
           FROM appointments
           WHERE coalesce({q.flag('delete_ind')} <> 'Y', false) AND coalesce({q.flag('cancel_ind')} <> 'Y', false)
             AND coalesce({q.flag('resched_ind')} <> 'Y', false)
             AND {q.d8('appt_date')} BETWEEN DATE '2018-01-01' AND DATE '2018-01-30'),
k AS (SELECT * FROM a WHERE person_id IS NOT NULL
        AND person_id IN (SELECT {q.nid('person_id')} FROM person WHERE {q.nid('person_id')} IS NOT NULL)),
r AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY appt_date DESC, begintime DESC NULLS LAST,
                                   appt_id ASC NULLS LAST) AS rn FROM k)
SELECT person_id, appt_id, appt_date, begintime, appt_kept_ind FROM r WHERE rn = 1
"""

QUALIFYING_DIAGNOSIS_SQL = f"""
WITH c AS (SELECT DISTINCT person_id FROM ({CANDIDATE_APPOINTMENTS_SQL})),
bh AS (SELECT DISTINCT {q.nid('service_item_id')} AS sid FROM service_item_mstr WHERE {q.ncode('department')} = 'BH'),
fq AS (SELECT DISTINCT {q.nid('service_item_id')} AS sid FROM service_item_mstr WHERE {q.flag('fqhc_enc_ind')} = 'Y'),
codes AS (SELECT DISTINCT {q.ncode('code')} AS code FROM value_set_codes WHERE trim(value_set_oid) = 'safety_net_bh'),
p AS (SELECT {q.nid('person_id')} AS person_id, {q.d8('service_date')} AS dx_date,
             unnest([{", ".join(PROCEDURE_SLOTS)}]) AS raw
      FROM patient_procedure
      WHERE coalesce({q.flag('delete_ind')} <> 'Y', false) AND {q.d8('service_date')} >= DATE '2017-10-30'
        AND {q.nid('service_item_id')} IN (SELECT sid FROM bh)),
ch AS (SELECT {q.nid('person_id')} AS person_id, {q.d8('begin_date_of_service')} AS dx_date,
              unnest([{", ".join(CHARGE_SLOTS)}]) AS raw
       FROM charges
       WHERE {q.nid('link_id')} IS NULL AND amt >= 0 AND {q.d8('begin_date_of_service')} >= DATE '2017-10-30'
         AND {q.nid('service_item_id')} IN (SELECT sid FROM bh) AND {q.nid('service_item_id')} IN (SELECT sid FROM fq)),
ev AS (SELECT person_id, dx_date, {q.ncode('raw')} AS code FROM p UNION ALL
       SELECT person_id, dx_date, {q.ncode('raw')} AS code FROM ch),
m AS (SELECT * FROM ev WHERE person_id IN (SELECT person_id FROM c) AND code IN (SELECT code FROM codes)),
r AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY dx_date DESC, code ASC) AS rn FROM m)
SELECT person_id, code AS last_qual_dx, dx_date FROM r WHERE rn = 1
"""

COVERAGE_FLAGS_SQL = f"""
WITH c AS (SELECT person_id, appt_date FROM ({CANDIDATE_APPOINTMENTS_SQL})),
p AS (SELECT {q.nid('person_id')} AS person_id, upper(trim(financial_class)) AS cls,
             {q.d8('policy_eff_date')} AS eff, policy_eff_date IS NULL OR trim(policy_eff_date) = '' AS eff_open,
             {q.d8('policy_exp_date')} AS exp, policy_exp_date IS NULL OR trim(policy_exp_date) = '' AS exp_open
      FROM person_payer WHERE {q.flag('active_ind')} = 'Y'),
m AS (SELECT c.person_id, p.cls FROM c JOIN p ON p.person_id = c.person_id
        AND (p.eff_open OR p.eff <= c.appt_date) AND (p.exp_open OR p.exp >= c.appt_date)),
f AS (SELECT c.person_id,
        coalesce(bool_or(m.cls IN ('MEDICARE FQHC', 'MEDICARE HMO')), false) AS has_medicare,
        coalesce(bool_or(m.cls IN ('MD TENNCARE', 'MEDICAID', 'DD TENNCARE')), false) AS has_state,
        coalesce(bool_or(m.cls IN ('COMMERCIAL', 'SAFETY NET', 'SBG SPECIAL BILLING GROUP')), false) AS has_commercial
      FROM c LEFT JOIN m ON m.person_id = c.person_id GROUP BY c.person_id)
SELECT *, NOT (has_medicare OR has_state OR has_commercial) AS uninsured FROM f
"""

HOUSEHOLD_INCOME_SQL = f"""
WITH c AS (SELECT person_id, appt_id FROM ({CANDIDATE_APPOINTMENTS_SQL})),
i AS (SELECT {q.nid('person_id')} AS pid, unnest(incomes) AS i FROM patient_records),
fi AS (SELECT pid, i.family_income AS fam, upper(trim(i.family_income_interval)) AS iv, i.family_size_nbr AS sz,
              {q.d8('i.eff_date')} AS e, {q.d8('i.exp_date')} AS x, upper(trim(i.refused_to_report_ind)) AS r FROM i),
f1 AS (SELECT * FROM fi WHERE DATE '2018-06-30' BETWEEN e AND x
       QUALIFY row_number() OVER (PARTITION BY pid ORDER BY e DESC, x DESC, fam DESC NULLS LAST) = 1)
SELECT c.person_id, c.appt_id, CASE WHEN iv IS NOT NULL THEN fam END AS family_income, iv AS income_interval,
       CASE WHEN iv IS NOT NULL THEN sz END AS family_size, e AS inc_eff_date, x AS inc_exp_date
FROM c LEFT JOIN f1 ON f1.pid = c.person_id WHERE coalesce(r <> 'Y', true)
"""
