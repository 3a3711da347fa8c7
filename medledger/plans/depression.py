"""Depression screening and follow-up quality measure.

Who in the reporting year's cohort was screened for depression and, when the
latest screening was positive, followed up the same day?  The job replaces the
chain of in-place updates of a temp table with per-person evidence aggregates
joined to the cohort once:

cohort (visits of the year, age 12+) -> latest screening -> exclusions
-> five follow-up rules (first wins) -> compliance -> dated snapshot.

Every evidence table is aggregated to one row per person before it meets the
cohort, so each join is a key-to-key join on ``person_id`` with partial
aggregation ahead of the shuffle; code sets are broadcast after a row-count check.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType
from pyspark.sql.window import Window

from medledger.functions.dates import age_in_years, parse_d8, wall_clock
from medledger.operators.codes import match_codes
from medledger.operators.evidence import first_rule
from medledger.operators.joins import bounded_broadcast, in_value_set, value_set_members
from medledger.operators.reshape import first_match, unpivot_codes
from medledger.operators.tables import cut_lineage, read_snapshot, replace_snapshot
from medledger.plans import sqltext as q
from medledger.plans.diagnoses import DEPRESSION_DX_SETS, FIRST_DIAGNOSIS_SQL
from medledger.session import output_dir
from medledger.sources.normalize import CHARGE_SLOTS, PROCEDURE_SLOTS
from medledger.sources.tables import ClinicalTables

# Value sets listing antidepressant drugs (their rows carry the medication id).
DEPRESSION_DRUG_SETS = ("2.16.840.1.113883.3.600.470", "2.16.840.1.113883.3.600.469")
# Catalogue service id patterns (SQL LIKE) of behavioural-health services.
BEHAVIORAL_SERVICE_PATTERNS = ("9079[12]%", "9083[247]%", "90853%", "96101%", "BHC%")
MEASURE_NAME = "depression_screening"
COMPLIANT_TEXT = "Member is compliant."
NO_FOLLOWUP_TEXT = "Positive depression screening found with no follow-up"
UNSCREENED_TEXT = "No depression screening found."


@dataclasses.dataclass(frozen=True)
class MeasureParams:
    """Run parameters; ``as_of`` stands in for the clock so reruns are repeatable."""

    year: int = 2017
    start_date: dt.date = dt.date(2017, 1, 1)
    as_of: dt.date = dt.date(2018, 6, 30)
    screen_from: dt.date = dt.date(2017, 1, 1)
    uds_type: str = "fqhc"
    min_age: int = 12

    @property
    def uds_year(self) -> str:
        return str(self.year)


DEFAULT = MeasureParams()


def _day_after(d: dt.date) -> dt.datetime:
    return dt.datetime.combine(d + dt.timedelta(days=1), dt.time())


def measure_cohort(t: ClinicalTables, p: MeasureParams = DEFAULT) -> DataFrame:
    """Persons with a visit in the year: first visit, birth date, aged ``min_age``+ at the start."""
    lo, hi = dt.datetime(p.year, 1, 1), dt.datetime(p.year + 1, 1, 1)
    visits = (t.patient_encounter
              .filter((F.col("enc_timestamp") >= wall_clock(lo)) & (F.col("enc_timestamp") < wall_clock(hi)))
              .groupBy("person_id").agg(F.min("enc_date").alias("first_visit")))
    return of_age(visits, t, p)


def of_age(visits: DataFrame, t: ClinicalTables, p: MeasureParams) -> DataFrame:
    """Persons of ``visits`` who are ``min_age`` at the start or whose birth date is unknown."""
    births = t.person.groupBy("person_id").agg(F.min("date_of_birth").alias("date_of_birth"))
    cohort = visits.join(births, "person_id", "left")
    age = age_in_years(F.col("date_of_birth"), p.start_date)
    return cohort.filter(F.col("date_of_birth").isNull() | (age >= p.min_age)) \
        .select("person_id", "first_visit", "date_of_birth")


def screening_status(t: ClinicalTables, p: MeasureParams = DEFAULT) -> DataFrame:
    """Each saved screening form of an encounter up to ``as_of`` with its standardised status."""
    enc = (t.patient_encounter.filter(F.col("enc_timestamp") < wall_clock(_day_after(p.as_of)))
           .select("enc_id", F.col("enc_date").alias("screen_date"), F.col("location_id")))
    s = t.depression_screening.join(enc, "enc_id")
    i1, i2 = F.col("opt_item_1"), F.col("opt_item_2")
    by_items = first_match([
        ((i1.isNull() | (i1 == 4)) & (i2.isNull() | (i2 == 4)), "negative"),
        (i1.isin(1, 2, 3) | i2.isin(1, 2, 3), "positive"),
    ], None)
    status = F.when(F.col("txt_score").isNotNull(), F.lower(F.trim("txt_score"))).otherwise(by_items)
    return (s.withColumn("status", status)
            .filter(F.col("status").isNotNull() & (F.col("status") != ""))
            .select("person_id", "enc_id", "screen_date", "status",
                    F.coalesce("curr_trmt", F.lit(0)).cast("int").alias("in_treatment"), "location_id"))


def screening_summary(screenings: DataFrame, p: MeasureParams = DEFAULT) -> DataFrame:
    """One row per person with everything the measure needs from the screenings, in one
    aggregation: the latest screening since ``screen_from`` (a positive wins a tie), the first
    positive screening and the first screening while already in treatment."""
    since = F.col("screen_date") >= F.lit(p.screen_from)
    return screenings.groupBy("person_id").agg(
        F.max(F.when(since, F.struct("screen_date", (F.col("status") == "positive").alias("pos")))).alias("m"),
        F.min(F.when(F.col("status") == "positive", F.col("screen_date"))).alias("first_positive"),
        F.min(F.when(F.col("in_treatment") == 1, F.col("screen_date"))).alias("first_treatment"))


def latest_screening(t: ClinicalTables, p: MeasureParams = DEFAULT, cohort: DataFrame | None = None,
                     screenings: DataFrame | None = None, summary: DataFrame | None = None) -> DataFrame:
    """Latest screening since ``screen_from`` per cohort person: 1 positive, 0 other, -1 none.

    Also carries the cohort's first visit and the screening summary columns.
    """
    cohort = measure_cohort(t, p) if cohort is None else cohort
    if summary is None:
        summary = screening_summary(screening_status(t, p) if screenings is None else screenings, p)
    joined = cohort.join(summary, "person_id", "left")
    result = F.when(F.col("m").isNull(), -1).when(F.col("m.pos"), 1).otherwise(0)
    return joined.select("person_id", result.cast("int").alias("screen_result"),
                         F.col("m.screen_date").alias("screen_date"), "first_visit", "first_positive",
                         "first_treatment")


def depression_drug_prescriptions(t: ClinicalTables) -> DataFrame:
    """Prescriptions whose medication id belongs to a depression drug set."""
    medids = value_set_members(t.value_set_codes, DEPRESSION_DRUG_SETS, column="medid")
    return in_value_set(t.patient_medication, "medid", medids, member_col="medid")


def measure_exclusions(t: ClinicalTables, p: MeasureParams = DEFAULT, latest: DataFrame | None = None,
                       screenings: DataFrame | None = None, dx: DataFrame | None = None,
                       drugs: DataFrame | None = None) -> DataFrame:
    """Which cohort persons the measure excludes and the first rule that applies (strict comparisons)."""
    latest = latest_screening(t, p, screenings=screenings) if latest is None else latest
    drugs = (drug_days(t) if drugs is None else drugs).groupBy("person_id").agg(
        F.max("blank_start").alias("blank_start"), F.min("first_start").alias("first_start"))
    dx = (dx_days(t) if dx is None else dx).filter(F.col("counts_for_history")).groupBy("person_id") \
        .agg(F.min("day").alias("first_dx_date"))
    anchor = F.coalesce(F.col("screen_date"), F.col("first_visit"))
    rules = [
        (F.col("first_positive") < F.lit(p.start_date), "prior_positive"),
        (F.col("screen_result").isin(0, 1) & (F.col("first_dx_date") < F.col("screen_date")), "prior_diagnosis"),
        (F.col("first_treatment") < anchor, "in_treatment"),
        (F.coalesce(F.col("blank_start"), F.lit(False)) | (F.col("first_start") < anchor), "prior_medication"),
    ]
    reason = first_match([(F.coalesce(c, F.lit(False)), name) for c, name in rules], None).cast("string")
    joined = latest.join(dx, "person_id", "left").join(drugs, "person_id", "left")
    return joined.select("person_id", reason.isNotNull().alias("excluded"), reason.alias("reason"))


def behavioral_services(t: ClinicalTables) -> DataFrame:
    """Distinct catalogue ids (all versions, deleted or not) of behavioural-health services."""
    ids = t.service_item_mstr.select("service_item_id").filter(F.col("service_item_id").isNotNull())
    return ids.filter(match_codes("service_item_id", BEHAVIORAL_SERVICE_PATTERNS)).distinct()


def dx_days(t: ClinicalTables) -> DataFrame:
    """Per person and day, whether depression-coded procedures or charges exist, in one pass.

    Each fact table is scanned and unpivoted once; rows keep only depression
    codes (broadcast semi join), then one aggregation per (person, day) records
    whether any row counts for the diagnosis history (live procedure or
    original charge with a non-negative amount) and whether a behavioural
    service was charged or recorded that day.  Both the first-diagnosis rule
    and the same-day follow-up rules read this one result, so Spark reuses
    its shuffle instead of scanning the fact tables again.
    """
    codes = value_set_members(t.value_set_codes, DEPRESSION_DX_SETS)
    services = bounded_broadcast(behavioral_services(t).withColumn("bh", F.lit(True)), 100_000)
    proc = t.patient_procedure.select(
        "person_id", F.col("service_date").alias("day"), "service_item_id",
        (F.coalesce(F.col("delete_ind") != "Y", F.lit(True)) & (F.col("amount") >= 0)).alias("history"),
        F.lit(False).alias("is_charge"), *PROCEDURE_SLOTS)
    ch = t.charges.select(
        "person_id", F.col("service_date").alias("day"), "service_item_id",
        (F.col("emr_uniq_id").isNull() & F.col("link_id").isNull() & (F.col("amt") >= 0)).alias("history"),
        F.lit(True).alias("is_charge"), *CHARGE_SLOTS)
    keep = ["person_id", "day", "service_item_id", "history", "is_charge"]
    rows = in_value_set(unpivot_codes(proc, keep, PROCEDURE_SLOTS), "code", codes) \
        .unionByName(in_value_set(unpivot_codes(ch, keep, CHARGE_SLOTS), "code", codes)) \
        .filter(F.col("day").isNotNull())
    rows = rows.join(services, "service_item_id", "left")
    bh = F.coalesce(F.col("bh"), F.lit(False))
    return rows.groupBy("person_id", "day").agg(
        F.max("history").alias("counts_for_history"),
        F.max(bh & F.col("is_charge")).alias("bh_charge"),
        F.max(bh & ~F.col("is_charge")).alias("bh_procedure"))


def drug_days(t: ClinicalTables) -> DataFrame:
    """Per person and follow-up day of depression-drug prescriptions (the start date, or the
    creation date when the start is unset): any blank start and the earliest valid start."""
    start = F.when(F.coalesce(F.col("start_date_blank"), F.lit(True)), F.to_date("create_timestamp")) \
        .otherwise(F.col("start_date"))
    return depression_drug_prescriptions(t).groupBy("person_id", start.alias("day")).agg(
        F.max(F.coalesce(F.col("start_date_blank"), F.lit(False))).alias("blank_start"),
        F.min("start_date").alias("first_start"))


def _positives(latest: DataFrame) -> DataFrame:
    return latest.filter(F.col("screen_result") == 1).select("person_id", "screen_date")


def _service_evidence(t: ClinicalTables, positives: DataFrame,
                      dx: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    on = ["person_id", "screen_date"]
    days = (dx_days(t) if dx is None else dx).withColumnRenamed("day", "screen_date")
    return (positives.join(days.filter("bh_charge").select(*on), on, "left_semi"),
            positives.join(days.filter("bh_procedure").select(*on), on, "left_semi"))


def followup_services(t: ClinicalTables, p: MeasureParams = DEFAULT, latest: DataFrame | None = None) -> DataFrame:
    """Positives with a same-day behavioural charge (first) or procedure carrying a depression code."""
    latest = latest_screening(t, p) if latest is None else latest
    pos = _positives(latest)
    by_charge, by_proc = _service_evidence(t, pos)
    return first_rule("person_id", [("charge", by_charge, "screen_date"), ("procedure", by_proc, "screen_date")],
                      "followup_kind", "followup_date")


def bh_appointment_followup(t: ClinicalTables, p: MeasureParams = DEFAULT,
                            latest: DataFrame | None = None) -> DataFrame:
    """Positives with a live behavioural appointment booked on the screening day for then or later."""
    latest = latest_screening(t, p) if latest is None else latest
    pos = _positives(latest)
    appts = (t.appointments
             .filter(F.coalesce(F.col("delete_ind") != "Y", F.lit(False))
                     & F.upper(F.trim("event")).startswith("BH"))
             .select("person_id", F.to_date("create_timestamp").alias("screen_date"), "appt_date"))
    hits = pos.join(appts, ["person_id", "screen_date"]).filter(F.col("appt_date") >= F.col("screen_date"))
    return hits.groupBy("person_id").agg(F.min("appt_date").alias("followup_date"))


def drug_followup(t: ClinicalTables, p: MeasureParams = DEFAULT, latest: DataFrame | None = None,
                  drugs: DataFrame | None = None) -> DataFrame:
    """Positives with a depression drug started on the screening day (creation day if no start)."""
    latest = latest_screening(t, p) if latest is None else latest
    pos = _positives(latest)
    meds = (drug_days(t) if drugs is None else drugs).select("person_id", F.col("day").alias("screen_date"))
    return pos.join(meds, ["person_id", "screen_date"], "left_semi") \
        .select("person_id", F.col("screen_date").alias("followup_date"))


def referral_followup(orders: DataFrame, positives: DataFrame) -> DataFrame:
    """Positives with a same-day ordered referral to clinical psychology.

    ``orders`` holds person_id, actClass, actMood, actText, ordered and
    orderedDate (a date).
    """
    refs = orders.filter((F.col("actClass") == "REFR") & (F.col("actMood") == "ORD")
                         & (F.upper("actText") == "CLINICAL PSYCHOLOGY") & (F.col("ordered") == 1))
    return positives.join(refs.select("person_id", F.col("orderedDate").alias("screen_date")),
                          ["person_id", "screen_date"], "left_semi") \
        .select("person_id", F.col("screen_date").alias("followup_date"))


def referral_orders(t: ClinicalTables) -> DataFrame:
    """Referral orders of the patients' records, in the columns of :func:`referral_followup`."""
    refs = t.patient_records.select("person_id", F.explode("referrals").alias("r"))
    return refs.select("person_id", *(F.upper(F.trim(f"r.{c}")).alias(name) for c, name in (
        ("act_class", "actClass"), ("act_mood", "actMood"), ("act_text", "actText"))), F.col("r.ordered").alias("ordered"),
        parse_d8(F.col("r.ordered_date")).alias("orderedDate"))


def reporting_cohort(t: ClinicalTables, p: MeasureParams = DEFAULT, group: str = "MED") -> DataFrame:
    """Cohort of the yearly report: persons with a visit of its type, year and group (see :func:`measure_cohort`)."""
    visit = t.patient_records.select("person_id", F.explode("report_visits").alias("v"))
    chosen = visit.where((F.upper(F.trim("v.uds_type")) == p.uds_type.upper()) & (F.trim("v.uds_year") == p.uds_year)
                         & (F.upper(F.trim("v.rep_group")) == group))
    visits = chosen.groupBy("person_id").agg(F.min(parse_d8(F.col("v.begin_date_of_service"))).alias("first_visit"))
    return of_age(visits, t, p)


def coming_appointments(t: ClinicalTables, as_of: dt.date) -> DataFrame:
    """Appointments on or after ``as_of`` that were not deleted, cancelled or moved."""
    live = [F.coalesce(F.col(c) != "Y", F.lit(False)) for c in ("delete_ind", "cancel_ind", "resched_ind")]
    return t.dated("appointments", "appt_date", as_of).where((F.col("appt_date") >= F.lit(as_of)) & live[0] & live[1] & live[2])


def screening_outreach(t: ClinicalTables, p: MeasureParams = DEFAULT) -> DataFrame:
    """Unscreened, not excluded cohort patients with their provider and next appointment, if any."""
    latest, dx, drugs = shared_evidence(t, p)
    excluded = measure_exclusions(t, p, latest=latest, dx=dx, drugs=drugs).where("excluded").select("person_id")
    people = latest.where("screen_result = -1").select("person_id").join(excluded, "person_id", "left_anti")
    coming = coming_appointments(t, p.as_of)
    order = F.struct("appt_date", F.col("begintime").isNull().alias("untimed"), "begintime", "appt_id")
    following = coming.groupBy("person_id").agg(
        F.min_by(F.struct("appt_id", "appt_date", "location_id"), order).alias("a"))
    providers = t.person.groupBy("person_id").agg(F.max("primarycare_prov_id").alias("primarycare_prov_id"))
    return people.join(providers, "person_id", "left").join(following, "person_id", "left").select(
        "person_id", "primarycare_prov_id", "a.appt_id", "a.appt_date", "a.location_id")


def followup_cascade(t: ClinicalTables, p: MeasureParams = DEFAULT, latest: DataFrame | None = None,
                     orders: DataFrame | None = None, dx: DataFrame | None = None,
                     drugs: DataFrame | None = None) -> DataFrame:
    """Five follow-up rules for positives, first rule winning: charge, procedure, referral order,
    behavioural appointment, depression drug.  The date is the appointment's for rule four, else
    the screening day.  Referral orders come from the patients' records unless ``orders`` are given.
    """
    latest = latest_screening(t, p) if latest is None else latest
    pos = _positives(latest)
    by_charge, by_proc = _service_evidence(t, pos, dx)
    orders = referral_orders(t) if orders is None else orders
    rules = [("charge", by_charge, "screen_date"), ("procedure", by_proc, "screen_date"),
             ("referral", referral_followup(orders, pos), "followup_date"),
             ("appointment", bh_appointment_followup(t, p, latest), "followup_date"),
             ("medication", drug_followup(t, p, latest, drugs), "followup_date")]
    return first_rule("person_id", rules, "followup_kind", "followup_date")


def shared_evidence(t: ClinicalTables, p: MeasureParams = DEFAULT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three small frames every later rule reads -- latest screening per cohort patient,
    depression-coded days and depression-drug days -- each saved once in the shared folder."""
    return cut_lineage(latest_screening(t, p)), cut_lineage(dx_days(t)), cut_lineage(drug_days(t))


def measure_compliance(t: ClinicalTables, p: MeasureParams = DEFAULT, orders: DataFrame | None = None) -> DataFrame:
    """Compliance flag and message for every non-excluded cohort person."""
    latest, dx, drugs = shared_evidence(t, p)
    excl = measure_exclusions(t, p, latest=latest, dx=dx, drugs=drugs)
    follow = followup_cascade(t, p, latest=latest, orders=orders, dx=dx, drugs=drugs)
    kept = latest.select("person_id", "screen_result", "screen_date") \
        .join(excl.filter(~F.col("excluded")).select("person_id"), "person_id", "left_semi")
    rows = kept.join(follow, "person_id", "left")
    followed = F.col("followup_kind").isNotNull()
    compliant = F.when((F.col("screen_result") == 0) | ((F.col("screen_result") == 1) & followed), 1).otherwise(0)
    details = first_match([
        ((F.col("screen_result") == 1) & ~followed, NO_FOLLOWUP_TEXT),
        (F.col("screen_result") == -1, UNSCREENED_TEXT),
    ], COMPLIANT_TEXT)
    return rows.select("person_id", "screen_result", "screen_date", "followup_kind", "followup_date",
                       compliant.cast("int").alias("compliant"), details.alias("measure_details"))


MEASURE_DETAIL_SCHEMA = StructType([
    StructField("person_id", StringType()), StructField("compliant", IntegerType()),
    StructField("measure_details", StringType()), StructField("measure", StringType()),
    StructField("run_date", DateType()), StructField("uds_year", StringType()), StructField("uds_type", StringType()),
])


def measure_rows(t: ClinicalTables, p: MeasureParams = DEFAULT, orders: DataFrame | None = None) -> DataFrame:
    """The measure detail rows of one run (compliance plus measure, run date, year and type)."""
    comp = measure_compliance(t, p, orders)
    return comp.select("person_id", "compliant", "measure_details", F.lit(MEASURE_NAME).alias("measure"),
                       F.lit(p.as_of).alias("run_date"), F.lit(p.uds_year).alias("uds_year"),
                       F.lit(p.uds_type).alias("uds_type"))


def publish_run(rows: DataFrame, table_dir: str, p: MeasureParams, measure: str = MEASURE_NAME) -> None:
    """Replace the rows of this measure, run date, year and type in a detail table."""
    replace_snapshot(rows, table_dir, {"measure": measure, "run_date": p.as_of.isoformat(),
                                       "uds_year": p.uds_year, "uds_type": p.uds_type})


def depression_measure(t: ClinicalTables, table_dir: str, p: MeasureParams = DEFAULT,
                       orders: DataFrame | None = None) -> DataFrame:
    """Run the whole measure, publish it as a dated snapshot, and return this run's rows."""
    publish_run(measure_rows(t, p, orders), table_dir, p)
    return published_run(t.spark, table_dir, p)


def published_run(spark: SparkSession, table_dir: str, p: MeasureParams) -> DataFrame:
    """The rows that the detail table holds of one run."""
    table = read_snapshot(spark, table_dir, MEASURE_DETAIL_SCHEMA)
    return table.filter((F.col("measure") == MEASURE_NAME) & (F.col("run_date") == F.lit(p.as_of))
                        & (F.col("uds_year") == p.uds_year) & (F.col("uds_type") == p.uds_type))


SCREENING_SNAPSHOT_SCHEMA = StructType([
    StructField("person_id", StringType()), StructField("screen_result", IntegerType()),
    StructField("screen_date", DateType()), StructField("measure", StringType()),
    StructField("run_date", DateType()), StructField("uds_year", StringType()), StructField("uds_type", StringType()),
])


def screening_snapshot(t: ClinicalTables, table_dir: str, p: MeasureParams = DEFAULT) -> DataFrame:
    """Publish the latest screenings as a dated snapshot and return this run's rows."""
    rows = latest_screening(t, p).select("person_id", "screen_result", "screen_date")
    publish_run(rows, table_dir, p)
    table = read_snapshot(t.spark, table_dir, SCREENING_SNAPSHOT_SCHEMA)
    return table.filter((F.col("measure") == MEASURE_NAME) & (F.col("run_date") == F.lit(p.as_of))
                        & (F.col("uds_year") == p.uds_year) & (F.col("uds_type") == p.uds_type)) \
        .select(*[f.name for f in SCREENING_SNAPSHOT_SCHEMA.fields])


def followup_within(t: ClinicalTables, days: int = 14, p: MeasureParams = DEFAULT) -> DataFrame:
    """Every positive screening day of a patient with the first follow-up service from then to ``days`` later.

    Screenings and services are first reduced to one row per patient and day; a window over the following days
    then finds the service.
    """
    positive = screening_status(t, p).where("status = 'positive'").select(
        "person_id", F.col("screen_date").alias("day"), F.lit(True).alias("screened"), F.lit(False).alias("served"))
    served = dx_days(t).where("bh_charge OR bh_procedure").select("person_id", "day", F.lit(False).alias("screened"),
                                                                  F.lit(True).alias("served"))
    both = positive.unionByName(served).where("person_id IS NOT NULL").groupBy("person_id", "day").agg(
        F.max("screened").alias("screened"), F.max("served").alias("served"))
    ahead = Window.partitionBy("person_id").orderBy(F.unix_date("day")).rangeBetween(Window.currentRow, days)
    found = both.withColumn("followup_date", F.min(F.when(F.col("served"), F.col("day"))).over(ahead)).where("screened")
    return found.select("person_id", F.col("day").alias("screen_date"), "followup_date",
                        F.date_diff("followup_date", "day").alias("days"))


def depression_drug_patients(t: ClinicalTables) -> DataFrame:
    """Persons prescribed a depression drug: prescription count, first valid start, any blank start."""
    return depression_drug_prescriptions(t).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("prescriptions"), F.min("start_date").alias("first_start"),
        F.max(F.coalesce(F.col("start_date_blank"), F.lit(False))).alias("blank_start"))


def run_measure_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return measure_cohort(ClinicalTables(spark, base_dir))


def run_screening_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return screening_status(ClinicalTables(spark, base_dir)).drop("location_id")


def run_latest_screening(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_screening(ClinicalTables(spark, base_dir)).select("person_id", "screen_result", "screen_date")


def run_measure_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    latest, dx, drugs = shared_evidence(t)
    return measure_exclusions(t, latest=latest, dx=dx, drugs=drugs)


def run_behavioral_services(spark: SparkSession, base_dir: str) -> DataFrame:
    return behavioral_services(ClinicalTables(spark, base_dir))


def run_followup_services(spark: SparkSession, base_dir: str) -> DataFrame:
    return followup_services(ClinicalTables(spark, base_dir))


def run_bh_appointment_followup(spark: SparkSession, base_dir: str) -> DataFrame:
    return bh_appointment_followup(ClinicalTables(spark, base_dir))


def run_drug_followup(spark: SparkSession, base_dir: str) -> DataFrame:
    return drug_followup(ClinicalTables(spark, base_dir))


def run_followup_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    latest, dx, drugs = shared_evidence(t)
    return followup_cascade(t, latest=latest, dx=dx, drugs=drugs)


def run_referral_followup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    return referral_followup(referral_orders(t), _positives(latest_screening(t)))


def run_reporting_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return reporting_cohort(ClinicalTables(spark, base_dir))


def run_followup_within_14_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return followup_within(ClinicalTables(spark, base_dir))


def run_screening_outreach(spark: SparkSession, base_dir: str) -> DataFrame:
    return screening_outreach(ClinicalTables(spark, base_dir))


def run_measure_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    return measure_compliance(ClinicalTables(spark, base_dir))


def run_depression_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    return depression_measure(ClinicalTables(spark, base_dir), output_dir(spark, "measure_detail", base_dir))


def run_depression_measure_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the run twice, as after a rerun on the same day: its rows are replaced, not added to."""
    table_dir = output_dir(spark, "measure_snapshots", base_dir)
    rows = cut_lineage(measure_rows(ClinicalTables(spark, base_dir)))
    publish_run(rows, table_dir, DEFAULT)
    publish_run(rows, table_dir, DEFAULT)
    return published_run(spark, table_dir, DEFAULT)


def run_screening_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return screening_snapshot(ClinicalTables(spark, base_dir), output_dir(spark, "screening_snapshot", base_dir))


def run_depression_drug_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return depression_drug_patients(ClinicalTables(spark, base_dir))


# ---------------------------------------------------------------------------
# The same results restated in DuckDB SQL over the raw tables (default parameters).

_DX_SETS_SQL = "('2.16.840.1.113883.3.600.450', '2.16.840.1.113883.3.600.145')"
_DRUG_SETS_SQL = "('2.16.840.1.113883.3.600.470', '2.16.840.1.113883.3.600.469')"
_BH_PATTERN_SQL = "'^(90791|90792|90832|90834|90837|90853|96101|BHC)'"

MEASURE_COHORT_SQL = f"""
WITH v AS (SELECT {q.nid('person_id')} AS person_id, min(CAST(enc_timestamp AS DATE)) AS first_visit
           FROM patient_encounter
           WHERE enc_timestamp >= TIMESTAMP '2017-01-01' AND enc_timestamp < TIMESTAMP '2018-01-01'
           GROUP BY 1),
b AS (SELECT {q.nid('person_id')} AS person_id, min({q.d8('date_of_birth')}) AS dob FROM person GROUP BY 1)
SELECT v.person_id, v.first_visit, b.dob AS date_of_birth
FROM v LEFT JOIN b ON v.person_id = b.person_id
WHERE b.dob IS NULL OR {q.age('b.dob', "DATE '2017-01-01'")} >= 12
"""

SCREENING_STATUS_SQL = f"""
WITH e AS (SELECT {q.nid('enc_id')} AS enc_id, CAST(enc_timestamp AS DATE) AS screen_date
           FROM patient_encounter WHERE enc_timestamp < TIMESTAMP '2018-07-01'),
s AS (SELECT {q.nid('enc_id')} AS enc_id, {q.nid('person_id')} AS person_id, txt_score, curr_trmt,
             opt_item_1 AS i1, opt_item_2 AS i2 FROM depression_screening),
j AS (SELECT s.person_id, s.enc_id, e.screen_date,
             CASE WHEN s.txt_score IS NOT NULL THEN lower(trim(s.txt_score))
                  WHEN (i1 IS NULL OR i1 = 4) AND (i2 IS NULL OR i2 = 4) THEN 'negative'
                  WHEN i1 IN (1, 2, 3) OR i2 IN (1, 2, 3) THEN 'positive' END AS status,
             CAST(coalesce(s.curr_trmt, 0) AS INTEGER) AS in_treatment
      FROM s JOIN e ON s.enc_id = e.enc_id)
SELECT * FROM j WHERE status IS NOT NULL AND status <> ''
"""

_LATEST_WITH_VISIT_SQL = f"""
WITH cohort AS ({MEASURE_COHORT_SQL}), st AS ({SCREENING_STATUS_SQL}),
l AS (SELECT person_id, max(screen_date) AS d FROM st WHERE screen_date >= DATE '2017-01-01' GROUP BY 1),
lp AS (SELECT st.person_id, l.d, max(CASE WHEN st.status = 'positive' THEN 1 ELSE 0 END) AS pos
       FROM st JOIN l ON st.person_id = l.person_id AND st.screen_date = l.d GROUP BY 1, 2)
SELECT c.person_id, CAST(CASE WHEN lp.d IS NULL THEN -1 ELSE lp.pos END AS INTEGER) AS screen_result,
       lp.d AS screen_date, c.first_visit
FROM cohort c LEFT JOIN lp ON c.person_id = lp.person_id
"""

LATEST_SCREENING_SQL = f"SELECT person_id, screen_result, screen_date FROM ({_LATEST_WITH_VISIT_SQL})"

MEASURE_EXCLUSIONS_SQL = f"""
WITH ls AS ({_LATEST_WITH_VISIT_SQL}), st AS ({SCREENING_STATUS_SQL}), fd AS ({FIRST_DIAGNOSIS_SQL}),
drugs AS (SELECT DISTINCT medid FROM value_set_codes
          WHERE trim(value_set_oid) IN {_DRUG_SETS_SQL} AND medid IS NOT NULL),
m AS (SELECT {q.nid('person_id')} AS person_id, {q.d8('start_date')} AS sd, trim(start_date) = '' AS blank
      FROM patient_medication WHERE medid IN (SELECT medid FROM drugs)),
x AS (
  SELECT ls.person_id,
    EXISTS (SELECT 1 FROM st WHERE st.person_id = ls.person_id AND st.status = 'positive'
            AND st.screen_date < DATE '2017-01-01') AS r1,
    coalesce(ls.screen_result IN (0, 1) AND EXISTS (SELECT 1 FROM fd WHERE fd.person_id = ls.person_id
            AND fd.first_dx_date < ls.screen_date), false) AS r2,
    EXISTS (SELECT 1 FROM st WHERE st.person_id = ls.person_id AND st.in_treatment = 1
            AND st.screen_date < coalesce(ls.screen_date, ls.first_visit)) AS r3,
    EXISTS (SELECT 1 FROM m WHERE m.person_id = ls.person_id
            AND (m.blank OR m.sd < coalesce(ls.screen_date, ls.first_visit))) AS r4
  FROM ls)
SELECT person_id, (r1 OR r2 OR r3 OR r4) AS excluded,
       CASE WHEN r1 THEN 'prior_positive' WHEN r2 THEN 'prior_diagnosis' WHEN r3 THEN 'in_treatment'
            WHEN r4 THEN 'prior_medication' END AS reason
FROM x
"""

BEHAVIORAL_SERVICES_SQL = f"""
SELECT DISTINCT {q.nid('service_item_id')} AS service_item_id FROM service_item_mstr
WHERE regexp_matches({q.nid('service_item_id')}, {_BH_PATTERN_SQL})
"""

_POSITIVES_SQL = f"SELECT person_id, screen_date FROM ({LATEST_SCREENING_SQL}) WHERE screen_result = 1"
_DX_CODES_SQL = (f"SELECT DISTINCT {q.ncode('code')} AS code FROM value_set_codes "
                 f"WHERE trim(value_set_oid) IN {_DX_SETS_SQL} AND {q.ncode('code')} IS NOT NULL")

FOLLOWUP_SERVICES_SQL = f"""
WITH pos AS ({_POSITIVES_SQL}), bh AS ({BEHAVIORAL_SERVICES_SQL}), dx AS ({_DX_CODES_SQL}),
ch AS (SELECT {q.nid('person_id')} AS person_id, {q.d8('begin_date_of_service')} AS d,
              {q.nid('service_item_id')} AS sid, unnest([{", ".join(CHARGE_SLOTS)}]) AS raw FROM charges),
chd AS (SELECT DISTINCT person_id, d FROM ch
        WHERE sid IN (SELECT service_item_id FROM bh) AND {q.ncode('raw')} IN (SELECT code FROM dx)),
pr AS (SELECT {q.nid('person_id')} AS person_id, {q.d8('service_date')} AS d,
              {q.nid('service_item_id')} AS sid, unnest([{", ".join(PROCEDURE_SLOTS)}]) AS raw
       FROM patient_procedure),
prd AS (SELECT DISTINCT person_id, d FROM pr
        WHERE sid IN (SELECT service_item_id FROM bh) AND {q.ncode('raw')} IN (SELECT code FROM dx))
SELECT pos.person_id,
       CASE WHEN EXISTS (SELECT 1 FROM chd WHERE chd.person_id = pos.person_id AND chd.d = pos.screen_date)
            THEN 'charge' ELSE 'procedure' END AS followup_kind,
       pos.screen_date AS followup_date
FROM pos
WHERE EXISTS (SELECT 1 FROM chd WHERE chd.person_id = pos.person_id AND chd.d = pos.screen_date)
   OR EXISTS (SELECT 1 FROM prd WHERE prd.person_id = pos.person_id AND prd.d = pos.screen_date)
"""

BH_APPOINTMENT_FOLLOWUP_SQL = f"""
WITH pos AS ({_POSITIVES_SQL}),
a AS (SELECT {q.nid('person_id')} AS person_id, {q.d8('appt_date')} AS appt_date,
             CAST(create_timestamp AS DATE) AS cd
      FROM appointments
      WHERE coalesce({q.flag('delete_ind')} <> 'Y', false) AND starts_with(upper(trim(event)), 'BH'))
SELECT pos.person_id, min(a.appt_date) AS followup_date
FROM pos JOIN a ON a.person_id = pos.person_id AND a.cd = pos.screen_date AND a.appt_date >= pos.screen_date
GROUP BY pos.person_id
"""

_DRUG_IDS_SQL = (f"SELECT DISTINCT medid FROM value_set_codes WHERE trim(value_set_oid) IN {_DRUG_SETS_SQL} "
                 f"AND medid IS NOT NULL")

DRUG_FOLLOWUP_SQL = f"""
WITH pos AS ({_POSITIVES_SQL}),
m AS (SELECT {q.nid('person_id')} AS person_id,
             CASE WHEN start_date IS NULL OR trim(start_date) = '' THEN CAST(create_timestamp AS DATE)
                  ELSE {q.d8('start_date')} END AS sd
      FROM patient_medication WHERE medid IN ({_DRUG_IDS_SQL}))
SELECT pos.person_id, pos.screen_date AS followup_date FROM pos
WHERE EXISTS (SELECT 1 FROM m WHERE m.person_id = pos.person_id AND m.sd = pos.screen_date)
"""

DEPRESSION_DRUG_PATIENTS_SQL = f"""
SELECT {q.nid('person_id')} AS person_id, count(*) AS prescriptions, min({q.d8('start_date')}) AS first_start,
       coalesce(bool_or(trim(start_date) = ''), false) AS blank_start
FROM patient_medication WHERE medid IN ({_DRUG_IDS_SQL})
GROUP BY 1
"""

SCREENING_SNAPSHOT_SQL = f"""
SELECT person_id, screen_result, screen_date, 'depression_screening' AS measure, DATE '2018-06-30' AS run_date,
       '2017' AS uds_year, 'fqhc' AS uds_type
FROM ({LATEST_SCREENING_SQL})
"""

REFERRAL_FOLLOWUP_SQL = f"""
WITH pos AS ({_POSITIVES_SQL}),
r AS (SELECT {q.nid('person_id')} AS person_id, unnest(referrals) AS r FROM patient_records),
o AS (SELECT person_id, {q.d8('r.ordered_date')} AS d FROM r
      WHERE upper(trim(r.act_class)) = 'REFR' AND upper(trim(r.act_mood)) = 'ORD'
        AND upper(trim(r.act_text)) = 'CLINICAL PSYCHOLOGY' AND r.ordered = 1)
SELECT pos.person_id, pos.screen_date AS followup_date FROM pos
WHERE EXISTS (SELECT 1 FROM o WHERE o.person_id = pos.person_id AND o.d = pos.screen_date)
"""

FOLLOWUP_WITHIN_14_DAYS_SQL = f"""
WITH pos AS (SELECT DISTINCT person_id, screen_date FROM ({SCREENING_STATUS_SQL}) WHERE status = 'positive'),
bh AS ({BEHAVIORAL_SERVICES_SQL}), dx AS ({_DX_CODES_SQL}),
s AS (SELECT {q.nid('person_id')} AS person_id, {q.d8('begin_date_of_service')} AS d,
             {q.nid('service_item_id')} AS sid, unnest([{", ".join(CHARGE_SLOTS)}]) AS raw FROM charges
      UNION ALL
      SELECT {q.nid('person_id')}, {q.d8('service_date')}, {q.nid('service_item_id')}, unnest([{", ".join(PROCEDURE_SLOTS)}])
      FROM patient_procedure),
d AS (SELECT DISTINCT person_id, d FROM s
      WHERE sid IN (SELECT service_item_id FROM bh) AND {q.ncode('raw')} IN (SELECT code FROM dx))
SELECT pos.person_id, pos.screen_date, min(d.d) AS followup_date, CAST(min(d.d) - pos.screen_date AS INTEGER) AS days
FROM pos LEFT JOIN d ON d.person_id = pos.person_id AND d.d BETWEEN pos.screen_date AND pos.screen_date + 14
WHERE pos.person_id IS NOT NULL GROUP BY 1, 2
"""

FOLLOWUP_CASCADE_SQL = f"""
WITH fs AS ({FOLLOWUP_SERVICES_SQL}), rf AS ({REFERRAL_FOLLOWUP_SQL}), ap AS ({BH_APPOINTMENT_FOLLOWUP_SQL}), dr AS ({DRUG_FOLLOWUP_SQL}),
u AS (SELECT person_id, CASE followup_kind WHEN 'charge' THEN 0 ELSE 1 END AS rk, followup_kind AS kind,
             followup_date AS d FROM fs
      UNION ALL SELECT person_id, 2, 'referral', followup_date FROM rf
      UNION ALL SELECT person_id, 3, 'appointment', followup_date FROM ap
      UNION ALL SELECT person_id, 4, 'medication', followup_date FROM dr),
r AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY rk, d) AS rn FROM u)
SELECT person_id, kind AS followup_kind, d AS followup_date FROM r WHERE rn = 1
"""

MEASURE_COMPLIANCE_SQL = f"""
WITH ls AS ({LATEST_SCREENING_SQL}), ex AS ({MEASURE_EXCLUSIONS_SQL}), fc AS ({FOLLOWUP_CASCADE_SQL}),
k AS (SELECT ls.person_id, ls.screen_result, ls.screen_date FROM ls JOIN ex ON ex.person_id = ls.person_id
      WHERE NOT ex.excluded)
SELECT k.person_id, k.screen_result, k.screen_date, fc.followup_kind, fc.followup_date,
       CAST(CASE WHEN k.screen_result = 0 OR (k.screen_result = 1 AND fc.followup_kind IS NOT NULL) THEN 1 ELSE 0 END
            AS INTEGER) AS compliant,
       CASE WHEN k.screen_result = 1 AND fc.followup_kind IS NULL
              THEN 'Positive depression screening found with no follow-up'
            WHEN k.screen_result = -1 THEN 'No depression screening found.'
            ELSE 'Member is compliant.' END AS measure_details
FROM k LEFT JOIN fc ON fc.person_id = k.person_id
"""

DEPRESSION_MEASURE_SQL = f"""
SELECT person_id, compliant, measure_details, 'depression_screening' AS measure, DATE '2018-06-30' AS run_date,
       '2017' AS uds_year, 'fqhc' AS uds_type
FROM ({MEASURE_COMPLIANCE_SQL})
"""

DEPRESSION_MEASURE_SNAPSHOT_SQL = DEPRESSION_MEASURE_SQL
