"""Daily lab billing: collected lab tests become procedures, pending charges and stamps.

The job turns each collected, unstamped lab test of the day's order
encounters into one procedure per service line (a bundle expands into its
members), a pending charge for billable lines, a billable flag for their
encounters, an audit log row per line, and finally a stamp on the test so
later runs skip it.  Row-by-row loops become one plan of joins:

worklist -> billability -> top-four diagnoses -> service mapping -> bundle
expansion -> pricing -> quarantine (whole tests accepted or rejected)
-> procedures / pending charges / encounter flags / log -> stamps.

Tests and encounters are joined on their keys; the catalogue, code
maps, bundles, payers and locations are fixed-size and broadcast after a
row-count check.  A run covers one day or a range of days (a backfill);
output tables are partitioned by service day, and stamps are written last,
so a stopped run is simply rerun: it recomputes the same rows with the same
ids and never bills a test twice.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from medledger.functions.dates import wall_clock
from medledger.functions.text import flag, norm_code, norm_id
from medledger.operators.hierarchy import expanded_members
from medledger.operators.ids import deterministic_guid
from medledger.operators.joins import bounded_broadcast
from medledger.operators.latest import latest_per_key
from medledger.plans import sqltext as q
from medledger.plans.safetynet import MEDICARE_CLASSES
from medledger.session import output_dir, path_exists
from medledger.sources.tables import ClinicalTables

SMALL = 1_000_000
PRICE = DecimalType(16, 2)
SUCCESS_TEXT = "procedure added"
DRY_RUN_TEXT = "dry run: nothing written"


@dataclasses.dataclass(frozen=True)
class LabParams:
    """Run settings.  ``first_day``..``last_day`` are the order-encounter days billed
    (one day for the daily run: the run date plus ``offset``)."""

    as_of: dt.date
    lab_library_id: str
    offset: int = 0
    last_offset: int | None = None
    location: str | None = None
    dry_run: bool = False
    log: bool = True
    # Test codes never billed.
    excluded_tests: tuple[str, ...] = ("NG999125",)
    # Labs that bill the payer directly.
    direct_bill_labs: tuple[str, ...] = ("2290",)
    # Labs that bill Medicare payers directly, and the payer classes that count as Medicare.
    medicare_direct_labs: tuple[str, ...] = ("3270", "3271")
    medicare_classes: tuple[str, ...] = MEDICARE_CLASSES
    # Service codes and modifier that still go to billing for Medicare (CLIA waived).
    clia_waived_codes: tuple[str, ...] = ("85610",)
    clia_waived_modifier: str = "QW"
    practice_id: str = "0001"
    user_id: int = 1

    @property
    def first_day(self) -> dt.date:
        return self.as_of + dt.timedelta(days=self.offset)

    @property
    def last_day(self) -> dt.date:
        return self.as_of + dt.timedelta(days=self.offset if self.last_offset is None else self.last_offset)


def _small(df: DataFrame) -> DataFrame:
    return bounded_broadcast(df, SMALL)


def _listed(t: ClinicalTables, kind: str) -> DataFrame:
    return t.master_files.where(F.col("kind") == kind)


def unbilled_tests(tests: DataFrame, excluded: tuple[str, ...]) -> DataFrame:
    """Live tests without a charge whose code is billed at all; a NULL delete flag fails."""
    return tests.where(F.col("charge_id").isNull() & F.coalesce(F.col("delete_ind") != "Y", F.lit(False))
                       & ~F.coalesce(F.col("test_code_id").isin(list(excluded)), F.lit(False)))


def lab_worklist(t: ClinicalTables, p: LabParams, stamped: DataFrame | None = None) -> DataFrame:
    """Collected, unbilled, live tests whose ordering visit falls in the run's days.

    The visit must match on both encounter and person.  ``stamped`` (order_test_id) holds tests billed by earlier
    runs.  The day filter is a half-open timestamp range, so Parquet can skip row groups.
    """
    lo = dt.datetime.combine(p.first_day, dt.time())
    hi = dt.datetime.combine(p.last_day + dt.timedelta(days=1), dt.time())
    tests = unbilled_tests(t.lab_order_tests, p.excluded_tests).where("collection_time IS NOT NULL").select(
        "order_test_id", "order_num", F.col("test_code_id").alias("labtest_key"), "person_id", "enc_id", "order_type",
        "lab_id", "diagnoses")
    if stamped is not None:
        tests = tests.join(stamped.select("order_test_id"), "order_test_id", "left_anti")
    visits = t.patient_encounter.where((F.col("enc_timestamp") >= wall_clock(lo)) & (F.col("enc_timestamp") < wall_clock(hi)))
    if p.location is not None:
        visits = visits.where(F.col("location_id") == p.location.upper())
    visits = visits.select("enc_id", "person_id", F.col("rendering_provider_id").alias("provider_id"), "location_id",
                           F.col("cob1_payer_id").alias("payer_id"), F.col("enc_date").alias("service_day"))
    return tests.join(visits, ["enc_id", "person_id"]).join(t.person.select("person_id"), "person_id", "left_semi")


def lab_billability(work: DataFrame, t: ClinicalTables, p: LabParams) -> DataFrame:
    """Billable unless a direct-bill lab, or a Medicare direct-bill lab with a Medicare payer
    (which also sets the override flag for CLIA-waived services)."""
    medicare = _small(_listed(t, "payer").where(F.upper(F.trim("financial_class")).isin([c.upper() for c in p.medicare_classes]))
                      .select(F.col("item_id").alias("__medicare_payer")).distinct())
    w = work.join(medicare, F.col("payer_id") == F.col("__medicare_payer"), "left")
    medicare_lab = F.col("lab_id").isin(list(p.medicare_direct_labs)) & F.col("__medicare_payer").isNotNull()
    direct = F.col("lab_id").isin(list(p.direct_bill_labs))
    return w.withColumn("is_billable", ~(F.coalesce(direct, F.lit(False)) | F.coalesce(medicare_lab, F.lit(False)))) \
        .withColumn("medicare_override", F.coalesce(medicare_lab, F.lit(False))).drop("__medicare_payer")


def lab_diagnoses(work: DataFrame, t: ClinicalTables) -> DataFrame:
    """Top four diagnoses by descending diagnosis number into dx_code_1..4, and dx_code_1's library."""
    ranked = F.array_sort(F.transform("diagnoses", lambda d: F.struct(
        (-d["unique_diag_num"]).alias("rank"), norm_code(d["diagnosis_code_id"]).alias("code"))))
    out = work.withColumn("__dx", ranked).select(
        *[c for c in work.columns if c != "diagnoses"],
        *[F.get("__dx", F.lit(i))["code"].alias(f"dx_code_{i + 1}") for i in range(4)])
    libraries = _small(_listed(t, "diagnosis").where(F.coalesce(F.col("delete_ind") != "Y", F.lit(False)))
                       .groupBy(F.col("item_id").alias("dx_code_1")).agg(F.min("library_id").alias("dx_library")))
    return out.join(libraries, "dx_code_1", "left")


def lab_service_map(work: DataFrame, t: ClinicalTables) -> DataFrame:
    """Service code of each test at its lab through a live mapping (smallest code on ties)."""
    mapping = _listed(t, "lab_test").select(F.col("item_id").alias("labtest_key"), F.explode("mappings").alias("m"))
    codes = (mapping.where(F.coalesce(flag("m.delete_ind") != "Y", F.lit(False)))
             .groupBy("labtest_key", norm_code("m.order_type").alias("order_type"), norm_code("m.system_id").alias("lab_id"))
             .agg(F.min(norm_code("m.sim_code")).alias("sim_code")))
    return work.join(_small(codes), ["labtest_key", "order_type", "lab_id"], "left")


def bundle_members(t: ClinicalTables) -> DataFrame:
    """group_id, member_id of the practice's bundles; one without members has a NULL member."""
    return _listed(t, "bundle").select(F.col("item_id").alias("group_id"), F.explode_outer("members").alias("m")).select(
        "group_id", norm_id("m").alias("member_id"))


def lab_bundle_lines(mapped: DataFrame, bundles: DataFrame) -> DataFrame:
    """One line per service of a bundle in id order (line_no, max_no), or the code itself as one line.

    ``bundles`` has group_id and member_id; bundles within bundles are opened too, and a code that names both a
    bundle and a service is the bundle.  One left join does all three cases: a plain code finds no bundle and
    stays one line; a bundle finds its services; a bundle without any keeps one empty line (line_no 0), so the
    test is rejected, not lost.
    """
    w = Window.partitionBy("group_id")
    services = expanded_members(bundles).select(
        "group_id", F.col("item_id").alias("__item"), F.row_number().over(w.orderBy("item_id")).alias("__no"),
        F.count("*").over(w).alias("__max"))
    opened = _small(bundles.select("group_id").distinct().join(services, "group_id", "left").withColumnRenamed("group_id", "__group"))
    m = mapped.join(opened, F.col("sim_code") == F.col("__group"), "left")
    is_group = F.col("__group").isNotNull()
    return m.select(
        *mapped.columns, F.col("__group").alias("sim_group_name"),
        F.when(is_group, F.col("__item")).otherwise(F.col("sim_code")).alias("service_item_id"),
        F.when(is_group, F.coalesce("__no", F.lit(0))).otherwise(1).cast("int").alias("line_no"),
        F.when(is_group, F.coalesce("__max", F.lit(0))).otherwise(1).cast("int").alias("max_no"))


def lab_pricing(lines: DataFrame, t: ClinicalTables, p: LabParams) -> DataFrame:
    """Price each line from the configured library's live item in effect on the run date.

    The item must have a CPT code; a blank place of service falls back to the location's.  Several versions in
    effect: the latest effective date wins.
    """
    on = F.lit(p.as_of)
    items = (t.service_item_mstr.where(
        (F.col("service_item_lib_id") == p.lab_library_id.upper()) & (F.col("delete_ind") == "N") & (F.col("eff_date") <= on)
        & (F.coalesce(F.col("exp_date_blank"), F.lit(False)) | (F.col("exp_date") >= on)) & norm_code("cpt4_code_id").isNotNull())
        .select(F.col("service_item_id").alias("__item"), "cpt4_code_id", F.col("description").alias("sim_description"),
                F.when(F.trim("place_of_service") != "", F.col("place_of_service")).alias("__pos"),
                F.col("current_price").cast(PRICE).alias("sim_price"), F.trim("modifier_1").alias("modifier_1"),
                F.trim("modifier_2").alias("modifier_2"), "eff_date"))
    items = latest_per_key(items, "__item", [F.col("eff_date").desc(), F.col("sim_price").desc_nulls_last(),
                                             F.col("cpt4_code_id")]).drop("eff_date")
    places = _small(_listed(t, "location").groupBy(F.col("item_id").alias("location_id")).agg(
        F.min("place_of_service").alias("__loc_pos")))
    priced = lines.join(_small(items), F.col("service_item_id") == F.col("__item"), "left").join(places, "location_id", "left")
    return priced.withColumn("priced", F.col("__item").isNotNull()) \
        .withColumn("place_of_service", F.coalesce("__pos", "__loc_pos")).drop("__item", "__pos", "__loc_pos")


def quarantine_tests(priced: DataFrame) -> DataFrame:
    """Give every line a reason when it cannot be billed and reject all lines of such a test.

    Reasons: 'unmapped_test' (no service code), 'empty_bundle', 'unpriced_service'.
    """
    reason = (F.when(F.col("sim_code").isNull(), "unmapped_test")
              .when(F.col("line_no") == 0, "empty_bundle")
              .when(~F.col("priced"), "unpriced_service"))
    # a test has a handful of lines (a bundle's members), so the window per test is small
    lines = priced.withColumn("line_reason", reason)
    return lines.withColumn("test_reason", F.min("line_reason").over(Window.partitionBy("order_test_id"))) \
        .withColumn("accepted", F.col("test_reason").isNull())


def _service_date_text(c: Column) -> Column:
    return F.date_format(c, "yyyyMMdd")


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Repeatable ids: a procedure id per line, and the test's charge id (the line id for a
    single line, a fresh id for a bundle)."""
    uniq = deterministic_guid(F.col("order_test_id"), F.col("line_no"), F.lit("procedure"))
    charge = F.when(F.col("max_no") == 1, uniq).otherwise(
        deterministic_guid(F.col("order_test_id"), F.lit("bundle")))
    return lines.withColumn("uniq_id", uniq).withColumn("charge_id", charge)


def lab_procedures(lines: DataFrame, p: LabParams) -> DataFrame:
    """One procedure row per accepted line: one unit at the catalogue price, two modifiers."""
    acc = lines.filter("accepted")
    return acc.select("uniq_id", "person_id", "enc_id", "order_test_id", "service_item_id", "cpt4_code_id",
                      "sim_description", "place_of_service", F.lit(1).alias("units"),
                      F.col("sim_price").alias("amount"), "modifier_1", "modifier_2",
                      _service_date_text(F.col("service_day")).alias("service_date"),
                      "dx_code_1", "dx_code_2", "dx_code_3", "dx_code_4", "dx_library", "provider_id",
                      "location_id", "line_no", "service_day")


def _charge_rule(p: LabParams) -> Column:
    waived = (F.col("service_item_id").isin(list(p.clia_waived_codes))
              | (F.col("modifier_1") == p.clia_waived_modifier) | (F.col("modifier_2") == p.clia_waived_modifier))
    return F.col("is_billable") | (F.col("medicare_override") & ~F.col("is_billable") & F.coalesce(waived, F.lit(False)))


def lab_pending_charges(lines: DataFrame, p: LabParams) -> tuple[DataFrame, DataFrame]:
    """Pending charges for billable (or CLIA-waived Medicare) accepted lines, and the encounters to
    flag billable."""
    at = wall_clock(p.as_of)
    chargeable = lines.filter(F.col("accepted") & _charge_rule(p))
    pending = chargeable.select(F.lit(p.practice_id).alias("practice_id"), "enc_id", "uniq_id",
                                F.lit(p.user_id).alias("created_by"), at.alias("create_timestamp"),
                                F.lit(p.user_id).alias("modified_by"), at.alias("modify_timestamp"), "service_day")
    flags = chargeable.select("enc_id", "service_day").distinct().withColumn("billable_ind", F.lit("Y"))
    return pending, flags


def lab_audit_log(lines: DataFrame, p: LabParams) -> DataFrame:
    """The 28-column log row per line; a rejected test's lines carry isError 1 and the reason."""
    desc = F.when(~F.col("accepted"), F.substring(F.concat(F.lit("rejected: "), F.col("test_reason")), 1, 250)) \
        .otherwise(F.lit(DRY_RUN_TEXT if p.dry_run else SUCCESS_TEXT))
    return lines.select(
        "person_id", "enc_id", "labtest_key", "order_type", "lab_id",
        F.col("service_item_id").alias("sim_code"), "dx_code_1", "dx_code_2", "dx_code_3", "dx_code_4",
        "provider_id", "location_id", F.when(F.col("max_no") == 1, F.col("uniq_id")).alias("charge_id"),
        F.when(F.col("accepted"), 0).otherwise(1).alias("isError"),
        F.when(F.col("is_billable"), 1).otherwise(0).alias("isBillable"),
        F.col("payer_id").alias("primary_payer_id"), "sim_group_name", "sim_description", "place_of_service",
        "cpt4_code_id", (F.col("line_no") + 1).cast("int").alias("simNbr"), F.col("max_no").alias("maxNbr"),
        F.coalesce(F.col("sim_price"), F.lit(0).cast(PRICE)).alias("sim_price"), "dx_library",
        F.when(F.col("accepted"), 1).otherwise(0).alias("error_code"), desc.alias("error_desc"), "uniq_id",
        _service_date_text(F.col("service_day")).alias("service_date"), "service_day")


def lab_stamp_tests(lines: DataFrame) -> DataFrame:
    """The charge id stamped on each accepted test (one row per test)."""
    return lines.filter("accepted").groupBy("order_test_id", "service_day").agg(F.min("charge_id").alias("charge_id"))


@dataclasses.dataclass
class LabRun:
    lines: DataFrame
    procedures: DataFrame
    pending: DataFrame
    encounter_flags: DataFrame
    log: DataFrame
    stamps: DataFrame


def lab_lines(t: ClinicalTables, p: LabParams, stamped: DataFrame | None = None) -> DataFrame:
    """Every service line of the run with its checks, ids and context (the shared core of all outputs)."""
    work = lab_service_map(lab_diagnoses(lab_billability(lab_worklist(t, p, stamped), t, p), t), t)
    return with_line_ids(quarantine_tests(lab_pricing(lab_bundle_lines(work, bundle_members(t)), t, p)))


def lab_charges(t: ClinicalTables, p: LabParams, stamped: DataFrame | None = None) -> LabRun:
    """The whole run as change sets; see :func:`write_lab_run` for writing them."""
    lines = lab_lines(t, p, stamped)
    pending, flags = lab_pending_charges(lines, p)
    return LabRun(lines, lab_procedures(lines, p), pending, flags, lab_audit_log(lines, p), lab_stamp_tests(lines))


def run_key(spark, out_dir: str, p: LabParams) -> str:
    """Folder key of the next run over these order days: a committed run keeps its folders, a stopped one is redone."""
    days, number = f"{p.first_day:%Y%m%d}-{p.last_day:%Y%m%d}", 1
    while path_exists(spark, os.path.join(out_dir, "stamps", f"run={days}-{number}", "_SUCCESS")):
        number += 1
    return f"{days}-{number}"


def write_lab_run(run: LabRun, out_dir: str, p: LabParams) -> None:
    """Write the run's tables into its own ``run=<key>`` folders; the stamps go last.

    The stamps folder is the run's commit mark: readers see only runs whose
    stamps exist (:func:`committed`), and later runs, also of the same days, skip
    every stamped test and add folders of their own.  Rerunning a stopped run
    rewrites its folders with the same rows and ids, so no test is billed twice.  A dry run writes only the log;
    logging off writes no log.
    """
    key = f"run={run_key(run.lines.sparkSession, out_dir, p)}"
    run.lines.persist()
    try:
        if p.dry_run or p.log:
            run.log.write.mode("overwrite").parquet(os.path.join(out_dir, "log", key))
        if not p.dry_run:
            run.procedures.write.mode("overwrite").parquet(os.path.join(out_dir, "procedures", key))
            run.pending.write.mode("overwrite").parquet(os.path.join(out_dir, "pending_charges", key))
            run.encounter_flags.write.mode("overwrite").parquet(os.path.join(out_dir, "encounter_billable", key))
            run.stamps.write.mode("overwrite").parquet(os.path.join(out_dir, "stamps", key))
    finally:
        run.lines.unpersist()


def stamped_tests(spark, out_dir: str) -> DataFrame | None:
    """Tests stamped by all committed runs (None before the first run)."""
    path = os.path.join(out_dir, "stamps")
    if not path_exists(spark, path):
        return None
    return spark.read.option("basePath", path).parquet(path).select("order_test_id")


def committed(spark, out_dir: str, table: str) -> DataFrame:
    """Rows of ``table`` written by committed runs only."""
    stamps = spark.read.option("basePath", os.path.join(out_dir, "stamps")).parquet(os.path.join(out_dir, "stamps"))
    rows = spark.read.option("basePath", os.path.join(out_dir, table)).parquet(os.path.join(out_dir, table))
    return rows.join(stamps.select("run").distinct(), "run", "left_semi")


# Entry points: the whole activity span billed in one backfill, priced on its last day.

FIRST_DAY, LAST_DAY = dt.date(2016, 1, 1), dt.date(2018, 12, 31)


def backfill(first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> LabParams:
    return LabParams(as_of=LAST_DAY, lab_library_id="LIB-A", offset=(first - LAST_DAY).days, last_offset=(last - LAST_DAY).days)


def run_lab_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    return lab_worklist(ClinicalTables(spark, base_dir), backfill()).drop("diagnoses")


def run_lab_billability(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    return lab_billability(lab_worklist(t, backfill()), t, backfill()).select(
        "order_test_id", "lab_id", "payer_id", "is_billable", "medicare_override")


def run_lab_diagnoses(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    return lab_diagnoses(lab_worklist(t, backfill()), t).select(
        "order_test_id", "dx_code_1", "dx_code_2", "dx_code_3", "dx_code_4", "dx_library")


def run_lab_service_map(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    return lab_service_map(lab_worklist(t, backfill()), t).select("order_test_id", "labtest_key", "order_type", "lab_id", "sim_code")


def run_lab_bundle_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    return lab_bundle_lines(lab_service_map(lab_worklist(t, backfill()), t), bundle_members(t)).select(
        "order_test_id", "sim_code", "sim_group_name", "service_item_id", "line_no", "max_no")


def run_lab_pricing(spark: SparkSession, base_dir: str) -> DataFrame:
    return lab_lines(ClinicalTables(spark, base_dir), backfill()).select(
        "order_test_id", "line_no", "service_item_id", "cpt4_code_id", "sim_price", "modifier_1", "modifier_2",
        "place_of_service", "priced")


def run_lab_procedures(spark: SparkSession, base_dir: str) -> DataFrame:
    return lab_procedures(lab_lines(ClinicalTables(spark, base_dir), backfill()), backfill())


def run_lab_pending_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    return lab_pending_charges(lab_lines(ClinicalTables(spark, base_dir), backfill()), backfill())[0]


def run_lab_audit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return lab_audit_log(lab_lines(ClinicalTables(spark, base_dir), backfill()), backfill())


def run_lab_stamp_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return lab_stamp_tests(lab_lines(ClinicalTables(spark, base_dir), backfill()))


def bill(t: ClinicalTables, out_dir: str, p: LabParams) -> None:
    """One run over tests that no earlier run has stamped."""
    write_lab_run(lab_charges(t, p, stamped_tests(t.spark, out_dir)), out_dir, p)


def run_lab_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    out_dir = output_dir(spark, "lab_billing", base_dir)
    bill(ClinicalTables(spark, base_dir), out_dir, backfill())
    return committed(spark, out_dir, "procedures")


def run_lab_charges_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bill the first half of the span, then the whole span twice: each test ends up stamped exactly once."""
    out_dir = output_dir(spark, "lab_billing_restart", base_dir)
    t = ClinicalTables(spark, base_dir)
    for p in (backfill(last=FIRST_DAY + (LAST_DAY - FIRST_DAY) / 2), backfill(), backfill()):
        bill(t, out_dir, p)
    return committed(spark, out_dir, "stamps")


LAB_WORKLIST_SQL = f"""
SELECT {q.nid('t.person_id')} AS person_id, {q.nid('t.enc_id')} AS enc_id, {q.nid('t.order_test_id')} AS order_test_id,
       {q.nid('t.order_num')} AS order_num, {q.ncode('t.test_code_id')} AS labtest_key, {q.ncode('t.order_type')} AS order_type,
       {q.ncode('t.lab_id')} AS lab_id, {q.nid('e.rendering_provider_id')} AS provider_id,
       {q.nid('e.location_id')} AS location_id, {q.nid('e.cob1_payer_id')} AS payer_id, CAST(e.enc_timestamp AS DATE) AS service_day
FROM lab_order_tests t JOIN patient_encounter e ON {q.nid('e.enc_id')} = {q.nid('t.enc_id')}
     AND {q.nid('e.person_id')} = {q.nid('t.person_id')}
WHERE {q.nid('t.charge_id')} IS NULL AND t.collection_time IS NOT NULL AND {q.flag('t.delete_ind')} <> 'Y'
  AND coalesce({q.ncode('t.test_code_id')} <> 'NG999125', true)
  AND e.enc_timestamp >= TIMESTAMP '2016-01-01' AND e.enc_timestamp < TIMESTAMP '2019-01-01'
  AND {q.nid('t.person_id')} IN (SELECT {q.nid('person_id')} FROM person)
"""

# Lines of every billed test, without bundles inside bundles (the practice's own bundles hold services only).
LAB_BUNDLE_LINES_SQL = f"""
WITH w AS ({LAB_WORKLIST_SQL}),
x AS (SELECT {q.ncode('item_id')} AS labtest_key, unnest(mappings) AS m FROM master_files WHERE lower(trim(kind)) = 'lab_test'),
c AS (SELECT labtest_key, {q.ncode('m.order_type')} AS order_type, {q.ncode('m.system_id')} AS lab_id,
             min({q.ncode('m.sim_code')}) AS sim_code FROM x WHERE {q.flag('m.delete_ind')} <> 'Y' GROUP BY 1, 2, 3),
m AS (SELECT w.order_test_id, c.sim_code FROM w LEFT JOIN c USING (labtest_key, order_type, lab_id)),
b AS (SELECT DISTINCT {q.nid('item_id')} AS id, {q.nid('s')} AS item
      FROM (SELECT item_id, unnest(members) AS s FROM master_files WHERE lower(trim(kind)) = 'bundle')),
n AS (SELECT id, item, row_number() OVER (PARTITION BY id ORDER BY item) AS no, count(*) OVER (PARTITION BY id) AS most FROM b)
SELECT m.order_test_id, m.sim_code, n.id AS sim_group_name, coalesce(n.item, m.sim_code) AS service_item_id,
       CAST(coalesce(n.no, 1) AS INTEGER) AS line_no, CAST(coalesce(n.most, 1) AS INTEGER) AS max_no
FROM m LEFT JOIN n ON n.id = m.sim_code
"""
