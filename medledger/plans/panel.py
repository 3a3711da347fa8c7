"""Primary-care panel transfer.

Move an exact share of one provider's current primary-care panel to another
provider (or, per patient, to the provider they last saw), keeping the full
assignment history: selected rows are closed on the run date, one successor
row is opened per moved patient, and the patients' primary-care fields are
updated.  The job returns change sets; writing them is a separate step, and
every id it creates is derived from the business key so a rerun on the same
input writes the same rows.

Selection order follows the rules: the percentage is taken first, then the
visit filters drop rows (so fewer rows than the percentage may move).
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.dates import wall_clock
from medledger.functions.text import norm_id
from medledger.operators.codes import match_codes
from medledger.operators.ids import deterministic_guid
from medledger.operators.sampling import take_percent
from medledger.operators.tables import cut_lineage, publish, publish_counted, update_from
from medledger.plans import sqltext as q
from medledger.session import output_dir
from medledger.sources.tables import ClinicalTables

LOG = logging.getLogger(__name__)

# Primary-care office-visit service codes (SQL LIKE pattern).
PRIMARY_VISIT_PATTERN = "99[23][01]_%"
PRIMARY_CARE_ROLE = 6
PROVIDER_NAME_WIDTH = 30


@dataclasses.dataclass(frozen=True)
class TransferParams:
    old_provider: str | None  # None: every provider
    new_provider: str | None
    percent: float = 100
    date_stop: dt.date | None = None
    location: str | None = None
    keep_unassigned: bool = False
    as_of: dt.date = dt.date(2018, 6, 30)
    reason: str = "PANEL TRANSFER"
    new_provider_name: str | None = None
    user_id: int = 1
    visit_lookback_years: int = 2

    @property
    def as_of_text(self) -> str:
        return self.as_of.strftime("%Y%m%d")


def current_rows(t: ClinicalTables) -> DataFrame:
    """Current primary-care rows (blank end date, role 6)."""
    return t.patient_provider.filter(F.col("is_current"))


def busiest_providers(t: ClinicalTables, n: int = 2) -> list[str]:
    """The ``n`` providers with the most current rows (ties: smallest id); a top-n of a small aggregate."""
    counts = current_rows(t).groupBy("provider_id").count()
    top = counts.orderBy(F.col("count").desc(), F.col("provider_id").asc_nulls_last()).limit(n).collect()
    return [r["provider_id"] for r in top]


def panel_candidates(t: ClinicalTables, p: TransferParams) -> DataFrame:
    """Exactly ``ceil(n * percent / 100)`` of the old provider's current rows (not the new provider's)."""
    eligible = current_rows(t)
    if p.old_provider is not None:
        eligible = eligible.filter(F.col("provider_id") == p.old_provider)
    if p.new_provider is not None:
        eligible = eligible.filter(F.col("provider_id") != p.new_provider)
    return take_percent(eligible, p.percent, "pat_provider_id")


def last_primary_visit(t: ClinicalTables, as_of: dt.date = dt.date(2018, 6, 30), years: int = 2) -> DataFrame:
    """Each person's latest primary-care visit in the look-back, with the encounter's location.

    Latest by encounter time, then service date, then smallest location.  Two
    aggregations, one upon the other (never a window over a person's rows), so
    a very busy patient is reduced map-side.
    """
    since = F.add_months(F.lit(as_of), -12 * years)
    visits = (t.dated("charges", "begin_date_of_service", since).filter(F.col("link_id").isNull() & match_codes("service_item_id", [PRIMARY_VISIT_PATTERN])
                               & (F.col("service_date") >= since))
              .select("person_id", "service_date", F.col("source_id").alias("enc_id")))
    enc = t.patient_encounter.select("enc_id", "enc_timestamp", "location_id")
    places = visits.join(enc, "enc_id").groupBy("person_id", "enc_timestamp", "service_date").agg(
        F.min("location_id").alias("location_id"))
    latest = places.groupBy("person_id").agg(F.max(F.struct("enc_timestamp", "service_date", "location_id")).alias("m"))
    return latest.select("person_id", F.col("m.service_date").alias("last_visit_date"), "m.location_id")


def panel_filter(rows: DataFrame, visits: DataFrame, p: TransferParams) -> DataFrame:
    """Rows whose patient has a primary-care visit after ``date_stop`` (and, if set, at ``location``)."""
    out = rows.join(visits, "person_id")
    if p.date_stop is not None:
        out = out.filter(F.col("last_visit_date") > F.lit(p.date_stop))
    if p.location is not None:
        out = out.filter(F.col("location_id").isNull() | (F.col("location_id") == p.location))
    return out


def resolve_provider(selected: DataFrame, p: TransferParams, last_seen: DataFrame | None = None,
                     providers: DataFrame | None = None, practice_types: DataFrame | None = None,
                     licenses: DataFrame | None = None) -> DataFrame:
    """New provider per selected person: the given one, else the last-seen provider when that one
    is flagged primary care, not deleted, licensed and not the old provider.

    Fallback inputs: ``last_seen`` (person_id, last_provider_id), ``providers``
    (provider_id, description, delete_ind), ``practice_types`` (provider_id,
    provider_type_provider6_ind) and ``licenses`` (limit_value: a licensed
    provider id).  Persons with no provider get NULL.
    """
    people = selected.select("person_id").distinct()
    if p.new_provider is not None:
        if providers is not None and providers.where(norm_id("provider_id") == p.new_provider).isEmpty():
            raise ValueError(f"unknown provider: {p.new_provider}")
        given = people.select("person_id", F.lit(p.new_provider).alias("new_provider_id"),
                              F.lit("given").alias("source"))
        if p.new_provider_name is not None or providers is None:
            return given.withColumn("new_provider_name", F.lit(p.new_provider_name).cast("string"))
        names = (providers.select(norm_id("provider_id").alias("new_provider_id"), "description")
                 .filter(F.col("new_provider_id") == p.new_provider)
                 .groupBy("new_provider_id").agg(F.min("description").alias("new_provider_name")))
        return given.join(names, "new_provider_id", "left")
    if last_seen is None or providers is None or practice_types is None or licenses is None:
        return people.select("person_id", F.lit(None).cast("string").alias("new_provider_id"),
                             F.lit(None).cast("string").alias("source"),
                             F.lit(None).cast("string").alias("new_provider_name"))
    pm = providers.select(norm_id("provider_id").alias("pid"), "description",
                          F.upper(F.trim("delete_ind")).alias("del"))
    pm = pm.filter(F.coalesce(F.col("del") != "Y", F.lit(False))).groupBy("pid") \
        .agg(F.min("description").alias("description"))
    pt = practice_types.filter(F.upper(F.trim("provider_type_provider6_ind")) == "Y") \
        .select(norm_id("provider_id").alias("pid")).distinct()
    lic = licenses.select(norm_id("limit_value").alias("pid")).distinct()
    ok = (pm.join(pt, "pid", "left_semi").join(lic, "pid", "left_semi")
          .filter(F.col("pid") != p.old_provider if p.old_provider else F.lit(True)).withColumn("__ok", F.lit(True)))
    ls = last_seen.select(norm_id("person_id").alias("person_id"), norm_id("last_provider_id").alias("pid"))
    ls = ls.groupBy("person_id").agg(F.min("pid").alias("pid"))
    cand = people.join(ls, "person_id", "left").join(ok, "pid", "left")
    found = F.coalesce(F.col("__ok"), F.lit(False))
    return cand.select("person_id", F.when(found, F.col("pid")).alias("new_provider_id"),
                       F.when(found, F.lit("last_seen")).alias("source"),
                       F.when(found, F.col("description")).alias("new_provider_name"))


HISTORY_COLUMNS = ["pat_provider_id", "practice_id", "person_id", "provider_id", "reason_exp_id", "eff_date",
                   "exp_date", "ud_pat_prov_nbr", "created_by", "create_timestamp", "modified_by",
                   "modify_timestamp"]


def panel_history(t: ClinicalTables, selected: DataFrame, assignments: DataFrame, p: TransferParams) -> DataFrame:
    """The whole new history: selected rows closed on ``as_of``, one new current row per assigned person.

    Adds ``change`` ('closed', 'opened' or NULL for untouched rows).
    """
    at = wall_clock(p.as_of)
    hist = t.patient_provider.select(*HISTORY_COLUMNS)
    sel = selected.select("pat_provider_id").distinct().withColumn("__sel", F.lit(True))
    marked = hist.join(sel, "pat_provider_id", "left")
    is_sel = F.coalesce(F.col("__sel"), F.lit(False))
    closed = marked.select(*[
        F.when(is_sel, F.lit(p.as_of_text)).otherwise(F.col(c)).alias(c) if c == "exp_date" else
        F.when(is_sel, F.lit(p.reason)).otherwise(F.col(c)).alias(c) if c == "reason_exp_id" else
        F.when(is_sel, F.lit(p.user_id)).otherwise(F.col(c)).alias(c) if c == "modified_by" else
        F.when(is_sel, at).otherwise(F.col(c)).alias(c) if c == "modify_timestamp" else F.col(c)
        for c in HISTORY_COLUMNS], F.when(is_sel, F.lit("closed")).alias("change"))
    practice = selected.select("pat_provider_id", "person_id") \
        .join(hist.select("pat_provider_id", "practice_id"), "pat_provider_id") \
        .groupBy("person_id").agg(F.min("practice_id").alias("practice_id"))
    assigned = assignments.filter(F.col("new_provider_id").isNotNull()).join(practice, "person_id", "left")
    opened = assigned.select(
        deterministic_guid(F.col("person_id"), F.col("new_provider_id"), F.lit(p.as_of_text), F.lit("panel"))
        .alias("pat_provider_id"),
        "practice_id", "person_id", F.col("new_provider_id").alias("provider_id"),
        F.lit(None).cast("string").alias("reason_exp_id"), F.lit(p.as_of_text).alias("eff_date"),
        F.lit("").alias("exp_date"), F.lit(PRIMARY_CARE_ROLE).alias("ud_pat_prov_nbr"),
        F.lit(p.user_id).alias("created_by"), at.alias("create_timestamp"), F.lit(p.user_id).alias("modified_by"),
        F.lit(None).cast("timestamp_ntz").alias("modify_timestamp"), F.lit("opened").alias("change"))
    return closed.unionByName(opened)


def keep_unassigned(history: DataFrame, p: TransferParams) -> DataFrame:
    """Reopen this run's closed rows of persons left with no current primary-care row.

    The end date is cleared and the reason removed; ``change`` becomes 'reopened'.
    """
    current = history.filter((F.trim("exp_date") == "") & (F.col("ud_pat_prov_nbr") == PRIMARY_CARE_ROLE)) \
        .select("person_id").distinct().withColumn("__cur", F.lit(True))
    h = history.join(current, "person_id", "left")
    reopen = (F.col("change") == "closed") & F.col("__cur").isNull()
    out = [F.when(reopen, F.lit("")).otherwise(F.col("exp_date")).alias("exp_date") if c == "exp_date" else
           F.when(reopen, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) if c == "reason_exp_id" else
           F.col(c) for c in HISTORY_COLUMNS]
    return h.select(*out, F.when(reopen, F.lit("reopened")).otherwise(F.col("change")).alias("change"))


def person_pcp_update(t: ClinicalTables, assignments: DataFrame, p: TransferParams) -> DataFrame:
    """Every person row; transferred persons get the new provider, its name (cut to 30) and audit columns.

    Adds ``updated`` (true for changed rows).  person_id stays as stored.
    """
    raw = t.raw("person").withColumn("__key", norm_id("person_id"))
    updates = assignments.filter(F.col("new_provider_id").isNotNull()) \
        .select(F.col("person_id").alias("__key"), "new_provider_id", "new_provider_name")
    at = wall_clock(p.as_of)
    out = update_from(raw, updates, "__key", {
        "primarycare_prov_id": F.col("new_provider_id"),
        "primarycare_prov_name": F.substring("new_provider_name", 1, PROVIDER_NAME_WIDTH),
        "modified_by": F.lit(p.user_id).cast("int"),
        "modify_timestamp": at,
    })
    return out.drop("__key").withColumnRenamed("__matched", "updated")


@dataclasses.dataclass
class TransferResult:
    history: DataFrame
    persons: DataFrame
    selected: DataFrame


def panel_transfer(t: ClinicalTables, p: TransferParams, last_seen: DataFrame | None = None,
                   providers: DataFrame | None = None, practice_types: DataFrame | None = None,
                   licenses: DataFrame | None = None, as_of_visits: dt.date | None = None) -> TransferResult:
    """The whole transfer as change sets (nothing is written here)."""
    cands = panel_candidates(t, p)
    visits = last_primary_visit(t, as_of_visits or p.as_of, p.visit_lookback_years)
    # the moved rows and their new providers are read by every change set: saved once
    selected = cut_lineage(panel_filter(cands, visits, p))
    assignments = cut_lineage(resolve_provider(selected, p, last_seen, providers, practice_types, licenses))
    history = panel_history(t, selected, assignments, p)
    if p.keep_unassigned:
        history = keep_unassigned(history, p)
    persons = person_pcp_update(t, assignments, p)
    return TransferResult(history, persons, selected)


def write_transfer(result: TransferResult, history_dir: str, person_dir: str) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Write the new history and person tables to new locations (inputs are never changed in place).

    Returns both with the number of rows that each kind of change touched, counted while the tables are written.
    """
    changes = {name: F.count_if(F.col("change") == name) for name in ("closed", "opened", "reopened")}
    hist, counts = publish_counted(result.history, history_dir, changes, without=["change"])
    persons, updated = publish_counted(result.persons, person_dir, {"person_updated": F.count_if("updated")}, without=["updated"])
    counts = {**counts, **updated}
    LOG.info("panel transfer: %s", counts)
    return hist, persons, counts


def provider_panel_sizes(t: ClinicalTables) -> DataFrame:
    """Per provider: current rows, distinct patients, and patients with more than one current row."""
    cur = current_rows(t).select("provider_id", "person_id")
    per_person = cur.groupBy("person_id").agg((F.count(F.lit(1)) > 1).alias("multi"))
    return cur.join(per_person, "person_id").groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("current_rows"), F.countDistinct("person_id").alias("patients"),
        F.countDistinct(F.when(F.col("multi"), F.col("person_id"))).alias("multi_current"))


def unassigned_patients(t: ClinicalTables) -> DataFrame:
    """Persons with no current primary-care row, and whether they have any history row."""
    pp = t.patient_provider.groupBy("person_id").agg(F.max("is_current").alias("cur"))
    people = t.person.select("person_id")
    joined = people.join(pp, "person_id", "left")
    return joined.filter(~F.coalesce(F.col("cur"), F.lit(False))) \
        .select("person_id", F.col("cur").isNotNull().alias("has_history"))


# Entry points with the documented defaults: the old provider holds the most
# current rows, the new one the second most; run date 2018-06-30.

def default_params(t: ClinicalTables, percent: float = 100, date_stop: dt.date | None = dt.date(2017, 12, 31),
                   **kw) -> TransferParams:
    old, new = (busiest_providers(t) + [None, None])[:2]
    return TransferParams(old_provider=old, new_provider=new, percent=percent, date_stop=date_stop,
                          new_provider_name=kw.pop("new_provider_name",
                                                   "Transferred Provider Name For Panel Moves"), **kw)


def run_panel_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    return panel_candidates(t, default_params(t, percent=25)).select("pat_provider_id", "person_id", "provider_id")


def run_last_primary_visit(spark: SparkSession, base_dir: str) -> DataFrame:
    return last_primary_visit(ClinicalTables(spark, base_dir))


def run_panel_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    p = default_params(t)
    return panel_filter(panel_candidates(t, p), last_primary_visit(t, p.as_of), p) \
        .select("pat_provider_id", "person_id", "last_visit_date", "location_id")


def _transfer(spark: SparkSession, base_dir: str, **kw) -> TransferResult:
    t = ClinicalTables(spark, base_dir)
    return panel_transfer(t, default_params(t, **kw))


def run_panel_history(spark: SparkSession, base_dir: str) -> DataFrame:
    result = _transfer(spark, base_dir)
    hist, *_ = write_transfer(result, output_dir(spark, "patient_provider_history", base_dir),
                             output_dir(spark, "person_after_transfer", base_dir))
    return hist.select("pat_provider_id", "person_id", "provider_id", "eff_date", "exp_date", "reason_exp_id",
                       "ud_pat_prov_nbr")


def provider_lists(t: ClinicalTables) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Last-seen providers, provider names, practice types and licensed providers, for :func:`resolve_provider`."""
    seen = t.patient_records.select("person_id", "last_provider_id")
    providers = t.master_files.where("kind = 'provider'").withColumnRenamed("item_id", "provider_id")
    licensed = providers.where(F.size("licences") > 0).select(F.col("provider_id").alias("limit_value"))
    return seen, providers, providers, licensed


def run_panel_transfer_every_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients of every provider move to the primary-care provider they last saw."""
    t = ClinicalTables(spark, base_dir)
    result = panel_transfer(t, TransferParams(old_provider=None, new_provider=None), *provider_lists(t))
    hist, *_ = write_transfer(result, output_dir(spark, "patient_provider_history_all", base_dir),
                             output_dir(spark, "person_after_transfer_all", base_dir))
    return hist.select("pat_provider_id", "person_id", "provider_id", "eff_date", "exp_date", "reason_exp_id",
                       "ud_pat_prov_nbr")


def run_person_pcp_update(spark: SparkSession, base_dir: str) -> DataFrame:
    result = _transfer(spark, base_dir)
    persons = publish(result.persons.drop("updated"), output_dir(spark, "person_after_transfer", base_dir))
    return persons.select("person_id", "primarycare_prov_id", "primarycare_prov_name", "modified_by",
                          "modify_timestamp")


def run_panel_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _counted(spark, base_dir, _transfer(spark, base_dir)).filter(F.col("action") != "reopened")


def _counted(spark: SparkSession, base_dir: str, result: TransferResult) -> DataFrame:
    *_, counts = write_transfer(result, output_dir(spark, "counted_transfer_history", base_dir),
                                output_dir(spark, "counted_transfer_person", base_dir))
    return spark.createDataFrame(list(counts.items()), "action string, row_count long")


def last_seen_params(t: ClinicalTables, **kw) -> TransferParams:
    """The default transfer without a new provider: each patient moves to the one they last saw."""
    return dataclasses.replace(default_params(t, new_provider_name=None, **kw), new_provider=None)


def run_resolve_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    p = last_seen_params(t)
    selected = panel_filter(panel_candidates(t, p), last_primary_visit(t, p.as_of), p)
    return resolve_provider(selected, p, *provider_lists(t))


def run_keep_unassigned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows touched by a transfer that puts patients without a new provider back on their old one's panel."""
    t = ClinicalTables(spark, base_dir)
    return _counted(spark, base_dir, panel_transfer(t, last_seen_params(t, keep_unassigned=True), *provider_lists(t)))


def run_panel_transfer(spark: SparkSession, base_dir: str) -> DataFrame:
    result = _transfer(spark, base_dir, percent=25)
    hist, *_ = write_transfer(result, output_dir(spark, "panel_transfer_history", base_dir),
                             output_dir(spark, "panel_transfer_person", base_dir))
    return hist


def run_provider_panel_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return provider_panel_sizes(ClinicalTables(spark, base_dir))


def run_unassigned_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return unassigned_patients(ClinicalTables(spark, base_dir))


# ---------------------------------------------------------------------------
# The same results restated in DuckDB SQL over the raw tables (default parameters).

_CURRENT_SQL = f"""
SELECT {q.nid('pat_provider_id')} AS pat_provider_id, {q.nid('person_id')} AS person_id,
       {q.nid('provider_id')} AS provider_id
FROM patient_provider WHERE trim(exp_date) = '' AND ud_pat_prov_nbr = 6
"""

_TOP_SQL = f"""
SELECT provider_id, row_number() OVER (ORDER BY count(*) DESC, provider_id ASC NULLS LAST) AS rk
FROM ({_CURRENT_SQL}) GROUP BY provider_id
"""

LAST_PRIMARY_VISIT_SQL = f"""
WITH v AS (SELECT {q.nid('c.person_id')} AS person_id, {q.d8('c.begin_date_of_service')} AS d, e.enc_timestamp,
                  {q.nid('e.location_id')} AS location_id
           FROM charges c JOIN patient_encounter e ON {q.nid('e.enc_id')} = {q.nid('c.source_id')}
           WHERE {q.nid('c.link_id')} IS NULL AND regexp_matches({q.nid('c.service_item_id')}, '^99[23][01].')
             AND {q.d8('c.begin_date_of_service')} >= DATE '2016-06-30'),
r AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY enc_timestamp DESC, d DESC,
                                   location_id ASC NULLS LAST) AS rn FROM v)
SELECT person_id, d AS last_visit_date, location_id FROM r WHERE rn = 1
"""

PANEL_FILTER_SQL = f"""
WITH cur AS ({_CURRENT_SQL}), top AS ({_TOP_SQL}),
rows AS (SELECT * FROM cur WHERE provider_id = (SELECT provider_id FROM top WHERE rk = 1)
           AND provider_id IS DISTINCT FROM (SELECT provider_id FROM top WHERE rk = 2)),
v AS ({LAST_PRIMARY_VISIT_SQL})
SELECT rows.pat_provider_id, rows.person_id, v.last_visit_date, v.location_id
FROM rows JOIN v ON v.person_id = rows.person_id WHERE v.last_visit_date > DATE '2017-12-31'
"""

_SELECTED_SQL = f"SELECT * FROM ({PANEL_FILTER_SQL})"

PANEL_HISTORY_SQL = f"""
WITH sel AS ({_SELECTED_SQL}), top AS ({_TOP_SQL}),
h AS (SELECT {q.nid('pat_provider_id')} AS pat_provider_id, {q.nid('person_id')} AS person_id,
             {q.nid('provider_id')} AS provider_id, eff_date, exp_date, reason_exp_id, ud_pat_prov_nbr
      FROM patient_provider),
new AS (SELECT DISTINCT person_id FROM sel)
SELECT h.pat_provider_id, h.person_id, h.provider_id, h.eff_date,
       CASE WHEN h.pat_provider_id IN (SELECT pat_provider_id FROM sel) THEN '20180630' ELSE h.exp_date END AS exp_date,
       CASE WHEN h.pat_provider_id IN (SELECT pat_provider_id FROM sel) THEN 'PANEL TRANSFER' ELSE h.reason_exp_id END
         AS reason_exp_id,
       h.ud_pat_prov_nbr
FROM h
UNION ALL
SELECT substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-' || substr(x, 13, 4) || '-' || substr(x, 17, 4) || '-'
       || substr(x, 21, 12) AS pat_provider_id, person_id, provider_id,
       '20180630' AS eff_date, '' AS exp_date, NULL AS reason_exp_id, 6 AS ud_pat_prov_nbr
FROM (SELECT person_id, (SELECT provider_id FROM top WHERE rk = 2) AS provider_id,
             upper(md5(person_id || chr(1) || (SELECT provider_id FROM top WHERE rk = 2) || chr(1) || '20180630'
                       || chr(1) || 'panel')) AS x
      FROM new)
"""

PERSON_PCP_UPDATE_SQL = f"""
WITH sel AS ({_SELECTED_SQL}), top AS ({_TOP_SQL})
SELECT p.person_id,
       CASE WHEN {q.nid('p.person_id')} IN (SELECT person_id FROM sel) THEN (SELECT provider_id FROM top WHERE rk = 2)
            ELSE p.primarycare_prov_id END AS primarycare_prov_id,
       CASE WHEN {q.nid('p.person_id')} IN (SELECT person_id FROM sel) THEN left('Transferred Provider Name For Panel Moves', 30)
            ELSE p.primarycare_prov_name END AS primarycare_prov_name,
       CAST(CASE WHEN {q.nid('p.person_id')} IN (SELECT person_id FROM sel) THEN 1 ELSE p.modified_by END AS INTEGER)
         AS modified_by,
       CASE WHEN {q.nid('p.person_id')} IN (SELECT person_id FROM sel) THEN TIMESTAMP '2018-06-30 00:00:00'
            ELSE p.modify_timestamp END AS modify_timestamp
FROM person p
"""

PANEL_CHANGE_COUNTS_SQL = f"""
WITH sel AS ({_SELECTED_SQL})
SELECT 'closed' AS action, CAST(count(*) AS BIGINT) AS row_count FROM sel
UNION ALL SELECT 'opened', CAST(count(DISTINCT person_id) AS BIGINT) FROM sel
UNION ALL SELECT 'person_updated', CAST(count(*) AS BIGINT) FROM person
  WHERE {q.nid('person_id')} IN (SELECT person_id FROM sel)
"""

PROVIDER_PANEL_SIZES_SQL = f"""
WITH cur AS ({_CURRENT_SQL}),
pp AS (SELECT person_id, count(*) > 1 AS multi FROM cur GROUP BY person_id)
SELECT cur.provider_id, count(*) AS current_rows, count(DISTINCT cur.person_id) AS patients,
       count(DISTINCT CASE WHEN pp.multi THEN cur.person_id END) AS multi_current
FROM cur JOIN pp ON pp.person_id = cur.person_id GROUP BY cur.provider_id
"""

UNASSIGNED_PATIENTS_SQL = f"""
WITH cur AS ({_CURRENT_SQL}),
allrows AS (SELECT DISTINCT {q.nid('person_id')} AS person_id FROM patient_provider)
SELECT {q.nid('p.person_id')} AS person_id,
       {q.nid('p.person_id')} IN (SELECT person_id FROM allrows WHERE person_id IS NOT NULL) AS has_history
FROM person p
WHERE {q.nid('p.person_id')} NOT IN (SELECT person_id FROM cur WHERE person_id IS NOT NULL)
"""
