"""Charge feed jobs: normalisation, quarantine, de-duplication, summaries and pricing.

The charge table is the largest fact table and its feed re-sends about one
row in a hundred.  Every summary here de-duplicates first with a partial
aggregation (copies collapse map-side before the shuffle), and every join
with the fixed-size catalogue is a checked broadcast, so the hot service
item holding a tenth of all rows never concentrates in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from medledger.functions.dates import d8_blank, month_start, parse_d8
from medledger.functions.text import flag, norm_id
from medledger.operators.joins import bounded_broadcast, left_join_nonnull
from medledger.operators.quarantine import mark_repeats, with_reason
from medledger.operators.tables import publish
from medledger.plans import sqltext as q
from medledger.session import output_dir
from medledger.sources.tables import ClinicalTables

CATALOGUE_ROWS = 100_000
LATE_POSTING_DAYS = 60
NORMALIZED_CHARGE_COLUMNS = [
    "charge_id", "person_id", "source_id", "service_date", "service_date_blank", "service_item_id", "amt",
    "link_id", "emr_uniq_id", "icd9cm_code_id", "icd9cm_code_id_2", "icd9cm_code_id_3", "icd9cm_code_id_4",
    "create_timestamp"]


def load_normalized_charges(t: ClinicalTables) -> DataFrame:
    """The charge feed read with its declared schema, keys, codes and dates normalised."""
    return t.charges.select(*NORMALIZED_CHARGE_COLUMNS)


def distinct_charges(t: ClinicalTables) -> DataFrame:
    """Charge rows with feed re-sends removed (all columns compared as stored)."""
    return t.raw("charges").distinct()


def _distinct_dated(t: ClinicalTables, *columns: str) -> DataFrame:
    """``service_date`` and the given stored columns of each distinct charge row with a valid date.

    Rows are told apart by a hash of all their columns, so only the needed ones are shuffled.
    """
    raw = t.raw("charges")
    row = F.xxhash64(*raw.columns, *[F.col(c).isNull() for c in raw.columns])
    rows = raw.select(row.alias("row_hash"), "charge_id", "begin_date_of_service", *columns).distinct()
    return rows.select(parse_d8("begin_date_of_service").alias("service_date"), *columns) \
        .filter(F.col("service_date").isNotNull())


def quarantine_charges(t: ClinicalTables) -> DataFrame:
    """Every charge row with ``status`` and the first failed check as ``reason``.

    Checks in order: a repeated copy of an identical row, a bad service date,
    no encounter, an unknown service item.  Accepted plus rejected rows equal
    the input.
    """
    raw = mark_repeats(t.raw("charges"))
    rows = raw.select(*[F.col(c) for c in raw.columns],
                      norm_id("charge_id").alias("n_charge_id"), norm_id("source_id").alias("n_source_id"),
                      norm_id("service_item_id").alias("n_service_item_id"),
                      parse_d8("begin_date_of_service").alias("n_service_date"))
    encounters = t.patient_encounter.select(F.col("enc_id").alias("__enc")).filter(F.col("__enc").isNotNull()) \
        .distinct()
    items = bounded_broadcast(t.service_item_mstr.select(F.col("service_item_id").alias("__item"))
                              .filter(F.col("__item").isNotNull()).distinct(), CATALOGUE_ROWS)
    joined = left_join_nonnull(rows, encounters, "n_source_id", "__enc") \
        .join(items, F.col("n_service_item_id") == F.col("__item"), "left")
    checked = with_reason(joined, [
        ("repeated_row", F.col("repeated")),
        ("bad_service_date", F.col("n_service_date").isNull()),
        ("no_encounter", F.col("__enc").isNull()),
        ("unknown_service", F.col("__item").isNull()),
    ])
    return checked.drop("__enc", "__item", "repeated")


def monthly_charge_summary(t: ClinicalTables) -> DataFrame:
    """Per service month and item: lines, patients, gross charges (NULL when the item's month has
    only reversals), reversals and net."""
    ch = _distinct_dated(t, "person_id", "service_item_id", "amt").select(
        "service_date", "amt", *[norm_id(c).alias(c) for c in ("person_id", "service_item_id")])
    return ch.groupBy(month_start("service_date").alias("month"), "service_item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("person_id").alias("patients"),
        F.sum(F.when(F.col("amt") >= 0, F.col("amt"))).alias("gross"),
        F.count(F.when(F.col("amt") < 0, F.lit(1))).alias("reversals"),
        F.sum("amt").alias("net"))


def late_charge_posting(t: ClinicalTables, late_days: int = LATE_POSTING_DAYS) -> DataFrame:
    """Per service month: lines, lines posted over ``late_days`` late, longest and median lag.

    The median is exact (the lower middle value): lags are counted per month
    and lag value first, so the ordered window that finds the middle runs over
    at most one row per distinct lag, never over the charge rows.
    """
    ch = _distinct_dated(t, "create_timestamp").select(
        month_start("service_date").alias("month"),
        F.datediff(F.to_date("create_timestamp"), F.col("service_date")).alias("lag"))
    per_lag = ch.groupBy("month", "lag").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("month")
    ranked = per_lag.select("*", F.sum("n").over(w.orderBy("lag").rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)).alias("upto"),
                            F.sum("n").over(w).alias("total"))
    middle = F.floor((F.col("total") + 1) / 2)
    return ranked.groupBy("month").agg(
        F.sum("n").cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("lag") > late_days, F.col("n"))), F.lit(0)).cast("long").alias("late_lines"),
        F.max("lag").cast("int").alias("max_lag"),
        F.min(F.when(F.col("upto") >= middle, F.col("lag"))).cast("int").alias("median_lag"))


def charge_amount_quantiles(t: ClinicalTables, accuracy: int = 10_000) -> DataFrame:
    """Per item: exact line count and approximate median and 90th percentile of amounts.

    ``percentile_approx`` merges per-partition summaries, so a hot item is
    summarised without gathering its rows; each answer is an actual amount
    whose rank is within ``lines / accuracy`` of the exact rank.
    """
    ch = t.charges.filter(F.col("amt") >= 0)
    return ch.groupBy("service_item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("amt", [0.5, 0.9], accuracy).alias("p")) \
        .select("service_item_id", "lines", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


def charge_encounter_enrichment(t: ClinicalTables) -> DataFrame:
    """Every charge line with its encounter's date, location, rendering provider and payer."""
    enc = t.patient_encounter.select(F.col("enc_id").alias("__enc"), "enc_date", "location_id",
                                     "rendering_provider_id", "cob1_payer_id")
    ch = t.charges.select("charge_id", "person_id", "service_item_id", "amt", "source_id")
    joined = left_join_nonnull(ch, enc, "source_id", "__enc")
    return joined.select("charge_id", "person_id", "service_item_id", "amt", "enc_date", "location_id",
                         "rendering_provider_id", "cob1_payer_id")


def catalogue_versions(t: ClinicalTables) -> DataFrame:
    """Live catalogue versions per item as one small array each (for a broadcast lookup)."""
    raw = t.raw("service_item_mstr")
    versions = raw.select(
        norm_id("service_item_id").alias("service_item_id"),
        F.struct(parse_d8("eff_date").alias("eff"), d8_blank("exp_date").alias("open"),
                 parse_d8("exp_date").alias("exp"), F.col("current_price").alias("price"),
                 F.col("cpt4_code_id"), F.col("department")).alias("v"),
        flag("delete_ind").alias("del"))
    live = versions.filter(F.coalesce(F.col("del") != "Y", F.lit(True)) & F.col("v.eff").isNotNull())
    return live.groupBy("service_item_id").agg(F.collect_list("v").alias("versions"))


def price_on_service_date(t: ClinicalTables) -> DataFrame:
    """Catalogue price, CPT code and department in effect on each charge's service date.

    The catalogue is folded to one array of versions per item and broadcast
    (its size is checked), so the lookup is a map-side join followed by an
    array filter: no shuffle of the charge table.  Several versions in effect:
    the latest ``eff_date`` wins.
    """
    cat = bounded_broadcast(catalogue_versions(t), CATALOGUE_ROWS)
    ch = t.charges.select("charge_id", "service_date", "service_item_id")
    joined = ch.join(cat, "service_item_id", "left")
    d = F.col("service_date")
    in_force = F.filter("versions", lambda v: (v["eff"] <= d) & (F.coalesce(v["open"], F.lit(False))
                                                                 | (v["exp"] >= d)))
    chosen = F.when(d.isNotNull(), F.array_max(F.transform(in_force, lambda v: F.struct(
        v["eff"].alias("eff"), v["open"].alias("open"), v["exp"].alias("exp"), v["price"].alias("price"),
        v["cpt4_code_id"].alias("cpt4_code_id"), v["department"].alias("department")))))
    return joined.select("charge_id", "service_date", "service_item_id", chosen.alias("c")).select(
        "charge_id", "service_date", "service_item_id", F.col("c.price").alias("price"),
        F.col("c.cpt4_code_id").alias("cpt4_code_id"), F.col("c.department").alias("department"))


def run_load_normalized_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    out = load_normalized_charges(ClinicalTables(spark, base_dir))
    return publish(out, output_dir(spark, "charges_normalized", base_dir))


def run_quarantine_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    checked = quarantine_charges(ClinicalTables(spark, base_dir))
    table = publish(checked.drop("n_charge_id", "n_source_id", "n_service_item_id", "n_service_date")
                    .withColumn("charge_key", F.col("charge_id")),
                    output_dir(spark, "charges_quarantine", base_dir), partition_by=["status"])
    return table.select(norm_id("charge_key").alias("charge_id"), "status", "reason")


def run_distinct_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_charges(ClinicalTables(spark, base_dir)).select("charge_id", "begin_date_of_service", "amt")


def run_monthly_charge_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_charge_summary(ClinicalTables(spark, base_dir))


def run_late_charge_posting(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_charge_posting(ClinicalTables(spark, base_dir))


def run_charge_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return charge_amount_quantiles(ClinicalTables(spark, base_dir))


def run_charge_encounter_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    return charge_encounter_enrichment(ClinicalTables(spark, base_dir))


def run_price_on_service_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_on_service_date(ClinicalTables(spark, base_dir))


# ---------------------------------------------------------------------------
# The same results restated in DuckDB SQL over the raw tables.

LOAD_NORMALIZED_CHARGES_SQL = f"""
SELECT {q.nid('charge_id')} AS charge_id, {q.nid('person_id')} AS person_id, {q.nid('source_id')} AS source_id,
       {q.d8('begin_date_of_service')} AS service_date, trim(begin_date_of_service) = '' AS service_date_blank,
       {q.nid('service_item_id')} AS service_item_id, amt, {q.nid('link_id')} AS link_id,
       {q.nid('emr_uniq_id')} AS emr_uniq_id, {q.ncode('icd9cm_code_id')} AS icd9cm_code_id,
       {q.ncode('icd9cm_code_id_2')} AS icd9cm_code_id_2, {q.ncode('icd9cm_code_id_3')} AS icd9cm_code_id_3,
       {q.ncode('icd9cm_code_id_4')} AS icd9cm_code_id_4, create_timestamp
FROM charges
"""

QUARANTINE_CHARGES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY charge_id, person_id, source_id, begin_date_of_service,
                     service_item_id, amt, link_id, emr_uniq_id, icd9cm_code_id, icd9cm_code_id_2, icd9cm_code_id_3,
                     icd9cm_code_id_4, create_timestamp) AS rn FROM charges),
e AS (SELECT DISTINCT {q.nid('enc_id')} AS enc_id FROM patient_encounter),
s AS (SELECT DISTINCT {q.nid('service_item_id')} AS sid FROM service_item_mstr),
x AS (SELECT {q.nid('charge_id')} AS charge_id,
        CASE WHEN rn > 1 THEN 'repeated_row'
             WHEN {q.d8('begin_date_of_service')} IS NULL THEN 'bad_service_date'
             WHEN {q.nid('source_id')} IS NULL OR {q.nid('source_id')} NOT IN (SELECT enc_id FROM e WHERE enc_id IS NOT NULL)
               THEN 'no_encounter'
             WHEN {q.nid('service_item_id')} IS NULL
                  OR {q.nid('service_item_id')} NOT IN (SELECT sid FROM s WHERE sid IS NOT NULL) THEN 'unknown_service'
        END AS reason
      FROM r)
SELECT charge_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason FROM x
"""

DISTINCT_CHARGES_SQL = "SELECT charge_id, begin_date_of_service, amt FROM (SELECT DISTINCT * FROM charges)"

_DISTINCT_VALID_SQL = f"""
SELECT {q.nid('person_id')} AS person_id, {q.nid('service_item_id')} AS service_item_id,
       {q.d8('begin_date_of_service')} AS service_date, amt, create_timestamp
FROM (SELECT DISTINCT * FROM charges) WHERE {q.d8('begin_date_of_service')} IS NOT NULL
"""

MONTHLY_CHARGE_SUMMARY_SQL = f"""
SELECT date_trunc('month', service_date)::DATE AS month, service_item_id, count(*) AS lines,
       count(DISTINCT person_id) AS patients,
       sum(CASE WHEN amt >= 0 THEN amt END)::DECIMAL(22, 2) AS gross,
       count(CASE WHEN amt < 0 THEN 1 END) AS reversals, sum(amt)::DECIMAL(22, 2) AS net
FROM ({_DISTINCT_VALID_SQL}) GROUP BY 1, 2
"""

LATE_CHARGE_POSTING_SQL = f"""
WITH l AS (SELECT date_trunc('month', service_date)::DATE AS month,
                  datediff('day', service_date, CAST(create_timestamp AS DATE)) AS lag
           FROM ({_DISTINCT_VALID_SQL})),
r AS (SELECT month, lag, row_number() OVER (PARTITION BY month ORDER BY lag) AS rn,
             count(*) OVER (PARTITION BY month) AS n FROM l)
SELECT month, count(*) AS lines, count(CASE WHEN lag > 60 THEN 1 END) AS late_lines,
       CAST(max(lag) AS INTEGER) AS max_lag, CAST(max(CASE WHEN rn = (n + 1) // 2 THEN lag END) AS INTEGER) AS median_lag
FROM r GROUP BY month
"""

CHARGE_ENCOUNTER_ENRICHMENT_SQL = f"""
WITH e AS (SELECT {q.nid('enc_id')} AS enc_id, CAST(enc_timestamp AS DATE) AS enc_date,
                  {q.nid('location_id')} AS location_id, {q.nid('rendering_provider_id')} AS rendering_provider_id,
                  {q.nid('cob1_payer_id')} AS cob1_payer_id FROM patient_encounter)
SELECT {q.nid('c.charge_id')} AS charge_id, {q.nid('c.person_id')} AS person_id,
       {q.nid('c.service_item_id')} AS service_item_id, c.amt, e.enc_date, e.location_id,
       e.rendering_provider_id, e.cob1_payer_id
FROM charges c LEFT JOIN e ON {q.nid('c.source_id')} = e.enc_id
"""

PRICE_ON_SERVICE_DATE_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS rid, {q.nid('charge_id')} AS charge_id,
                  {q.d8('begin_date_of_service')} AS service_date, {q.nid('service_item_id')} AS service_item_id
           FROM charges),
v AS (SELECT {q.nid('service_item_id')} AS sid, {q.d8('eff_date')} AS eff, trim(exp_date) = '' AS open,
             {q.d8('exp_date')} AS exp, current_price AS price, cpt4_code_id, department
      FROM service_item_mstr
      WHERE coalesce({q.flag('delete_ind')} <> 'Y', true) AND {q.d8('eff_date')} IS NOT NULL),
m AS (SELECT c.rid, v.*, row_number() OVER (PARTITION BY c.rid ORDER BY v.eff DESC, v.open DESC NULLS LAST,
             v.exp DESC NULLS LAST, v.price DESC NULLS LAST, v.cpt4_code_id DESC NULLS LAST,
             v.department DESC NULLS LAST) AS k
      FROM c JOIN v ON v.sid = c.service_item_id AND v.eff <= c.service_date
                    AND (coalesce(v.open, false) OR v.exp >= c.service_date))
SELECT c.charge_id, c.service_date, c.service_item_id, m.price, m.cpt4_code_id, m.department
FROM c LEFT JOIN m ON m.rid = c.rid AND m.k = 1
"""

CHARGE_AMOUNT_QUANTILES_SQL = f"""
WITH a AS (SELECT {q.nid('service_item_id')} AS service_item_id, amt FROM charges WHERE amt >= 0),
r AS (SELECT service_item_id, amt, row_number() OVER (PARTITION BY service_item_id ORDER BY amt) AS rn,
             count(*) OVER (PARTITION BY service_item_id) AS n FROM a)
SELECT service_item_id, max(n) AS lines, max(CASE WHEN rn = ceil(0.5 * n) THEN amt END) AS p50,
       max(CASE WHEN rn = ceil(0.9 * n) THEN amt END) AS p90
FROM r GROUP BY service_item_id
"""
