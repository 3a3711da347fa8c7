"""Days of supply for every prescription.

Each prescription picks a dosage definition (a real custom id selects the
custom definition with no fallback; otherwise a non-zero standard id selects
the standard one), then the quantity text, frequency, interval and form
amount give the days one fill lasts and the total with refills.  The
definitions are fixed-size catalogues joined by checked broadcast, so the
prescription table is never shuffled.  Arithmetic is decimal throughout.

Rules kept as the source states them (clinically doubtful, documented): an
"every 2 days" interval halves the supply, week units cancel the interval
out, and refills multiply the days by ``n`` rather than ``n + 1``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.window import Window

from medledger.functions.numbers import parse_number, percent_decimal, percent_hundredths
from medledger.functions.text import norm_id
from medledger.operators.joins import bounded_broadcast
from medledger.operators.reshape import first_match
from medledger.operators.tables import publish
from medledger.plans import sqltext as q
from medledger.session import output_dir
from medledger.sources.tables import ClinicalTables

DOSAGE_ROWS = 1_000_000
DOSAGE_COLUMNS = ["frequency_low", "interval_low", "dosage_form_amount_low", "interval_unit_low"]
SIG_MISSING = "Sig Missing"
INVALID = "Invalid Value"
ZERO_QUANTITY = "RX quantity is zero"
OK = "OK"
D = DecimalType(38, 6)


def resolve_dosage(meds: DataFrame, standard: DataFrame, custom: DataFrame | None = None) -> DataFrame:
    """Attach ``dosage_source`` (custom, standard, none), ``found`` and the chosen definition.

    ``custom`` has ``custom_dosage_order_id`` plus the dosage columns; without
    it no custom definition exists, so a prescription naming one finds nothing.
    """
    std = bounded_broadcast(standard.select(F.col("poeostrid").alias("__std"),
                                            *[F.col(c).alias(f"s_{c}") for c in DOSAGE_COLUMNS]), DOSAGE_ROWS)
    meds = meds.withColumn("custom_dosage_order_id", norm_id("custom_dosage_order_id"))
    out = meds.join(std, F.col("poeostrid") == F.col("__std"), "left")
    if custom is not None:
        cus = bounded_broadcast(custom.select(norm_id("custom_dosage_order_id").alias("__cus"),
                                              *[F.col(c).alias(f"c_{c}") for c in DOSAGE_COLUMNS]), DOSAGE_ROWS)
        out = out.join(cus, F.col("custom_dosage_order_id") == F.col("__cus"), "left")
    else:
        out = out.select("*", F.lit(None).cast("string").alias("__cus"),
                         *[F.lit(None).cast(standard.schema[c].dataType).alias(f"c_{c}") for c in DOSAGE_COLUMNS])
    uses_custom = F.col("custom_dosage_order_id").isNotNull()
    uses_std = ~uses_custom & F.col("poeostrid").isNotNull() & (F.col("poeostrid") != 0)
    source = F.when(uses_custom, "custom").when(uses_std, "standard").otherwise("none")
    found = F.when(uses_custom, F.col("__cus").isNotNull()).when(uses_std, F.col("__std").isNotNull()) \
        .otherwise(F.lit(False))
    chosen = [F.when(uses_custom, F.col(f"c_{c}")).when(uses_std, F.col(f"s_{c}")).alias(c) for c in DOSAGE_COLUMNS]
    keep = [c for c in meds.columns]
    return out.select(*keep, source.alias("dosage_source"), found.alias("found"), *chosen)


def days_supply(meds: DataFrame, standard: DataFrame, custom: DataFrame | None = None) -> DataFrame:
    """Status, days per fill and total days with refills for every prescription."""
    r = resolve_dosage(meds, standard, custom)
    qty = parse_number("rx_quanity")
    refills = parse_number("rx_refills")
    freq, interval, form = (F.col("frequency_low").cast(D), F.col("interval_low").cast(D),
                            F.col("dosage_form_amount_low").cast(D))
    unit = F.lower(F.trim("interval_unit_low"))
    def bad(c):
        return c.isNull() | (c == 0)

    status = first_match([
        (F.col("dosage_source") == "none", SIG_MISSING),
        (~F.col("found") | bad(freq) | bad(interval) | bad(form) | qty.isNull(), INVALID),
        (F.trim("rx_quanity") == "0", ZERO_QUANTITY),
    ], OK)
    # q / (form * freq) / f with f = 24/interval (hour), 1/7 (week, weeks), else interval:
    # multiply first, divide once, so a half is seen exactly and rounded once.
    numerator = F.when(unit == "hour", F.try_multiply(qty, interval)).when(
        unit.isin("week", "weeks"), F.try_multiply(qty, F.lit(7).cast(D))).otherwise(qty).cast(D)
    denominator = F.when(unit == "hour", form * freq * F.lit(24)).when(unit.isin("week", "weeks"), form * freq) \
        .otherwise(form * freq * interval).cast(D)
    parts = r.select("*", status.alias("status"), F.abs(numerator).alias("_over"), F.abs(denominator).alias("_under"),
                     (F.signum(numerator) * F.signum(denominator)).cast("int").alias("_sign"),
                     F.when(F.coalesce(refills != 0, F.lit(False)), refills).otherwise(F.lit(1)).cast(D).alias("_times"))
    over, under = F.col("_over"), F.col("_under")
    twice = F.try_add(F.try_multiply(over, F.lit(2).cast(D)), under)
    rounded = parts.withColumn("_twice", twice).withColumn("days", (F.try_divide(
        F.try_subtract("_twice", F.try_mod("_twice", under * 2)), under * 2) * F.col("_sign")).try_cast("long"))
    totals = rounded.withColumn("total_days", F.try_multiply(F.col("days").cast(D), F.col("_times")).try_cast(D))
    # A quantity beyond any real supply has no representable result.
    usable = F.col("days").isNotNull() & F.col("total_days").isNotNull()
    ok = (F.col("status") == OK) & usable
    return totals.select(*r.columns, F.when((F.col("status") == OK) & ~usable, INVALID).otherwise(F.col("status"))
                         .alias("status"), F.when(ok, F.col("days")).alias("days"),
                         F.when(ok, F.col("total_days")).alias("total_days"))


def medication_days_covered(supply: DataFrame, year: int = 2017) -> DataFrame:
    """Share of the year, from the first covered day on, on which each patient had a supply of each drug.

    ``supply`` is the result of :func:`days_supply`.  Overlapping prescriptions count a day once.
    """
    first, last = F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))
    start = F.when(F.coalesce("start_date_blank", F.lit(True)), F.to_date("create_timestamp")).otherwise(F.col("start_date"))
    length = F.least(F.ceil("total_days"), F.lit(1_000_000)).cast("int")
    spans = (supply.where((F.col("status") == OK) & (F.col("total_days") > 0))
             .select("person_id", "medid", start.alias("start"), length.alias("length"))
             .select("person_id", "medid", F.greatest("start", first).alias("a"),
                     F.least(F.date_add("start", F.col("length") - 1), last).alias("b"), "start")
             .where("start IS NOT NULL AND a <= b"))
    before = Window.partitionBy("person_id", "medid").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max("b").over(before)
    fresh = F.greatest(F.datediff("b", F.greatest("a", F.date_add(reached, 1))) + 1, F.lit(0))
    covered = spans.withColumn("days", fresh).groupBy("person_id", "medid").agg(
        F.min("a").alias("first_day"), F.sum("days").cast("int").alias("covered_days"))
    share = percent_decimal(percent_hundredths(F.col("covered_days"), F.datediff(last, "first_day") + 1))
    return covered.withColumn("percent", share.cast("decimal(5,2)"))


def validate_rx_numbers(meds: DataFrame) -> DataFrame:
    """Quantity and refill text parsed as decimals, with validity flags."""
    return meds.select("uniq_id", parse_number("rx_quanity").alias("quantity"),
                       parse_number("rx_quanity").isNotNull().alias("quantity_valid"),
                       parse_number("rx_refills").alias("refills"),
                       parse_number("rx_refills").isNotNull().alias("refills_valid"))


def days_supply_by_drug(supply: DataFrame) -> DataFrame:
    """Per drug: prescriptions, counts per status, and summed days of the usable ones."""
    s = F.col("status")
    return supply.groupBy("medid").agg(
        F.count(F.lit(1)).alias("prescriptions"), F.count(F.when(s == OK, 1)).alias("ok"),
        F.count(F.when(s == SIG_MISSING, 1)).alias("sig_missing"), F.count(F.when(s == INVALID, 1)).alias("invalid"),
        F.count(F.when(s == ZERO_QUANTITY, 1)).alias("zero_quantity"),
        F.coalesce(F.sum(F.when(s == OK, F.col("days"))), F.lit(0)).cast("long").alias("sum_days"),
        F.coalesce(F.sum(F.when(s == OK, F.col("total_days"))), F.lit(0)).cast(D).alias("sum_total_days"))


def run_medication_days_covered(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    return medication_days_covered(days_supply(t.patient_medication, t.dosage_order_def))


def run_days_supply(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    out = days_supply(t.patient_medication, t.dosage_order_def).select("uniq_id", "status", "days", "total_days")
    return publish(out, output_dir(spark, "days_supply", base_dir))


def run_resolve_dosage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    return resolve_dosage(t.patient_medication, t.dosage_order_def) \
        .select("uniq_id", "dosage_source", "poeostrid", "found")


def run_validate_rx_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_rx_numbers(ClinicalTables(spark, base_dir).patient_medication)


def run_days_supply_by_drug(spark: SparkSession, base_dir: str) -> DataFrame:
    t = ClinicalTables(spark, base_dir)
    return days_supply_by_drug(days_supply(t.patient_medication, t.dosage_order_def))


# ---------------------------------------------------------------------------
# The same results restated in DuckDB SQL over the raw tables.

_NUM_RE = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num(col: str) -> str:
    return f"(CASE WHEN regexp_matches(trim({col}), {_NUM_RE}) THEN TRY_CAST(trim({col}) AS DECIMAL(38, 6)) END)"


_RESOLVED_SQL = f"""
SELECT {q.nid('m.uniq_id')} AS uniq_id, m.medid, m.poeostrid, m.rx_quanity, m.rx_refills,
       CASE WHEN {q.nid('m.custom_dosage_order_id')} IS NOT NULL THEN 'custom'
            WHEN m.poeostrid IS NOT NULL AND m.poeostrid <> 0 THEN 'standard' ELSE 'none' END AS dosage_source,
       CASE WHEN {q.nid('m.custom_dosage_order_id')} IS NOT NULL THEN false
            WHEN m.poeostrid IS NOT NULL AND m.poeostrid <> 0 THEN d.poeostrid IS NOT NULL ELSE false END AS found,
       d.frequency_low AS fr, d.interval_low AS iv, d.dosage_form_amount_low AS fa,
       lower(trim(d.interval_unit_low)) AS unit
FROM patient_medication m LEFT JOIN dosage_order_def d ON d.poeostrid = m.poeostrid
"""

RESOLVE_DOSAGE_SQL = f"SELECT uniq_id, dosage_source, poeostrid, found FROM ({_RESOLVED_SQL})"

VALIDATE_RX_NUMBERS_SQL = f"""
SELECT {q.nid('uniq_id')} AS uniq_id, {_num('rx_quanity')} AS quantity, {_num('rx_quanity')} IS NOT NULL AS quantity_valid,
       {_num('rx_refills')} AS refills, {_num('rx_refills')} IS NOT NULL AS refills_valid
FROM patient_medication
"""

_SUPPLY_SQL = f"""
WITH r AS ({_RESOLVED_SQL}),
s AS (SELECT *, {_num('rx_quanity')} AS qty, {_num('rx_refills')} AS refills,
        CASE WHEN dosage_source = 'none' THEN 'Sig Missing'
             WHEN NOT found OR coalesce(fr, 0) = 0 OR coalesce(iv, 0) = 0 OR coalesce(fa, 0) = 0
                  OR {_num('rx_quanity')} IS NULL THEN 'Invalid Value'
             WHEN trim(rx_quanity) = '0' THEN 'RX quantity is zero' ELSE 'OK' END AS status
      FROM r),
d AS (SELECT *,
        CASE WHEN status = 'OK' THEN CAST(round(
          CASE WHEN unit = 'hour' THEN CAST(qty * iv AS DECIMAL(38, 10)) / CAST(fa * fr * 24 AS DECIMAL(38, 10))
               WHEN unit IN ('week', 'weeks') THEN CAST(qty * 7 AS DECIMAL(38, 10)) / CAST(fa * fr AS DECIMAL(38, 10))
               ELSE CAST(qty AS DECIMAL(38, 10)) / CAST(fa * fr * iv AS DECIMAL(38, 10)) END, 0) AS BIGINT) END AS days
      FROM s)
SELECT uniq_id, medid, status, days,
       CAST(CASE WHEN status = 'OK' THEN CASE WHEN coalesce(refills <> 0, false) THEN days * refills ELSE days END END
            AS DECIMAL(38, 6)) AS total_days
FROM d
"""

DAYS_SUPPLY_SQL = f"SELECT uniq_id, status, days, total_days FROM ({_SUPPLY_SQL})"

DAYS_SUPPLY_BY_DRUG_SQL = f"""
SELECT medid, count(*) AS prescriptions, count(CASE WHEN status = 'OK' THEN 1 END) AS ok,
       count(CASE WHEN status = 'Sig Missing' THEN 1 END) AS sig_missing,
       count(CASE WHEN status = 'Invalid Value' THEN 1 END) AS invalid,
       count(CASE WHEN status = 'RX quantity is zero' THEN 1 END) AS zero_quantity,
       CAST(coalesce(sum(CASE WHEN status = 'OK' THEN days END), 0) AS BIGINT) AS sum_days,
       CAST(coalesce(sum(CASE WHEN status = 'OK' THEN total_days END), 0) AS DECIMAL(38, 6)) AS sum_total_days
FROM ({_SUPPLY_SQL}) GROUP BY medid
"""
