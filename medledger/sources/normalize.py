"""Normalised views of the raw tables (one pass, at load time).

* ids and codes: trimmed, upper-cased, blank and the all-zero GUID become NULL;
* Y/N indicators: trimmed and upper-cased, NULL kept (each rule decides what
  NULL means);
* ``yyyyMMdd`` text dates: a ``DateType`` column of the same name (NULL for
  blank or invalid text) and a ``<name>_blank`` flag, because a blank date
  means "open" or "unset" in several rules and must stay distinguishable.

All views are narrow projections over the scans, so Catalyst still prunes
columns and pushes filters into Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.functions.dates import d8_blank, parse_d8
from medledger.functions.text import flag, norm_code, norm_id

PROCEDURE_SLOTS = [f"diagnosis_code_id_{i}" for i in range(1, 13)]
CHARGE_SLOTS = ["icd9cm_code_id", "icd9cm_code_id_2", "icd9cm_code_id_3", "icd9cm_code_id_4"]


def _apply(df: DataFrame, ids=(), codes=(), flags=(), dates=()) -> DataFrame:
    cols = []
    for name in df.columns:
        if name in ids:
            cols.append(norm_id(name).alias(name))
        elif name in codes:
            cols.append(norm_code(name).alias(name))
        elif name in flags:
            cols.append(flag(name).alias(name))
        elif name in dates:
            cols.append(parse_d8(name).alias(name))
            cols.append(d8_blank(name).alias(f"{name}_blank"))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def person(df: DataFrame) -> DataFrame:
    return _apply(df, ids=("person_id", "primarycare_prov_id"), dates=("date_of_birth",))


def patient_encounter(df: DataFrame) -> DataFrame:
    out = _apply(df, ids=("enc_id", "person_id", "location_id", "rendering_provider_id", "cob1_payer_id"),
                 flags=("billable_ind",))
    return out.withColumn("enc_date", F.to_date("enc_timestamp"))


def charges(df: DataFrame) -> DataFrame:
    """The charge feed in its normalised layout (``service_date`` replaces the text date)."""
    return df.select(
        norm_id("charge_id").alias("charge_id"),
        norm_id("person_id").alias("person_id"),
        norm_id("source_id").alias("source_id"),
        parse_d8("begin_date_of_service").alias("service_date"),
        d8_blank("begin_date_of_service").alias("service_date_blank"),
        norm_id("service_item_id").alias("service_item_id"),
        F.col("amt"),
        norm_id("link_id").alias("link_id"),
        norm_id("emr_uniq_id").alias("emr_uniq_id"),
        *[norm_code(c).alias(c) for c in CHARGE_SLOTS],
        F.col("create_timestamp"),
    )


def patient_procedure(df: DataFrame) -> DataFrame:
    return _apply(df, ids=("uniq_id", "person_id", "enc_id", "service_item_id"), codes=PROCEDURE_SLOTS,
                  flags=("delete_ind",), dates=("service_date",))


def depression_screening(df: DataFrame) -> DataFrame:
    return _apply(df, ids=("enc_id", "person_id"))


def appointments(df: DataFrame) -> DataFrame:
    return _apply(df, ids=("appt_id", "person_id", "location_id", "resource_id"),
                  flags=("appt_kept_ind", "delete_ind", "cancel_ind", "resched_ind"), dates=("appt_date",))


def patient_medication(df: DataFrame) -> DataFrame:
    return _apply(df, ids=("uniq_id", "person_id", "custom_dosage_order_id"), dates=("start_date",))


def person_payer(df: DataFrame) -> DataFrame:
    return _apply(df, ids=("person_id", "payer_id"), flags=("active_ind",),
                  dates=("policy_eff_date", "policy_exp_date"))


def patient_provider(df: DataFrame) -> DataFrame:
    """Panel history; the text dates stay as stored (history rows are written back as text)."""
    out = _apply(df, ids=("pat_provider_id", "practice_id", "person_id", "provider_id"))
    return out.withColumn("is_current", F.coalesce(
        (F.trim("exp_date") == "") & (F.col("ud_pat_prov_nbr") == 6), F.lit(False)))


def service_item_mstr(df: DataFrame) -> DataFrame:
    return _apply(df, ids=("service_item_id", "service_item_lib_id"), codes=("department",),
                  flags=("delete_ind", "fqhc_enc_ind"), dates=("eff_date", "exp_date"))


def value_set_codes(df: DataFrame) -> DataFrame:
    return df.select(F.trim("value_set_oid").alias("value_set_oid"), norm_code("code").alias("code"), "medid")


def dosage_order_def(df: DataFrame) -> DataFrame:
    return df.withColumn("interval_unit_low", F.lower(F.trim("interval_unit_low")))


def patient_records(df: DataFrame) -> DataFrame:
    return _apply(df, ids=("person_id", "last_provider_id"))


def master_files(df: DataFrame) -> DataFrame:
    """The practice's lists; descriptions stay as stored."""
    return _apply(df.withColumn("kind", F.lower(F.trim("kind"))), ids=("item_id", "location_subgrouping1_id"),
                  flags=("delete_ind", "provider_type_provider6_ind"))


def lab_order_tests(df: DataFrame) -> DataFrame:
    return _apply(df, ids=("order_test_id", "order_num", "person_id", "enc_id", "charge_id"),
                  codes=("order_type", "lab_id", "test_code_id"), flags=("delete_ind",))


def appointment_members(df: DataFrame) -> DataFrame:
    return _apply(df, ids=("appt_id", "resource_id"))


def passthrough(df: DataFrame) -> DataFrame:
    return df


NORMALIZERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "person": person,
    "patient_encounter": patient_encounter,
    "charges": charges,
    "patient_procedure": patient_procedure,
    "depression_screening": depression_screening,
    "appointments": appointments,
    "patient_medication": patient_medication,
    "person_payer": person_payer,
    "patient_provider": patient_provider,
    "service_item_mstr": service_item_mstr,
    "value_set_codes": value_set_codes,
    "dosage_order_def": dosage_order_def,
    "patient_records": patient_records,
    "master_files": master_files,
    "lab_order_tests": lab_order_tests,
    "appointment_members": appointment_members,
    "customer": passthrough,
    "pages": passthrough,
}
