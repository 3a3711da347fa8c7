"""Declared schemas of the raw clinical and billing tables, and their readers.

Reading with a declared schema (never inference) keeps the plan stable, lets
Parquet prune columns and push filters, and fails fast on a changed feed.
Text dates (``yyyyMMdd``, ``''`` meaning unset) stay text here; the
normalised views in :mod:`medledger.sources.normalize` turn them into dates.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from medledger.functions.dates import stored_between

S, I, L, TS = StringType(), IntegerType(), LongType(), TimestampNTZType()
MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


def _slots(prefix: str, first: str | None, n: int) -> list[tuple[str, object]]:
    names = ([first] if first else []) + [f"{prefix}{i}" for i in range(2 if first else 1, n + 1)]
    return [(name, S) for name in names]


SCHEMAS: dict[str, StructType | str] = {
    "person": _schema(
        ("person_id", S), ("med_rec_nbr", S), ("first_name", S), ("last_name", S), ("date_of_birth", S),
        ("sex", S), ("primarycare_prov_id", S), ("primarycare_prov_name", S), ("modified_by", I),
        ("modify_timestamp", TS)),
    "patient_encounter": _schema(
        ("enc_id", S), ("person_id", S), ("enc_timestamp", TS), ("location_id", S),
        ("rendering_provider_id", S), ("cob1_payer_id", S), ("billable_ind", S)),
    "charges": _schema(
        ("charge_id", S), ("person_id", S), ("source_id", S), ("begin_date_of_service", S),
        ("service_item_id", S), ("amt", MONEY), ("link_id", S), ("emr_uniq_id", S),
        *_slots("icd9cm_code_id_", "icd9cm_code_id", 4), ("create_timestamp", TS)),
    "patient_procedure": _schema(
        ("uniq_id", S), ("person_id", S), ("enc_id", S), ("service_date", S), ("service_item_id", S),
        ("amount", MONEY), ("delete_ind", S), *_slots("diagnosis_code_id_", None, 12)),
    "depression_screening": _schema(
        ("enc_id", S), ("person_id", S), ("txt_score", S), ("curr_trmt", I), ("opt_item_1", I),
        ("opt_item_2", I), ("create_timestamp", TS)),
    "appointments": _schema(
        ("appt_id", S), ("person_id", S), ("appt_date", S), ("begintime", S), ("event", S),
        ("location_id", S), ("resource_id", S), ("appt_kept_ind", S), ("delete_ind", S),
        ("cancel_ind", S), ("resched_ind", S), ("create_timestamp", TS)),
    "patient_medication": _schema(
        ("uniq_id", S), ("person_id", S), ("medid", L), ("start_date", S), ("create_timestamp", TS),
        ("poeostrid", L), ("custom_dosage_order_id", S), ("rx_quanity", S), ("rx_refills", S)),
    "person_payer": _schema(
        ("person_id", S), ("payer_id", S), ("financial_class", S), ("policy_eff_date", S),
        ("policy_exp_date", S), ("active_ind", S)),
    "patient_provider": _schema(
        ("pat_provider_id", S), ("practice_id", S), ("person_id", S), ("provider_id", S),
        ("reason_exp_id", S), ("eff_date", S), ("exp_date", S), ("ud_pat_prov_nbr", I),
        ("created_by", I), ("create_timestamp", TS), ("modified_by", I), ("modify_timestamp", TS)),
    "service_item_mstr": _schema(
        ("service_item_id", S), ("service_item_lib_id", S), ("description", S), ("cpt4_code_id", S),
        ("place_of_service", S), ("current_price", MONEY), ("modifier_1", S), ("modifier_2", S),
        ("eff_date", S), ("exp_date", S), ("delete_ind", S), ("department", S), ("fqhc_enc_ind", S)),
    "value_set_codes": _schema(("value_set_oid", S), ("code", S), ("medid", L)),
    "dosage_order_def": _schema(
        ("poeostrid", L), ("frequency_low", DecimalType(3, 0)), ("interval_low", DecimalType(3, 0)),
        ("dosage_low", DecimalType(12, 4)), ("dosage_form_amount_low", DecimalType(12, 4)),
        ("interval_unit_low", S)),
    "patient_records": (
        "person_id string, last_provider_id string, last_enc_date string, "
        "incomes array<struct<family_info_id: string, family_income: decimal(19,2), family_income_interval: string, "
        "family_size_nbr: int, eff_date: string, exp_date: string, refused_to_report_ind: string>>, "
        "referrals array<struct<order_id: string, act_class: string, act_mood: string, act_text: string, "
        "ordered: int, ordered_date: string>>, "
        "problems array<struct<problem_id: string, concept_id: string, onset_date: string, "
        "create_timestamp: timestamp_ntz>>, "
        "report_visits array<struct<begin_date_of_service: string, uds_type: string, uds_year: string, "
        "rep_group: string>>"),
    "master_files": (
        "item_id string, kind string, description string, delete_ind string, financial_class string, "
        "place_of_service string, location_subgrouping1_id string, provider_type_provider6_ind string, "
        "licences array<string>, library_id string, members array<string>, "
        "mappings array<struct<order_type: string, system_id: string, sim_code: string, delete_ind: string>>"),
    "lab_order_tests": (
        "order_test_id string, order_num string, person_id string, enc_id string, order_type string, lab_id string, "
        "delete_ind string, test_code_id string, collection_time timestamp_ntz, charge_id string, "
        "diagnoses array<struct<unique_diag_num: bigint, diagnosis_code_id: string>>"),
    "appointment_members": _schema(("appt_id", S), ("resource_id", S)),
    "customer": _schema(("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", DoubleType()),
                        ("c_mktsegment", S)),
    "pages": _schema(("page_id", L), ("url", S), ("html", S)),
}

def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class ClinicalTables:
    """Raw and normalised views of the tables under one folder.

    Each view is built once per instance; building is lazy (no Spark job).
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[tuple[str, bool], DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        key = (name, False)
        if key not in self._cache:
            self._cache[key] = read_table(self.spark, self.base_dir, name)
        return self._cache[key]

    def norm(self, name: str) -> DataFrame:
        from medledger.sources import normalize

        key = (name, True)
        if key not in self._cache:
            self._cache[key] = normalize.NORMALIZERS[name](self.raw(name))
        return self._cache[key]

    def dated(self, name: str, column: str, first: dt.date | Column | None = None,
              last: dt.date | None = None) -> DataFrame:
        """The normalised view of ``name``, its scan narrowed to text dates from ``first`` to ``last``.

        A few rows outside the range can remain: filter the parsed date as well.
        """
        from medledger.sources import normalize

        return normalize.NORMALIZERS[name](self.raw(name).filter(stored_between(column, first, last)))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.norm(name)
        raise AttributeError(name)
