"""Cleaned visits, charges and prescriptions, written once per session for all jobs that read them by patient.

The tables are bucketed and sorted by ``person_id``: a job that groups or joins them by patient needs no shuffle.
``medledger.cleaned.buckets`` sets the number of buckets (64 by default; about one per 500 MB of charges).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medledger.functions.text import norm_id
from medledger.session import output_dir, source_key
from medledger.sources import normalize
from medledger.sources.tables import ClinicalTables

CLEANED = {
    "patient_encounter": ["person_id", "enc_id", "enc_timestamp", "enc_date", "location_id", "rendering_provider_id",
                          "cob1_payer_id", "billable_ind"],
    "charges": ["person_id", "charge_id", "source_id", "service_date", "service_item_id", "amt", "link_id", "create_timestamp"],
    "patient_medication": ["person_id", "uniq_id", "medid", "start_date", "start_date_blank", "create_timestamp"],
}


def cleaned(t: ClinicalTables, name: str) -> DataFrame:
    """The normalised rows of table ``name`` without charges that were sent twice, bucketed by patient."""
    spark = t.spark
    table = f"cleaned_{name}_{source_key(spark, t.base_dir)}"
    if not spark.catalog.tableExists(table):
        buckets = int(spark.conf.get("medledger.cleaned.buckets", "64"))
        rows = t.raw(name).repartition(buckets, norm_id("person_id"))
        if name == "charges":
            rows = rows.distinct()
        path = os.path.join(output_dir(spark, f"cleaned_{name}", t.base_dir), spark.sparkContext.applicationId)
        (normalize.NORMALIZERS[name](rows).select(*CLEANED[name]).where(F.col("person_id").isNotNull())
         .write.format("parquet").bucketBy(buckets, "person_id").sortBy("person_id").option("path", path)
         .mode("overwrite").saveAsTable(table))
    return spark.table(table)
