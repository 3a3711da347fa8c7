"""Build small clinical table folders for tests, with the declared schemas."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql.types import StructType

from medledger.sources.tables import SCHEMAS, ClinicalTables


def table_folder(spark, **tables: list[dict]) -> str:
    """Write each given table (rows as dicts; missing columns NULL) and an empty one for
    every other declared table; return the folder."""
    folder = tempfile.mkdtemp(prefix="medledger-tables-")
    for name, schema in SCHEMAS.items():
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        rows = tables.get(name, [])
        data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def tables(spark, **rows: list[dict]) -> ClinicalTables:
    return ClinicalTables(spark, table_folder(spark, **rows))
