"""Raw table schemas and normalising readers."""

from medledger.sources.tables import SCHEMAS, ClinicalTables, read_table

__all__ = ["SCHEMAS", "ClinicalTables", "read_table"]
