"""The jobs, each a DataFrame plan over :class:`medledger.sources.ClinicalTables`.

Every job module offers pure functions (tables and parameters in,
DataFrames out) and ``run_<name>(spark, base_dir)`` entry points that read the
tables under ``base_dir`` and apply the documented default parameters.
Where a result can be stated in SQL, the module also carries DuckDB SQL for
it (constants ending in ``_SQL``) that the tests compare against.
"""
