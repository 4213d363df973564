"""Named jobs over the marketplace tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
source tables it needs from ``data_dir`` and returns a lazy result (jobs that
maintain a table write it first and return it read back).  Where a job's
result can be stated in SQL, the module keeps that statement next to the job
as a ``*_SQL`` constant; the tests run it in DuckDB over the same Parquet
tables and compare.
"""
