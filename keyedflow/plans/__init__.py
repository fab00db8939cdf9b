"""End-to-end jobs over the record tables.

Every job function takes ``(spark, tables_dir, ...)``: the folder holding
the tables as ``<name>.parquet`` plus the job's parameters with their
defaults, and returns a DataFrame.  Jobs whose purpose is to write (sinks,
quarantines, upserts) write under a fresh folder below the session's
checkpoint folder (or ``out_dir`` when given) and return what they wrote,
read back.  SQL constants beside a job state the same result for DuckDB
over the same tables; the test suite compares the two.
"""
