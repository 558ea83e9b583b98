"""Named jobs over a folder of input tables.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads the tables
it needs with their declared schemas and returns its result lazily.  Where the
result can be stated in SQL, a DuckDB statement over the same tables (as views
named after them) sits beside the job as ``<NAME>_SQL``; the test-suite compares
the two.
"""
