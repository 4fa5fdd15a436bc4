"""End-to-end jobs over a folder of tables.

Each job takes ``(spark, tables)`` where ``tables`` is the folder holding the
Parquet tables, reads what it needs with fixed schemas and returns a
DataFrame.  Jobs that write return the written table read back.
"""
