"""Named queries over a folder of stored tables.

Every function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a lazy DataFrame. Module-level ``*_SQL`` constants
state the same results in plain SQL over views named after the tables; the
tests run them on DuckDB and compare.
"""
