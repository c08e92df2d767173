"""Ready-to-run jobs over a directory of tables.

Every job is a function ``(spark, data_dir) -> DataFrame``. Jobs that can be expressed in SQL have
an equivalent DuckDB query in an adjacent ``*_SQL`` constant, and the tests compare their results.
"""
