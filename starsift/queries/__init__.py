"""Standard queries over a data directory, each a function of ``(spark, folder)``.

A data directory contains the tables in ``sources.schemas`` as ``<name>.parquet``. These functions
run the jobs and operators with standard parameters; job output is written to a new directory under
``spark.checkpoint.dir``. Where a result can be expressed in plain SQL, the query has a matching
``*_SQL`` constant in the DuckDB dialect, and the tests compare the two.
"""
