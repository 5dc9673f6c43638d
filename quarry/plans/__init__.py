"""Named jobs over the exploration and modelling tables.

Each public job takes ``(spark, tables_dir)`` and returns a lazy DataFrame;
``tables_dir`` is the folder holding ``<table>.parquet`` inputs.  Where a
job's result can be stated in plain SQL, a ``*_SQL`` constant beside it gives
that statement over views named like the tables; the test suite runs it in
DuckDB and compares.
"""
