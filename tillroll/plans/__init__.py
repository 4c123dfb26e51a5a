"""End-to-end jobs over a warehouse folder.

Every public function here takes ``(spark, warehouse, ...)``: ``warehouse`` is
the folder holding one Parquet dataset per table (or None for the session
catalog). Jobs that load a mart also take ``mart_dir``; without it the mart
goes under the session's ``spark.sql.warehouse.dir``. Each module keeps, as
``*_SQL`` constants, plain SQL over the same tables that states what its
queries return; the test suite runs them in DuckDB and compares.
"""
