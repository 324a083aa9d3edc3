"""Jobs and reports.

Each module holds DataFrame-level functions (inputs in, result out) and, for
every named query, a function ``name(spark, tables_dir)`` that reads the stored
tables and returns the result.  Where a result can be stated in plain SQL, a
module-level ``*_SQL`` constant says it in DuckDB's dialect over the same
tables; the tests compare the two.
"""
