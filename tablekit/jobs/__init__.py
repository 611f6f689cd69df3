"""Entry points that read the stored tables of a tables folder and run one job each.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. Where a job's
result can also be stated in plain SQL, the module holds that SQL as a constant named
after what it computes, written for DuckDB over the same tables; the tests compare the
two.
"""
