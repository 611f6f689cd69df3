"""tablekit: PySpark jobs that turn raw film, people, staff-sales and retail order exports
into typed tables, partitioned Parquet stores and reports.

Layout:

* ``sources``    readers and writers for the raw exports (CSV, TSV, JSON, Parquet stores)
* ``functions``  column expressions: text typing, address and time parsing, banding
* ``operators``  reusable DataFrame operators: cleaning, ranking, dense ids, pair counting,
                 profiling, graph algorithms, user-defined functions
* ``plans``      the domain jobs built from those operators (films, people, staff, orders)
* ``streaming``  Structured Streaming versions of the order-line jobs
* ``jobs``       entry points taking ``(spark, tables_dir)`` that read the stored tables
"""

__version__ = "0.1.0"
