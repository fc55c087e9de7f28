"""mailrake: turn raw e-mail dumps into clean, queryable Spark tables.

The package is a set of DataFrame -> DataFrame operators plus ready-made jobs:

* ``mailrake.functions``  column expressions (headers, addresses, dates, subjects, body text)
* ``mailrake.sources``    readers that cut dump files and CSV exports into rows
* ``mailrake.operators``  table-level operators (extraction, de-duplication, graphs, similarity, models)
* ``mailrake.sinks``      CSV / Parquet writers with the archive's output conventions
* ``mailrake.streaming``  incremental ingestion of landing folders with Structured Streaming
* ``mailrake.plans``      named jobs and reports that take ``(spark, tables_dir)``

All data work runs on executors; nothing is collected to the driver.
"""

__version__ = "0.1.0"
