"""Data-quality checks and type-2 consent history as composable Spark DataFrame jobs.

Sub-packages:

* ``functions`` - column expressions (JSON validation, CSV field splitting, typing, text cleaning).
* ``sources`` - readers and writers for the inbound tables, quarantines and history folders.
* ``operators`` - DataFrame-to-DataFrame steps (quality checks, contracts, history windows, governance).
* ``plans`` - end-to-end jobs, each a function of ``(spark, tables_dir)`` returning a DataFrame.
* ``streaming`` - the same jobs run incrementally with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
