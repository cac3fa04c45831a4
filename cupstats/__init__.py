"""Tournament analytics on Spark.

Builds a player-per-match fact table from the player, match and cup sheets of
a tournament workbook, exports it partitioned by team, and answers the
dashboard's questions (titles, placings, win and tie rates, goal series,
match cards) for every team in one distributed job.

Sub-packages:

* ``functions`` - column expressions (text cleaning, parsing, NULL-aware sums)
* ``operators`` - table operators that work on any DataFrame
* ``sources``   - parquet sheets, workbook (.xlsx) decoding, CSV team exports
* ``sinks``     - the partitioned, atomically published team export
* ``plans``     - the batch build and the report queries
* ``streaming`` - incremental versions of the workbook ingest and scorecard
* ``jobs``      - ready-to-run jobs taking ``(spark, data_dir)``
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming", "jobs"]
