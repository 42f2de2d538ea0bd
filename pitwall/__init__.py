"""pitwall: Spark jobs that turn timed-competition feeds into race-weekend features,
tree-ensemble predictions of the qualifying order, and scores for those predictions.

Sub-packages:

* ``sources``    typed readers for the landed tables and the standings snapshots
* ``functions``  small column expressions (unit conversion, NaN handling, number parsing)
* ``operators``  reusable ``DataFrame -> DataFrame`` steps (dedup, as-of weather match,
                 session metrics, rolling history, lookups, pivots, ranking, scoring)
* ``plans``      the jobs: ingest, feature table, model training, evaluation; each job
                 takes ``(spark, base_dir)`` and returns a DataFrame
* ``streaming``  Structured Streaming versions of the ingest and live session views
"""

__version__ = "0.1.0"
