"""Stored tables: full replace, idempotent merge, resumable load and standings writers."""

import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from pitwall.operators.laps import quick_laps
from pitwall.plans.ingest import lap_table
from pitwall.plans.standings import EmptyStandingsError, write_standings
from pitwall.session import new_work_path
from pitwall.sources.keyed_table import KeyedTable
from pitwall.sources.tables import read_table


def test_a_lap_exactly_on_the_limit_is_not_quick(spark):
    laps = spark.createDataFrame([(1, 80000), (1, 85599), (1, 85600), (1, None)], "session int, lap_time_ms long")
    assert sorted(r.lap_time_ms for r in quick_laps(laps, ["session"]).collect()) == [80000, 85599]


def test_standings_writer_keeps_old_table_when_empty(spark):
    path = new_work_path(spark, "standings")
    rows = spark.createDataFrame([(1, 2024, 1, 1, 25.0, 1, "AAA")],
                                 "series_id bigint, season int, round_after int, position int, points double, wins int, Driver string")
    assert write_standings(rows, path, fail_when_empty=True)
    with pytest.raises(EmptyStandingsError):
        write_standings(rows.limit(0), path, fail_when_empty=True)
    assert write_standings(rows.limit(0), path, fail_when_empty=False) is False
    assert spark.read.parquet(path).count() == 1


def test_standings_ingest_writes_both_tables_and_reports_rejects(spark, small_dir):
    from pitwall.plans.standings import run_standings_ingest
    from pitwall.sources.standings import quarantine_snapshots

    drivers, teams = new_work_path(spark, "drivers"), new_work_path(spark, "teams")
    rejects = run_standings_ingest(spark, small_dir, drivers, teams)
    snaps = read_table(spark, small_dir, "standings_snapshots")
    assert spark_rows(rejects) == spark_rows(quarantine_snapshots(snaps))
    assert spark.read.parquet(drivers).count() > 0 and spark.read.parquet(teams).count() > 0


def test_replaced_rows_come_back_as_stored_also_when_derived_from_the_table(spark):
    table = KeyedTable(spark, new_work_path(spark, "keyed"), ["name", "year"], "year")
    rows = spark.createDataFrame([("a", 1, 5), ("a", 1, 6), ("b", 2, 7)], "name string, year int, n int")
    assert sorted(table.replace_all(rows).collect()) == sorted(rows.collect())
    touched = rows.where("name = 'a'")
    stored = table.replace(table.read(touched).withColumn("n", F.col("n") * 2), touched)
    assert sorted(map(tuple, stored.collect())) == [("a", 1, 10), ("a", 1, 12)]
    assert sorted(map(tuple, table.read().collect())) == [("a", 1, 10), ("a", 1, 12), ("b", 2, 7)]
