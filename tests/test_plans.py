"""Physical plans: no Python in the hot path, pruned and pushed-down scans."""

from pitwall.operators.laps import attach_weather, quick_laps, race_laps
from pitwall.plans.features import feature_table
from pitwall.plans.ingest import RAW_SESSION, lap_table
from pitwall.session import copied_if_small
from pitwall.sources.keyed_table import KeyedTable
from pitwall.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_plan_stays_in_the_jvm(spark, small_dir):
    text = plan_text(feature_table(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_lap_scan_reads_only_needed_columns(spark, small_dir):
    laps = lap_table(spark, small_dir, with_weather=False, materialize=False,
                     columns=("series_id", "Year", "EventName", "SessionType", "Driver", "LapTime"))
    text = laps._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in text or "FileScan" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "lap_records" in line]
    assert scan and all("compound" not in line and "speed_st" not in line for line in scan)


def test_no_pairwise_joins_in_ingest_and_features(spark, small_dir):
    for df in (lap_table(spark, small_dir), feature_table(spark, small_dir)):
        df.count()
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_weather_match_shuffles_laps_only_for_its_windows(spark, small_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        laps = read_table(spark, small_dir, "lap_records").drop("ingested_at")
        text = plan_text(attach_weather(laps, read_table(spark, small_dir, "weather_samples"), RAW_SESSION))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    after_windows = text[:text.index("Window")]
    assert "Exchange" not in after_windows and "Join" not in after_windows


def test_session_type_filter_reaches_the_lap_scan(spark, small_dir):
    text = plan_text(lap_table(spark, small_dir, with_weather=False, materialize=False, session_types=("Q",)))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "lap_end" in line]
    assert scans and all("session_type" in line.split("PushedFilters")[1] for line in scans)


def test_joins_with_session_tables_do_not_shuffle_the_laps(spark, small_dir, tmp_path):
    laps = read_table(spark, small_dir, "lap_records")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As if the tables were larger than Spark's own threshold.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = KeyedTable(spark, str(tmp_path / "laps"), RAW_SESSION, "season")
        stored.replace_all(laps)
        plans = [plan_text(df) for df in (race_laps(laps, read_table(spark, small_dir, "event_calendar")),
                                          quick_laps(laps, RAW_SESSION, materialize=True), stored.read())]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert all("BroadcastHashJoin" in text and "SortMergeJoin" not in text for text in plans)


def test_only_small_tables_are_copied_for_a_join(spark):
    few, limit = spark.range(10), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [plan_text(spark.range(99).join(copied_if_small(few, most), "id")) for most in (10, 9)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert ["BroadcastHashJoin" in text for text in plans] == [True, False]
