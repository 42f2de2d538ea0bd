"""Feature jobs: per-session pace, weekend conditions, history and the wide feature table.

All of them start from the lap table (rows of the lap ingest). The feature table is one
plan: laps -> team-grain session table (checkpointed, read by four consumers) -> pivot,
qualifying form, momentum, last year, track type -> one row per driver, team and weekend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.config import DEFAULT, DRIVER_SESSION, ENTRY, WEEKEND, RacingConfig
from pitwall.operators.history import clean_rounds, lagged_mean, momentum, prior_year
from pitwall.operators.lookup import map_lookup, one_hot
from pitwall.operators.session_metrics import (driver_session_level, session_pivot, session_table,
                                               stored_summary, team_session_summary, with_session_metrics,
                                               with_weekend_conditions)
from pitwall.operators.versions import keep_first
from pitwall.plans.ingest import FEATURE_LAP_COLUMNS, lap_table
from pitwall.plans.standings import (constructor_standings_frame, driver_points_frame,
                                     driver_standings_frame, standings_frames, team_points_frame)
from pitwall.sources.tables import read_table

WEEKEND_CARRY = ("IsSprint", "WeekendRainFlag", "AvgPreQualiTemp", "MaxSpeedST", "RoundNumber")


def feature_columns(config: RacingConfig = DEFAULT) -> list[str]:
    """Columns of the feature table, in order."""
    head = ["series_id", "Driver", "TeamName", "Year", "EventName", "IsSprint", "RecentQForm",
            "driver_points_last_3", "team_points_last_3", "WeekendRainFlag", "AvgPreQualiTemp", "MaxSpeedST"]
    tracks = [f"Track_{t}" for t in config.track_types]
    metrics = [f"{m}_{s}" for m in config.metrics for s in config.session_types]
    return head + tracks + metrics + ["Q_Rank_LastYear", "Q_Delta_LastYear"]


def qualifying_frame(table: DataFrame) -> DataFrame:
    """One row per qualifying driver-session: best lap, rank, gap and the weekend's round."""
    q = table.filter(F.col("SessionType") == "Q")
    return driver_session_level(q, ["DriverBestLap", "SessionRank", "DeltaToLeader", "RoundNumber"])


def recent_form_frame(qualifying: DataFrame, config: RacingConfig = DEFAULT) -> DataFrame:
    """RecentQForm: mean rank of the driver's previous qualifying weekends (up to
    ``form_window``), across seasons, within a series."""
    return lagged_mean(qualifying, ["series_id", "Driver"], ["Year", "RoundNumber", "EventName"],
                       "SessionRank", "RecentQForm", config.form_window)


def entries_frame(table: DataFrame) -> DataFrame:
    """One row per (weekend, driver) with the weekend's round and its clean round in the lap
    table."""
    entries = table.groupBy(*ENTRY).agg(F.max("RoundNumber").alias("RoundNumber"))
    rounds = clean_rounds(table, ["series_id", "Year"], "RoundNumber")
    return entries.join(rounds, ["series_id", "Year", "RoundNumber"], "left")


def driver_momentum_frame(entries: DataFrame, driver_points: DataFrame) -> DataFrame:
    """driver_points_last_3 after the entry's previous clean round (0 when none)."""
    return momentum(entries, "CleanRound", driver_points, "driver_points_last_3", ("Driver", "Driver"))


def team_momentum_frame(table: DataFrame, entries: DataFrame, team_points: DataFrame,
                        team_map: DataFrame) -> DataFrame:
    """team_points_last_3 of the entrant's slug after the previous clean round (0 when the
    name has no slug or no standings row matches)."""
    teams = (table.filter(F.col("TeamName").isNotNull()).select(*ENTRY, "TeamName").distinct()
             .join(entries.select(*ENTRY, "CleanRound"), list(ENTRY), "left"))
    slugs = map_lookup(teams, "TeamName", team_map, "team_name", "team_slug", "TeamSlug")
    return momentum(slugs, "CleanRound", team_points, "team_points_last_3", ("TeamSlug", "TeamName"))


def prior_year_frame(entries: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Last year's qualifying rank and gap of the same driver at the same event."""
    return prior_year(entries.select(*ENTRY), qualifying, ["series_id", "EventName", "Driver"], "Year",
                      {"SessionRank": "Q_Rank_LastYear", "DeltaToLeader": "Q_Delta_LastYear"})


def track_one_hot_frame(weekends: DataFrame, track_types: DataFrame, config: RacingConfig = DEFAULT) -> DataFrame:
    """Track_<type> 0/1 columns for each row's EventName (all 0 for unlisted events)."""
    typed = map_lookup(weekends, "EventName", track_types, "event_name", "track_type", "TrackType")
    return one_hot(typed, "TrackType", config.track_types, "Track")


def build_feature_table_frame(laps: DataFrame, driver_standings: DataFrame, constructor_standings: DataFrame,
                              track_types: DataFrame, team_map: DataFrame, config: RacingConfig = DEFAULT,
                              materialize: bool = True) -> DataFrame:
    """The wide feature table: one row per (series, weekend, driver, team name).

    Rows whose RecentQForm, AvgPreQualiTemp or MaxSpeedST is NULL are dropped (a driver's
    first qualifying weekend, entries without qualifying laps). Last year's values come
    from all qualifying results, dropped rows included.
    """
    table = session_table(laps, config, materialize)
    pivot = session_pivot(table, config, carry=WEEKEND_CARRY)
    form = recent_form_frame(qualifying_frame(table), config).select(*ENTRY, "RecentQForm")
    wide = with_history(pivot.join(form, list(ENTRY), "left"), table, driver_standings, constructor_standings,
                        track_types, team_map, config)
    wide = wide.filter(F.col("RecentQForm").isNotNull() & F.col("AvgPreQualiTemp").isNotNull()
                       & F.col("MaxSpeedST").isNotNull())
    return wide.select(*feature_columns(config))


def with_history(rows: DataFrame, table: DataFrame, driver_standings: DataFrame, constructor_standings: DataFrame,
                 track_types: DataFrame, team_map: DataFrame, config: RacingConfig = DEFAULT) -> DataFrame:
    """Add points momentum, last year's qualifying and the track type to entry rows;
    ``table`` is the session table of all laps."""
    entries = entries_frame(table)
    driver_mom = driver_momentum_frame(entries, driver_points_frame(driver_standings, config))
    team_mom = team_momentum_frame(table, entries, team_points_frame(constructor_standings, config), team_map)
    last_year = prior_year_frame(entries, qualifying_frame(table))
    wide = (rows
            .join(driver_mom.select(*ENTRY, "driver_points_last_3"), list(ENTRY), "left")
            .join(team_mom.select(*ENTRY, "TeamName", "team_points_last_3"), list(ENTRY) + ["TeamName"], "left")
            .join(last_year, list(ENTRY), "left"))
    return track_one_hot_frame(wide, track_types, config)


def form_before(entries: DataFrame, qualifying: DataFrame, config: RacingConfig = DEFAULT) -> DataFrame:
    """RecentQForm of entries that need no qualifying of their own: the mean rank of the
    driver's latest results (up to ``form_window``) in rounds strictly before the entry's."""
    driver = Window.partitionBy("series_id", "Driver")
    latest = driver.orderBy("Year", "RoundNumber", "EventName").rowsBetween(1 - config.form_window, 0)
    results = qualifying.where("Driver is not null").select(
        *ENTRY, "RoundNumber", F.lit(1).alias("_result"), F.avg("SessionRank").over(latest).alias("_form"))
    both = results.unionByName(entries.select(*ENTRY, "RoundNumber", F.lit(0).alias("_result")), allowMissingColumns=True)
    # An entry sorts before the results of its own round.
    before = driver.orderBy("Year", "RoundNumber", "_result", "EventName").rowsBetween(Window.unboundedPreceding, -1)
    return (both.withColumn("RecentQForm", F.last("_form", ignorenulls=True).over(before))
            .where("_result = 0").select(*ENTRY, "RecentQForm"))


def pre_qualifying_columns(config: RacingConfig = DEFAULT) -> list[str]:
    """Columns of the feature table that are known before qualifying, and the label."""
    return [c for c in feature_columns(config) if not c.endswith("_Q") or c == "SessionRank_Q"]


def pre_qualifying_frame(laps: DataFrame, driver_standings: DataFrame, constructor_standings: DataFrame,
                         track_types: DataFrame, team_map: DataFrame, config: RacingConfig = DEFAULT) -> DataFrame:
    """The feature table as it stands before each weekend's qualifying.

    One row per (series, weekend, driver, team name) with a lap outside qualifying; no row is
    dropped for missing values. A weekend's own qualifying only fills the label
    ``SessionRank_Q``, so weekends whose qualifying has not run get the same features.
    """
    table = with_session_metrics(stored_summary(laps)).checkpoint()
    in_qualifying = F.col("SessionType") == "Q"
    known = with_weekend_conditions(table.where(~in_qualifying), config)
    # Weekend conditions stay null on the rows of qualifying, which only bring the label.
    pivot = session_pivot(known.unionByName(table.where(in_qualifying), allowMissingColumns=True), config,
                          carry=WEEKEND_CARRY).where("IsSprint is not null")
    form = form_before(entries_frame(table), qualifying_frame(table), config)
    wide = with_history(pivot.join(form, list(ENTRY), "left"), table, driver_standings, constructor_standings,
                        track_types, team_map, config)
    return wide.fillna(0.0, ["driver_points_last_3", "team_points_last_3"]).select(*pre_qualifying_columns(config))


def feature_table(spark: SparkSession, base_dir: str, config: RacingConfig = DEFAULT,
                  materialize: bool = True) -> DataFrame:
    """The feature table from the landed tables in ``base_dir``."""
    drivers, constructors = standings_frames(read_table(spark, base_dir, "standings_snapshots"))
    laps = lap_table(spark, base_dir, config, materialize=materialize, columns=FEATURE_LAP_COLUMNS)
    return build_feature_table_frame(laps, drivers, constructors,
                                     read_table(spark, base_dir, "track_types"),
                                     read_table(spark, base_dir, "team_map"), config, materialize)


def feature_table_from_store(spark: SparkSession, lap_table_path: str, driver_standings_path: str,
                             constructor_standings_path: str, lookups_dir: str,
                             config: RacingConfig = DEFAULT) -> DataFrame:
    """The feature table from stored tables: the lap table written by the lap ingest and
    the two standings tables written by the standings ingest (``lookups_dir`` holds
    ``track_types`` and ``team_map``). Only the columns the features use are scanned, and
    a season filter on the result reaches the lap table's season partitions."""
    laps = spark.read.parquet(lap_table_path).select(*FEATURE_LAP_COLUMNS)
    return build_feature_table_frame(laps, spark.read.parquet(driver_standings_path),
                                     spark.read.parquet(constructor_standings_path),
                                     read_table(spark, lookups_dir, "track_types"),
                                     read_table(spark, lookups_dir, "team_map"), config)


# ---------------------------------------------------------------- jobs


def _metrics(spark, base_dir, with_weather=False):
    laps = lap_table(spark, base_dir, with_weather=with_weather, columns=FEATURE_LAP_COLUMNS)
    return with_session_metrics(team_session_summary(laps).repartition(*WEEKEND))


def driver_best_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best lap of each driver-session and the fastest lap of its session."""
    return driver_session_level(_metrics(spark, base_dir), ["DriverBestLap", "MinLapTime"])


def session_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense rank of each driver's best lap within the session (equal times share a rank)."""
    return driver_session_level(_metrics(spark, base_dir), ["SessionRank"])


def gap_to_leader(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds each driver's best lap loses to the session's fastest lap."""
    return driver_session_level(_metrics(spark, base_dir), ["DeltaToLeader"])


def gap_to_teammate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds each driver's best lap loses to the best lap of the team."""
    return _metrics(spark, base_dir).select(*DRIVER_SESSION, "TeamName", "DeltaToTeammate")


def theoretical_best_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best sectors of each driver-session and their sum, the ideal lap."""
    return driver_session_level(_metrics(spark, base_dir), ["Best_S1", "Best_S2", "Best_S3", "DriverTheoBest"])


def theoretical_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap of each ideal lap to the best ideal lap of the session."""
    return driver_session_level(_metrics(spark, base_dir), ["TheoreticalDelta"])


def driver_session_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank, gap to leader, gap to teammate and ideal-lap gap per driver-session and team."""
    return _metrics(spark, base_dir).select(*DRIVER_SESSION, "TeamName", "SessionRank", "DeltaToLeader",
                                            "DeltaToTeammate", "TheoreticalDelta")


def session_metric_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four metrics spread to one column per metric and session type."""
    return session_pivot(_metrics(spark, base_dir))


def _conditions(spark, base_dir, with_weather):
    laps = lap_table(spark, base_dir, with_weather=with_weather, columns=FEATURE_LAP_COLUMNS)
    return with_weekend_conditions(team_session_summary(laps).repartition(*WEEKEND))


def sprint_weekends(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 for weekends whose loaded laps include a sprint session, else 0."""
    return _conditions(spark, base_dir, False).groupBy(*WEEKEND).agg(F.max("IsSprint").alias("IsSprint"))


def weekend_top_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top speed-trap reading of each driver over the whole weekend."""
    laps = lap_table(spark, base_dir, with_weather=False, columns=(*ENTRY, "SpeedST"))
    return laps.groupBy(*ENTRY).agg(F.max("SpeedST").alias("MaxSpeedST"))


def weekend_rain_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """1 for weekends on which any lap had rain reported, else 0."""
    return _conditions(spark, base_dir, True).groupBy(*WEEKEND).agg(F.max("WeekendRainFlag").alias("WeekendRainFlag"))


def pre_quali_track_temp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean track temperature of the last session before qualifying, else of the weekend."""
    return _conditions(spark, base_dir, True).groupBy(*WEEKEND).agg(F.max("AvgPreQualiTemp").alias("AvgPreQualiTemp"))


def pre_quali_laps_frame(laps: DataFrame, config: RacingConfig = DEFAULT) -> DataFrame:
    """Laps of the last session before qualifying, with the weekend's IsSprint."""
    flags = laps.groupBy(*WEEKEND).agg(
        F.max(F.col("SessionType").isin(list(config.sprint_sessions)).cast("int")).alias("IsSprint"))
    with_flag = laps.join(flags, list(WEEKEND), "inner")
    pre = (((F.col("IsSprint") == 0) & (F.col("SessionType") == "FP3"))
           | ((F.col("IsSprint") == 1) & (F.col("Year") < config.sprint_cutover_year) & (F.col("SessionType") == "FP1"))
           | ((F.col("IsSprint") == 1) & (F.col("Year") >= config.sprint_cutover_year) & (F.col("SessionType") == "SQ")))
    return with_flag.filter(pre)


def pre_quali_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Laps of the last session before qualifying on each weekend."""
    laps = lap_table(spark, base_dir, columns=(*DRIVER_SESSION, "lap_number", "TrackTemp"))
    return pre_quali_laps_frame(laps).select(*DRIVER_SESSION, "lap_number", "IsSprint", "TrackTemp")


def driver_session_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One lap per driver-session: the fastest, then the smaller team name (NULL last),
    then the smaller lap number."""
    laps = lap_table(spark, base_dir, with_weather=False, columns=(*DRIVER_SESSION, "TeamName", "lap_number", "LapTime"))
    order = [F.col("LapTime").isNull(), F.col("LapTime"), F.col("TeamName").isNull(), F.col("TeamName"),
             F.col("lap_number")]
    return keep_first(laps, DRIVER_SESSION, order)


def qualifying_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best lap, rank and gap to the leader of every qualifying driver-session."""
    laps = lap_table(spark, base_dir, with_weather=False, columns=FEATURE_LAP_COLUMNS, session_types=("Q",))
    metrics = with_session_metrics(team_session_summary(laps).repartition(*WEEKEND))
    return driver_session_level(metrics, ["DriverBestLap", "SessionRank", "DeltaToLeader"])


def recent_q_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean qualifying rank over each driver's previous three qualifying weekends."""
    laps = lap_table(spark, base_dir, with_weather=False, columns=FEATURE_LAP_COLUMNS, session_types=("Q",))
    q = qualifying_frame(with_session_metrics(team_session_summary(laps).repartition(*WEEKEND)))
    return recent_form_frame(q).select(*ENTRY, "RoundNumber", "SessionRank", "RecentQForm")


def prior_year_qualifying(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last year's qualifying rank and gap of the same driver at the same event."""
    laps = lap_table(spark, base_dir, with_weather=False, columns=FEATURE_LAP_COLUMNS)
    table = with_session_metrics(team_session_summary(laps).repartition(*WEEKEND))
    return prior_year_frame(entries_frame(table), qualifying_frame(table)).select(
        *ENTRY, "Q_Rank_LastYear", "Q_Delta_LastYear")


def lap_clean_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounds seen in the lap table, renumbered 1, 2, 3... per series and season."""
    laps = lap_table(spark, base_dir, with_weather=False, columns=("series_id", "Year", "RoundNumber"))
    return clean_rounds(laps, ["series_id", "Year"], "RoundNumber")


def driver_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling driver points after the previous clean round, for every lap-table entry."""
    laps = lap_table(spark, base_dir, with_weather=False, columns=FEATURE_LAP_COLUMNS)
    entries = entries_frame(team_session_summary(laps))
    snaps = read_table(spark, base_dir, "standings_snapshots")
    out = driver_momentum_frame(entries, driver_points_frame(driver_standings_frame(snaps)))
    return out.select(*ENTRY, "RoundNumber", "CleanRound", "driver_points_last_3")


def team_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling constructor points (through the team-name lookup) after the previous clean round."""
    laps = lap_table(spark, base_dir, with_weather=False, columns=FEATURE_LAP_COLUMNS)
    summary = team_session_summary(laps)
    snaps = read_table(spark, base_dir, "standings_snapshots")
    out = team_momentum_frame(summary, entries_frame(summary),
                              team_points_frame(constructor_standings_frame(snaps)),
                              read_table(spark, base_dir, "team_map"))
    return out.select(*ENTRY, "TeamName", "TeamSlug", "team_points_last_3")


def event_track_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Track type of every race event name of the calendar (NULL when not listed)."""
    cal = read_table(spark, base_dir, "event_calendar")
    names = cal.filter(F.col("round_number") > 0).select(F.col("event_name").alias("EventName")).distinct()
    return map_lookup(names, "EventName", read_table(spark, base_dir, "track_types"),
                      "event_name", "track_type", "TrackType")


def team_slugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Constructor slug of every entrant name in the lap table (NULL when not listed)."""
    laps = lap_table(spark, base_dir, with_weather=False, columns=("TeamName",))
    names = laps.filter(F.col("TeamName").isNotNull()).select("TeamName").distinct()
    return map_lookup(names, "TeamName", read_table(spark, base_dir, "team_map"), "team_name", "team_slug", "TeamSlug")


def track_type_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four 0/1 track-type columns for every weekend of the lap table."""
    laps = lap_table(spark, base_dir, with_weather=False, columns=WEEKEND)
    weekends = laps.select(*WEEKEND).distinct()
    return track_one_hot_frame(weekends, read_table(spark, base_dir, "track_types"))


def pre_qualifying_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table without each weekend's own qualifying, for weekends yet to qualify."""
    drivers, constructors = standings_frames(read_table(spark, base_dir, "standings_snapshots"))
    return pre_qualifying_frame(lap_table(spark, base_dir, columns=FEATURE_LAP_COLUMNS), drivers, constructors,
                                read_table(spark, base_dir, "track_types"), read_table(spark, base_dir, "team_map"))


def build_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide feature table."""
    return feature_table(spark, base_dir)
