"""Per-session pace metrics: best laps, ranks, gaps and ideal laps.

The lap rows are first aggregated to one row per driver, session and team name (map-side
combined, so no task ever holds a whole session's laps). Every metric after that is a
window over those few rows per session. The summary is hash-partitioned once by weekend,
and all later windows (weekend, session, driver-session, team) and the per-entry pivot
reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.config import DEFAULT, DRIVER_SESSION, SESSION, WEEKEND, RacingConfig
from pitwall.session import materialize_table, tasks_for


def team_session_summary(laps: DataFrame, keys: Sequence[str] = DRIVER_SESSION, team: str = "TeamName",
                         carry: Sequence[str] = ("RoundNumber",)) -> DataFrame:
    """One row per driver-session and team name: best lap and sectors, top speed and, when
    the laps carry weather, a rain flag and the track-temperature sum and count.

    ``carry`` names columns that are constant within a weekend (kept as grouping keys).
    """
    cols = set(laps.columns)
    aggs = [F.min("LapTime").alias("best_lap"),
            F.min("Sector1Time").alias("best_s1"),
            F.min("Sector2Time").alias("best_s2"),
            F.min("Sector3Time").alias("best_s3"),
            F.max("SpeedST").alias("top_speed"),
            F.count(F.lit(1)).alias("n_laps")]
    if "Rainfall" in cols:
        aggs.append(F.max(F.col("Rainfall").cast("int")).alias("rain"))
    if "TrackTemp" in cols:
        aggs += [F.sum("TrackTemp").alias("temp_sum"), F.count("TrackTemp").alias("temp_n")]
    group = list(keys) + [team] + [c for c in carry if c in cols]
    return laps.groupBy(*group).agg(*aggs)


def with_session_metrics(summary: DataFrame, session: Sequence[str] = SESSION, driver: str = "Driver",
                         team: str = "TeamName") -> DataFrame:
    """Add the driver-session and session metrics to a :func:`team_session_summary`.

    DriverBestLap, Best_S1..3 and DriverTheoBest are per driver-session; MinLapTime,
    SessionRank (dense, 1 = fastest, NULL stays NULL), DeltaToLeader and TheoreticalDelta
    compare them within the session; DeltaToTeammate compares DriverBestLap with the best
    lap of anyone under this team name in the session. So the faster teammate gets 0, and a
    driver listed under two names can be ahead of one of them. A NULL team name gets a NULL
    teammate gap.
    """
    session = list(session)
    w_ds = Window.partitionBy(*session, driver)
    w_s = Window.partitionBy(*session)
    w_rank = Window.partitionBy(*session).orderBy(F.col("DriverBestLap").asc_nulls_last())
    w_team = Window.partitionBy(*session, team)
    best = F.col("DriverBestLap")
    theo = F.col("DriverTheoBest")
    return (summary
            .withColumn("DriverBestLap", F.min("best_lap").over(w_ds))
            .withColumn("Best_S1", F.min("best_s1").over(w_ds))
            .withColumn("Best_S2", F.min("best_s2").over(w_ds))
            .withColumn("Best_S3", F.min("best_s3").over(w_ds))
            .withColumn("DriverTheoBest", F.col("Best_S1") + F.col("Best_S2") + F.col("Best_S3"))
            .withColumn("MinLapTime", F.min(best).over(w_s))
            .withColumn("SessionRank", F.when(best.isNotNull(), F.dense_rank().over(w_rank).cast("double")))
            .withColumn("DeltaToLeader", best - F.col("MinLapTime"))
            .withColumn("TheoSessionBest", F.min(theo).over(w_s))
            .withColumn("TheoreticalDelta", theo - F.col("TheoSessionBest"))
            .withColumn("TeamBestLap", F.when(F.col(team).isNotNull(), F.min("best_lap").over(w_team)))
            .withColumn("DeltaToTeammate", best - F.col("TeamBestLap")))


def with_weekend_conditions(summary: DataFrame, config: RacingConfig = DEFAULT,
                            weekend: Sequence[str] = WEEKEND, driver: str = "Driver",
                            session_col: str = "SessionType", year: str = "Year") -> DataFrame:
    """Add weekend-level columns to a :func:`team_session_summary` with windows over the weekend.

    IsSprint: 1 when any lap of the weekend is from a sprint session (as seen in the laps
    loaded). MaxSpeedST: the driver's top speed over the weekend. With weather columns:
    WeekendRainFlag (1 when any lap had rain, NULL rain counts as none) and AvgPreQualiTemp,
    the mean track temperature of the last session before qualifying (FP3 on conventional
    weekends, FP1 on sprint weekends before ``sprint_cutover_year``, SQ from then on), else
    of the whole weekend. Each value is computed once per weekend, so all rows agree.
    """
    weekend = list(weekend)
    w = Window.partitionBy(*weekend)
    w_entry = Window.partitionBy(*weekend, driver)
    sprint = F.col(session_col).isin(list(config.sprint_sessions)).cast("int")
    out = (summary
           .withColumn("IsSprint", F.max(sprint).over(w))
           .withColumn("MaxSpeedST", F.max("top_speed").over(w_entry)))
    if "rain" in summary.columns:
        out = out.withColumn("WeekendRainFlag", F.coalesce(F.max("rain").over(w), F.lit(0)))
    if "temp_sum" in summary.columns:
        pre = (((F.col("IsSprint") == 0) & (F.col(session_col) == "FP3"))
               | ((F.col("IsSprint") == 1) & (F.col(year) < config.sprint_cutover_year) & (F.col(session_col) == "FP1"))
               | ((F.col("IsSprint") == 1) & (F.col(year) >= config.sprint_cutover_year) & (F.col(session_col) == "SQ")))
        pre_mean = F.try_divide(F.sum(F.when(pre, F.col("temp_sum"))).over(w),
                                F.sum(F.when(pre, F.col("temp_n"))).over(w).cast("double"))
        all_mean = F.try_divide(F.sum("temp_sum").over(w), F.sum("temp_n").over(w).cast("double"))
        out = (out.withColumn("_pre_mean", pre_mean).withColumn("_all_mean", all_mean)
               .withColumn("AvgPreQualiTemp", F.coalesce("_pre_mean", "_all_mean"))
               .drop("_pre_mean", "_all_mean"))
    return out


def stored_summary(laps: DataFrame) -> DataFrame:
    """A :func:`team_session_summary`, partitioned by weekend. It is written first, so that its
    size tells how many tasks the windows over it need."""
    summary = materialize_table(team_session_summary(laps), "session-summary")
    return summary.repartition(tasks_for(summary.sparkSession, summary.count()), *WEEKEND)


def session_table(laps: DataFrame, config: RacingConfig = DEFAULT, materialize: bool = False) -> DataFrame:
    """Team-grain summary with every session and weekend metric, partitioned by weekend.

    ``materialize`` checkpoints the result; the feature table reads it several times.
    """
    summary = stored_summary(laps) if materialize else team_session_summary(laps).repartition(*WEEKEND)
    table = with_weekend_conditions(with_session_metrics(summary), config)
    return table.checkpoint(eager=True) if materialize else table


def driver_session_level(table: DataFrame, columns: Sequence[str], keys: Sequence[str] = DRIVER_SESSION) -> DataFrame:
    """One row per driver-session from the team-grain table; ``columns`` are constant per
    driver-session, so ``max`` just picks the value."""
    return table.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])


def session_pivot(table: DataFrame, config: RacingConfig = DEFAULT, keys: Sequence[str] = WEEKEND,
                  driver: str = "Driver", team: str = "TeamName", session_col: str = "SessionType",
                  carry: Sequence[str] = ()) -> DataFrame:
    """One row per (weekend, driver, team name) with one column ``<metric>_<session>`` per
    metric and session type: the mean over the group's rows of that session (NULLs skipped,
    NULL when none). All columns are present whatever sessions ran. Rows with a NULL team
    name are left out. ``carry`` columns are constant per group and kept."""
    aggs = [F.avg(F.when(F.col(session_col) == s, F.col(m))).alias(f"{m}_{s}")
            for m in config.metrics for s in config.session_types]
    aggs += [F.max(c).alias(c) for c in carry]
    return (table.filter(F.col(team).isNotNull())
            .groupBy(*keys, driver, team).agg(*aggs))
