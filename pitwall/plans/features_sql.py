"""DuckDB statements that compute the feature jobs independently, on top of the lap-table
statement of the ingest."""

from pitwall.config import SESSION_METRICS as _METRICS, SESSION_TYPES as _SESSIONS, TRACK_TYPES as _TRACKS
from pitwall.plans.ingest_sql import LAPS_WITH
from pitwall.plans.standings_sql import SNAPSHOTS_CTE

_S = "series_id, Year, EventName, SessionType"
_DS = _S + ", Driver"

FEATURE_CTE = f"""
ds_best AS (
  SELECT {_DS}, min(LapTime) AS DriverBestLap, min(Sector1Time) AS Best_S1,
         min(Sector2Time) AS Best_S2, min(Sector3Time) AS Best_S3
  FROM lap_table GROUP BY ALL),
ds_rank AS (
  SELECT *, Best_S1 + Best_S2 + Best_S3 AS DriverTheoBest,
         min(DriverBestLap) OVER (PARTITION BY {_S}) AS MinLapTime,
         CASE WHEN DriverBestLap IS NOT NULL THEN
              CAST(dense_rank() OVER (PARTITION BY {_S} ORDER BY DriverBestLap) AS DOUBLE) END AS SessionRank
  FROM ds_best),
ds_metrics AS (
  SELECT *, DriverBestLap - MinLapTime AS DeltaToLeader,
         DriverTheoBest - min(DriverTheoBest) OVER (PARTITION BY {_S}) AS TheoreticalDelta
  FROM ds_rank),
dt_best AS (
  SELECT {_DS}, TeamName, min(LapTime) AS best_lap FROM lap_table GROUP BY ALL),
team_best AS (
  SELECT {_S}, TeamName, min(LapTime) AS team_best FROM lap_table WHERE TeamName IS NOT NULL GROUP BY ALL),
dt_metrics AS (
  SELECT d.series_id, d.Year, d.EventName, d.SessionType, d.Driver, d.TeamName,
         m.SessionRank, m.DeltaToLeader, m.DriverBestLap - t.team_best AS DeltaToTeammate, m.TheoreticalDelta
  FROM dt_best d
  JOIN ds_metrics m USING ({_DS})
  LEFT JOIN team_best t ON d.series_id = t.series_id AND d.Year = t.Year AND d.EventName = t.EventName
       AND d.SessionType = t.SessionType AND d.TeamName = t.TeamName),
metric_pivot AS (
  SELECT series_id, Year, EventName, Driver, TeamName,
         {", ".join(f"avg(CASE WHEN SessionType = '{s}' THEN {m} END) AS {m}_{s}" for m in _METRICS for s in _SESSIONS)}
  FROM dt_metrics WHERE TeamName IS NOT NULL GROUP BY ALL),
sprint AS (
  SELECT series_id, Year, EventName,
         CAST(max(CASE WHEN SessionType IN ('SQ', 'SS') THEN 1 ELSE 0 END) AS INTEGER) AS IsSprint
  FROM lap_table GROUP BY ALL),
rain AS (
  SELECT series_id, Year, EventName, CAST(max(CASE WHEN Rainfall THEN 1 ELSE 0 END) AS INTEGER) AS WeekendRainFlag
  FROM lap_table GROUP BY ALL),
top_speed AS (
  SELECT series_id, Year, EventName, Driver, max(SpeedST) AS MaxSpeedST FROM lap_table GROUP BY ALL),
pre_laps AS (
  SELECT l.*, s.IsSprint FROM lap_table l JOIN sprint s USING (series_id, Year, EventName)
  WHERE (s.IsSprint = 0 AND l.SessionType = 'FP3')
     OR (s.IsSprint = 1 AND l.Year <= 2023 AND l.SessionType = 'FP1')
     OR (s.IsSprint = 1 AND l.Year >= 2024 AND l.SessionType = 'SQ')),
pre_temp AS (
  SELECT w.series_id, w.Year, w.EventName, coalesce(p.t, w.t) AS AvgPreQualiTemp
  FROM (SELECT series_id, Year, EventName, avg(TrackTemp) AS t FROM lap_table GROUP BY ALL) w
  LEFT JOIN (SELECT series_id, Year, EventName, avg(TrackTemp) AS t FROM pre_laps GROUP BY ALL) p
  USING (series_id, Year, EventName)),
weekend_round AS (
  SELECT DISTINCT series_id, Year, EventName, RoundNumber FROM lap_table),
quali AS (
  SELECT m.series_id, m.Year, m.EventName, m.SessionType, m.Driver, m.DriverBestLap, m.SessionRank, m.DeltaToLeader,
         r.RoundNumber
  FROM ds_metrics m JOIN weekend_round r USING (series_id, Year, EventName) WHERE m.SessionType = 'Q'),
form AS (
  SELECT *, avg(SessionRank) OVER (PARTITION BY series_id, Driver ORDER BY Year, RoundNumber, EventName
                                   ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS RecentQForm
  FROM quali),
entries AS (
  SELECT DISTINCT series_id, Year, EventName, Driver, RoundNumber FROM lap_table),
lap_rounds AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY series_id, Year ORDER BY RoundNumber) AS INTEGER) AS CleanRound
  FROM (SELECT DISTINCT series_id, Year, RoundNumber FROM lap_table)),
last_year AS (
  SELECT e.series_id, e.Year, e.EventName, e.Driver, q.SessionRank AS Q_Rank_LastYear, q.DeltaToLeader AS Q_Delta_LastYear
  FROM entries e LEFT JOIN quali q
    ON q.series_id = e.series_id AND q.EventName = e.EventName AND q.Driver = e.Driver AND q.Year = e.Year - 1),
track AS (
  SELECT w.series_id, w.Year, w.EventName, t.track_type AS TrackType
  FROM (SELECT DISTINCT series_id, Year, EventName FROM lap_table) w
  LEFT JOIN track_types t ON t.event_name = w.EventName),
track_hot AS (
  SELECT series_id, Year, EventName,
         {", ".join(f"CAST(coalesce(TrackType = '{t}', false) AS INTEGER) AS Track_{t}" for t in _TRACKS)}
  FROM track)"""

MOMENTUM_CTE = SNAPSHOTS_CTE + """,
driver_mom AS (
  SELECT e.series_id, e.Year, e.EventName, e.Driver, e.RoundNumber, r.CleanRound,
         CAST(coalesce(p.driver_points_last_3, 0) AS DOUBLE) AS driver_points_last_3
  FROM entries e JOIN lap_rounds r USING (series_id, Year, RoundNumber)
  LEFT JOIN driver_points p ON p.series_id = e.series_id AND p.season = e.Year AND p.Driver = e.Driver
       AND p.CleanRound = r.CleanRound - 1),
team_entries AS (
  SELECT DISTINCT series_id, Year, EventName, Driver, TeamName, RoundNumber FROM lap_table WHERE TeamName IS NOT NULL),
team_mom AS (
  SELECT e.series_id, e.Year, e.EventName, e.Driver, e.TeamName, m.team_slug AS TeamSlug,
         CAST(coalesce(p.team_points_last_3, 0) AS DOUBLE) AS team_points_last_3
  FROM team_entries e JOIN lap_rounds r USING (series_id, Year, RoundNumber)
  LEFT JOIN team_map m ON m.team_name = e.TeamName
  LEFT JOIN team_points p ON p.series_id = e.series_id AND p.season = e.Year AND p.TeamName = m.team_slug
       AND p.CleanRound = r.CleanRound - 1)"""

FEATURES_WITH = LAPS_WITH + "," + FEATURE_CTE
FEATURES_MOMENTUM_WITH = FEATURES_WITH + "," + MOMENTUM_CTE

DRIVER_BEST_LAPS = FEATURES_WITH + f"\nSELECT {_DS}, DriverBestLap, MinLapTime FROM ds_metrics"
SESSION_RANKS = FEATURES_WITH + f"\nSELECT {_DS}, SessionRank FROM ds_metrics"
GAP_TO_LEADER = FEATURES_WITH + f"\nSELECT {_DS}, DeltaToLeader FROM ds_metrics"
GAP_TO_TEAMMATE = FEATURES_WITH + f"\nSELECT {_DS}, TeamName, DeltaToTeammate FROM dt_metrics"
THEORETICAL_BEST_LAPS = FEATURES_WITH + f"\nSELECT {_DS}, Best_S1, Best_S2, Best_S3, DriverTheoBest FROM ds_metrics"
THEORETICAL_GAPS = FEATURES_WITH + f"\nSELECT {_DS}, TheoreticalDelta FROM ds_metrics"
DRIVER_SESSION_METRICS = FEATURES_WITH + "\nSELECT * FROM dt_metrics"
SESSION_METRIC_PIVOT = FEATURES_WITH + "\nSELECT * FROM metric_pivot"
SPRINT_WEEKENDS = FEATURES_WITH + "\nSELECT * FROM sprint"
WEEKEND_TOP_SPEED = FEATURES_WITH + "\nSELECT * FROM top_speed"
WEEKEND_RAIN_FLAG = FEATURES_WITH + "\nSELECT * FROM rain"
PRE_QUALI_TRACK_TEMP = FEATURES_WITH + "\nSELECT * FROM pre_temp"
PRE_QUALI_LAPS = FEATURES_WITH + f"\nSELECT {_DS}, lap_number, IsSprint, TrackTemp FROM pre_laps"
DRIVER_SESSION_ROWS = FEATURES_WITH + f"""
SELECT {_DS}, TeamName, lap_number, LapTime FROM (
  SELECT *, row_number() OVER (PARTITION BY {_DS} ORDER BY LapTime, TeamName NULLS LAST, lap_number) AS rn
  FROM lap_table) WHERE rn = 1"""
QUALIFYING_RESULTS = FEATURES_WITH + f"\nSELECT {_DS}, DriverBestLap, SessionRank, DeltaToLeader FROM quali"
RECENT_Q_FORM = FEATURES_WITH + "\nSELECT series_id, Year, EventName, Driver, RoundNumber, SessionRank, RecentQForm FROM form"
PRIOR_YEAR_QUALIFYING = FEATURES_WITH + "\nSELECT * FROM last_year"
LAP_CLEAN_ROUNDS = FEATURES_WITH + "\nSELECT * FROM lap_rounds"
EVENT_TRACK_TYPES = """
SELECT e.event_name AS EventName, t.track_type AS TrackType
FROM (SELECT DISTINCT event_name FROM event_calendar WHERE round_number > 0) e
LEFT JOIN track_types t ON t.event_name = e.event_name"""
TEAM_SLUGS = FEATURES_WITH + """
SELECT n.TeamName, m.team_slug AS TeamSlug
FROM (SELECT DISTINCT TeamName FROM lap_table WHERE TeamName IS NOT NULL) n
LEFT JOIN team_map m ON m.team_name = n.TeamName"""
TRACK_TYPE_ONE_HOT = FEATURES_WITH + "\nSELECT * FROM track_hot"
DRIVER_MOMENTUM = FEATURES_MOMENTUM_WITH + "\nSELECT * FROM driver_mom"
TEAM_MOMENTUM = FEATURES_MOMENTUM_WITH + "\nSELECT * FROM team_mom"

_FEATURE_TABLE_CTE = """,
feature_table AS (
  SELECT p.series_id, p.Driver, p.TeamName, p.Year, p.EventName, s.IsSprint, f.RecentQForm,
         d.driver_points_last_3, t.team_points_last_3, r.WeekendRainFlag, pt.AvgPreQualiTemp, ts.MaxSpeedST,
         """ + ", ".join(f"h.Track_{t}" for t in _TRACKS) + """,
         """ + ", ".join(f"p.{m}_{s}" for m in _METRICS for s in _SESSIONS) + """,
         ly.Q_Rank_LastYear, ly.Q_Delta_LastYear
  FROM metric_pivot p
  JOIN sprint s USING (series_id, Year, EventName)
  JOIN rain r USING (series_id, Year, EventName)
  JOIN pre_temp pt USING (series_id, Year, EventName)
  JOIN track_hot h USING (series_id, Year, EventName)
  JOIN top_speed ts USING (series_id, Year, EventName, Driver)
  LEFT JOIN form f ON f.series_id = p.series_id AND f.Year = p.Year AND f.EventName = p.EventName AND f.Driver = p.Driver
  JOIN driver_mom d USING (series_id, Year, EventName, Driver)
  JOIN team_mom t USING (series_id, Year, EventName, Driver, TeamName)
  JOIN last_year ly USING (series_id, Year, EventName, Driver)
  WHERE f.RecentQForm IS NOT NULL AND pt.AvgPreQualiTemp IS NOT NULL AND ts.MaxSpeedST IS NOT NULL)"""

# The feature table as a WITH prefix for the training and evaluation statements.
FEATURE_TABLE_WITH = FEATURES_MOMENTUM_WITH + _FEATURE_TABLE_CTE
BUILD_FEATURE_TABLE = FEATURE_TABLE_WITH + "\nSELECT * FROM feature_table"
PRE_QUALIFYING_FEATURES = FEATURES_MOMENTUM_WITH + """,
before AS (
  SELECT * FROM lap_table WHERE SessionType <> 'Q'),
before_entries AS (
  SELECT DISTINCT series_id, Year, EventName, Driver, TeamName, RoundNumber FROM before WHERE TeamName IS NOT NULL),
before_weekend AS (
  SELECT b.series_id, b.Year, b.EventName, CAST(max(CASE WHEN Rainfall THEN 1 ELSE 0 END) AS INTEGER) AS WeekendRainFlag,
         coalesce(avg(TrackTemp) FILTER (SessionType = CASE WHEN IsSprint = 0 THEN 'FP3' WHEN b.Year <= 2023 THEN 'FP1'
                                                       ELSE 'SQ' END), avg(TrackTemp)) AS AvgPreQualiTemp
  FROM before b JOIN sprint USING (series_id, Year, EventName) GROUP BY ALL),
before_speed AS (
  SELECT series_id, Year, EventName, Driver, max(SpeedST) AS MaxSpeedST FROM before GROUP BY ALL),
earlier AS (
  SELECT e.series_id, e.Year, e.EventName, e.Driver, q.SessionRank,
         row_number() OVER (PARTITION BY e.series_id, e.Year, e.EventName, e.Driver
                            ORDER BY q.Year DESC, q.RoundNumber DESC, q.EventName DESC) AS latest
  FROM entries e JOIN quali q ON q.series_id = e.series_id AND q.Driver = e.Driver
       AND (q.Year < e.Year OR (q.Year = e.Year AND q.RoundNumber < e.RoundNumber))),
form_before AS (
  SELECT series_id, Year, EventName, Driver, avg(SessionRank) AS RecentQForm FROM earlier WHERE latest <= 3 GROUP BY ALL)
SELECT b.series_id, b.Driver, b.TeamName, b.Year, b.EventName, s.IsSprint, f.RecentQForm,
       coalesce(d.driver_points_last_3, 0) AS driver_points_last_3,
       coalesce(t.team_points_last_3, 0) AS team_points_last_3, w.WeekendRainFlag, w.AvgPreQualiTemp, v.MaxSpeedST,
       """ + ", ".join(f"h.Track_{t}" for t in _TRACKS) + """,
       """ + ", ".join(f"p.{m}_{s}" for m in _METRICS for s in _SESSIONS if s != "Q" or m == "SessionRank") + """,
       l.Q_Rank_LastYear, l.Q_Delta_LastYear
FROM before_entries b
JOIN sprint s USING (series_id, Year, EventName)
JOIN before_weekend w USING (series_id, Year, EventName)
JOIN track_hot h USING (series_id, Year, EventName)
JOIN before_speed v USING (series_id, Year, EventName, Driver)
JOIN metric_pivot p USING (series_id, Year, EventName, Driver, TeamName)
LEFT JOIN form_before f USING (series_id, Year, EventName, Driver)
LEFT JOIN driver_mom d USING (series_id, Year, EventName, Driver)
LEFT JOIN team_mom t USING (series_id, Year, EventName, Driver, TeamName)
LEFT JOIN last_year l USING (series_id, Year, EventName, Driver)"""
LIVE_SESSION_RANKS = FEATURES_WITH + f"\nSELECT {_DS}, SessionRank, DeltaToLeader FROM ds_metrics"
LIVE_WEEKEND_CONDITIONS = FEATURES_WITH + """
SELECT r.series_id, r.Year, r.EventName, r.WeekendRainFlag, p.AvgPreQualiTemp
FROM rain r JOIN pre_temp p USING (series_id, Year, EventName)"""
