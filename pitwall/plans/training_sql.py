"""DuckDB statements for the deterministic training-preparation jobs."""

from pitwall.config import SESSION_METRICS as _METRICS, SESSION_TYPES as _SESSIONS, TRACK_TYPES as _TRACKS
from pitwall.plans.features_sql import FEATURE_TABLE_WITH

# Model inputs in order: names (coded), weekend values, track columns, non-qualifying session
# metrics, last year's qualifying result.
_FEATURES = (["Driver", "TeamName", "EventName", "IsSprint", "RecentQForm", "driver_points_last_3",
              "team_points_last_3", "WeekendRainFlag", "AvgPreQualiTemp", "MaxSpeedST"]
             + [f"Track_{t}" for t in _TRACKS]
             + [f"{m}_{s}" for m in _METRICS for s in _SESSIONS if s != "Q"]
             + ["Q_Rank_LastYear", "Q_Delta_LastYear"])

MODEL_FEATURE_COLUMNS = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{n}')" for i, n in enumerate(_FEATURES)) + ") t(position, feature)"

_SPLIT_CTE = """,
split_rows AS (
  SELECT *, CASE WHEN Year < 2025 THEN 'train' ELSE 'test' END AS split, SessionRank_Q AS label
  FROM feature_table WHERE SessionRank_Q IS NOT NULL AND Year <= 2025),
codes AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT 'Driver' AS column_name, Driver AS value FROM feature_table
        UNION SELECT DISTINCT 'TeamName', TeamName FROM feature_table
        UNION SELECT DISTINCT 'EventName', EventName FROM feature_table))"""

TEMPORAL_SPLIT = FEATURE_TABLE_WITH + _SPLIT_CTE + """
SELECT series_id, Year, EventName, Driver, TeamName, split, label FROM split_rows"""

CATEGORY_CODES = FEATURE_TABLE_WITH + _SPLIT_CTE + "\nSELECT * FROM codes"


def _value(name: str) -> str:
    if name in ("Driver", "TeamName", "EventName"):
        return f"CAST((SELECT code FROM codes c WHERE c.column_name = '{name}' AND c.value = s.{name}) AS DOUBLE)"
    return f"CAST(s.{name} AS DOUBLE)"


MODEL_INPUTS = FEATURE_TABLE_WITH + _SPLIT_CTE + """
SELECT s.series_id, s.Year, s.EventName, s.Driver, s.TeamName, s.split, s.label,
       [""" + ", ".join(_value(n) for n in _FEATURES) + """] AS features
FROM split_rows s"""


def _earlier_mean(name: str) -> str:
    return (f"(SELECT avg(o.label) FROM placed o WHERE o.series_id = s.series_id AND o.{name} = s.{name} "
            f"AND (o.Year < s.Year OR o.Year = s.Year AND o.RoundNumber < s.RoundNumber)) AS {name}_mean")


NAME_LABEL_MEANS = FEATURE_TABLE_WITH + _SPLIT_CTE + """,
event_round AS (
  SELECT series_id, season AS Year, event_name AS EventName, min(round_number) AS RoundNumber
  FROM event_calendar WHERE round_number > 0 GROUP BY ALL),
placed AS (SELECT * FROM (SELECT series_id, Year, EventName, Driver, TeamName, label FROM split_rows)
           JOIN event_round USING (series_id, Year, EventName))
SELECT series_id, Year, EventName, Driver, TeamName, """ + ", ".join(
    _earlier_mean(n) for n in ("Driver", "TeamName", "EventName")) + """
FROM placed s"""

FEATURE_DRIFT = f"""
WITH inputs AS ({MODEL_INPUTS}),
listed AS ({MODEL_FEATURE_COLUMNS}),
given AS (
  SELECT feature, split, round(i.features[position], 6) AS v
  FROM inputs i, listed WHERE feature NOT IN ('Driver', 'TeamName', 'EventName')),
counted AS (
  SELECT feature, v, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'test') AS b
  FROM given WHERE v IS NOT NULL GROUP BY ALL),
apart AS (
  SELECT feature, abs(sum(a) OVER upto / nullif(sum(a) OVER every, 0) - sum(b) OVER upto / nullif(sum(b) OVER every, 0)) AS d
  FROM counted WINDOW upto AS (PARTITION BY feature ORDER BY v), every AS (PARTITION BY feature))
SELECT feature, avg(CAST(v IS NULL AS INTEGER)) FILTER (split = 'train') AS train_missing,
       avg(CAST(v IS NULL AS INTEGER)) FILTER (split = 'test') AS test_missing,
       (SELECT max(d) FROM apart p WHERE p.feature = g.feature) AS distance
FROM given g GROUP BY feature"""
