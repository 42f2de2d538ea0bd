"""DuckDB statements for the stand-in scoring jobs."""

from pitwall.plans.features_sql import FEATURE_TABLE_WITH

_EVAL_CTE = """,
test_rows AS (
  SELECT * FROM feature_table WHERE Year = 2025 AND SessionRank_Q IS NOT NULL),
scores AS (
  SELECT 'form' AS model, series_id, Year, EventName, Driver, TeamName, SessionRank_Q AS True_Rank,
         CAST(RecentQForm AS DOUBLE) AS Raw_Prediction FROM test_rows
  UNION ALL
  SELECT 'fp1', series_id, Year, EventName, Driver, TeamName, SessionRank_Q, coalesce(SessionRank_FP1, 99.0)
  FROM test_rows),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY model, series_id, EventName
                                    ORDER BY Raw_Prediction, Driver, TeamName) AS INTEGER) AS Predicted_Rank
  FROM scores),
picks AS (SELECT * FROM ranked WHERE Predicted_Rank = 1),
winners AS (
  SELECT series_id, EventName, min(Driver) AS Driver FROM feature_table
  WHERE Year = 2025 AND SessionRank_Q = 1 GROUP BY ALL),
report AS (
  SELECT p.series_id, p.EventName, p.model, w.Driver AS Actual_Driver, p.Driver AS Pick_Driver,
         CAST(p.True_Rank AS INTEGER) AS Pick_Position, CAST(p.True_Rank AS INTEGER) = 1 AS Hit
  FROM picks p JOIN winners w USING (series_id, EventName)),
board AS (
  SELECT a.model, a.overall_mae, p.pick_mae, p.pole_hits, 100.0 * p.pole_hits / p.events AS pole_accuracy,
         p.top3_accuracy
  FROM (SELECT model, avg(abs(True_Rank - Raw_Prediction)) AS overall_mae FROM ranked GROUP BY model) a
  JOIN (SELECT model, avg(abs(1 - True_Rank)) AS pick_mae, count(*) FILTER (WHERE True_Rank = 1) AS pole_hits,
               count(DISTINCT (series_id, EventName)) AS events,
               100.0 * avg(CASE WHEN True_Rank <= 3 THEN 1.0 ELSE 0.0 END) AS top3_accuracy
        FROM picks GROUP BY model) p USING (model))"""

_W = FEATURE_TABLE_WITH + _EVAL_CTE

STAND_IN_RANKED_PREDICTIONS = _W + "\nSELECT * FROM ranked"
STAND_IN_POLE_PICKS = _W + "\nSELECT * FROM picks"
PICK_OUTCOMES = _W + """
SELECT model, series_id, EventName, Driver, True_Rank, True_Rank = 1 AS Pole_Hit, abs(1 - True_Rank) AS P1_Error
FROM picks"""
OVERALL_MAE = _W + "\nSELECT model, overall_mae FROM board"
POLE_ACCURACY = _W + """
SELECT model, count(DISTINCT (series_id, EventName)) AS events, count(*) FILTER (WHERE True_Rank = 1) AS pole_hits,
       100.0 * count(*) FILTER (WHERE True_Rank = 1) / count(DISTINCT (series_id, EventName)) AS pole_accuracy
FROM picks GROUP BY model"""
PICK_MAE = _W + "\nSELECT model, pick_mae FROM board"
TOP3_ACCURACY = _W + "\nSELECT model, top3_accuracy FROM board"
MODEL_LEADERBOARD = _W + "\nSELECT * FROM board ORDER BY pole_accuracy DESC, model"
ACTUAL_POLE_SITTERS = _W + "\nSELECT * FROM winners"
EVENT_REPORT = _W + "\nSELECT * FROM report"
HIT_MATRIX = _W + """
SELECT series_id, EventName,
       coalesce(max(CASE WHEN model = 'form' THEN CAST(Hit AS INTEGER) END), 0) AS form,
       coalesce(max(CASE WHEN model = 'fp1' THEN CAST(Hit AS INTEGER) END), 0) AS fp1
FROM report GROUP BY ALL"""
POSITION_LABEL_MATRIX = _W + """
SELECT series_id, EventName,
       max(CASE WHEN model = 'form' THEN 'P' || Pick_Position END) AS form,
       max(CASE WHEN model = 'fp1' THEN 'P' || Pick_Position END) AS fp1
FROM report GROUP BY ALL"""
