"""DuckDB statements that compute the standings and calendar jobs independently."""

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _finite_text(x: str) -> str:
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return f"(regexp_full_match({t}, {_DECIMAL}) AND isfinite(TRY_CAST({t} AS DOUBLE)))"


SNAPSHOTS_CTE = f"""
snaps AS (
  SELECT *, content[1] AS t1 FROM standings_snapshots),
snap_checked AS (
  SELECT *, CASE WHEN t1 IS NULL OR len(t1) = 0 THEN 'empty'
                 WHEN NOT list_bool_and(list_transform(t1, lambda e: coalesce({_finite_text('e.points')}, false))) THEN 'bad_points'
            END AS reason
  FROM snaps),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, series_id, season, round_after
                                 ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
    FROM snap_checked WHERE reason IS NULL) WHERE rn = 1),
chosen_entries AS (
  SELECT kind, series_id, season, round_after, e.position AS position, e.points AS points_text, e.wins AS wins, e.code AS code
  FROM (SELECT kind, series_id, season, round_after, unnest(t1) AS e FROM chosen)),
standing_rows AS (
  SELECT kind, series_id, season, round_after, position,
         CAST(regexp_replace(points_text, '^\\s+|\\s+$', '', 'g') AS DOUBLE) AS points, wins, code
  FROM (SELECT *, row_number() OVER (PARTITION BY kind, series_id, season, round_after, code
                                     ORDER BY position NULLS LAST, points_text, wins) AS rn
        FROM chosen_entries) WHERE rn = 1),
driver_st AS (
  SELECT series_id, season, round_after, position, points, wins, code AS Driver FROM standing_rows WHERE kind = 'driver'),
team_st AS (
  SELECT series_id, season, round_after, position, points, wins, code AS TeamName FROM standing_rows WHERE kind = 'constructor'),
driver_hist AS (
  SELECT *, sum(points_in_round) OVER (PARTITION BY series_id, season, Driver ORDER BY round_after
                                       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS driver_points_last_3
  FROM (SELECT *, coalesce(points - lag(points) OVER (PARTITION BY series_id, season, Driver ORDER BY round_after), points)
                  AS points_in_round FROM driver_st)),
team_hist AS (
  SELECT *, sum(points_in_round) OVER (PARTITION BY series_id, season, TeamName ORDER BY round_after
                                       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS team_points_last_3
  FROM (SELECT *, coalesce(points - lag(points) OVER (PARTITION BY series_id, season, TeamName ORDER BY round_after), points)
                  AS points_in_round FROM team_st)),
driver_rounds AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY series_id, season ORDER BY round_after) AS INTEGER) AS CleanRound
  FROM (SELECT DISTINCT series_id, season, round_after FROM driver_st)),
team_rounds AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY series_id, season ORDER BY round_after) AS INTEGER) AS CleanRound
  FROM (SELECT DISTINCT series_id, season, round_after FROM team_st)),
driver_points AS (
  SELECT h.*, r.CleanRound FROM driver_hist h JOIN driver_rounds r USING (series_id, season, round_after)),
team_points AS (
  SELECT h.*, r.CleanRound FROM team_hist h JOIN team_rounds r USING (series_id, season, round_after))"""

STANDINGS_WITH = "WITH " + SNAPSHOTS_CTE

INGEST_DRIVER_STANDINGS = STANDINGS_WITH + "\nSELECT * FROM driver_st"
INGEST_CONSTRUCTOR_STANDINGS = STANDINGS_WITH + "\nSELECT * FROM team_st"
FLATTEN_STANDINGS = """
SELECT snapshot_id, series_id, season, round_after, kind, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       e.position AS position, e.points AS points, e.wins AS wins, e.code AS code
FROM (SELECT *, unnest(content[1]) AS e FROM standings_snapshots)"""
QUARANTINE_STANDINGS = STANDINGS_WITH + """
SELECT snapshot_id, series_id, season, round_after, kind, reason FROM snap_checked WHERE reason IS NOT NULL"""
STANDINGS_CLEAN_ROUNDS = STANDINGS_WITH + """
SELECT 'driver' AS kind, series_id, season, round_after, CleanRound FROM driver_rounds
UNION ALL
SELECT 'constructor' AS kind, series_id, season, round_after, CleanRound FROM team_rounds"""
DRIVER_POINTS_PER_ROUND = STANDINGS_WITH + """
SELECT series_id, season, round_after, Driver, points, points_in_round FROM driver_hist"""
TEAM_POINTS_PER_ROUND = STANDINGS_WITH + """
SELECT series_id, season, round_after, TeamName, points, points_in_round FROM team_hist"""
DRIVER_POINTS_LAST_3 = STANDINGS_WITH + """
SELECT series_id, season, round_after, Driver, driver_points_last_3 FROM driver_hist"""
TEAM_POINTS_LAST_3 = STANDINGS_WITH + """
SELECT series_id, season, round_after, TeamName, team_points_last_3 FROM team_hist"""

RACE_ROUNDS = """
SELECT DISTINCT series_id, season, round_number, event_name, event_format, event_date
FROM event_calendar WHERE round_number > 0"""
SESSION_PLAN = """
SELECT e.series_id, e.season, e.round_number, e.event_name, s.session_type
FROM (SELECT DISTINCT series_id, season, round_number, event_name FROM event_calendar WHERE round_number > 0) e
CROSS JOIN (VALUES ('FP1'), ('FP2'), ('FP3'), ('Q'), ('SQ'), ('SS')) s(session_type)"""
STANDINGS_ROUND_PLAN = """
SELECT series_id, season, CAST(r AS INTEGER) AS round_after
FROM (SELECT series_id, season, max(round_number) AS n FROM event_calendar GROUP BY ALL) m,
     range(1, m.n + 1) t(r)
WHERE m.n >= 1"""
STREAM_STANDINGS_INGEST = STANDINGS_WITH + """
SELECT kind, series_id, season, round_after, code, position, points, wins FROM standing_rows"""
