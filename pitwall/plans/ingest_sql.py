"""DuckDB statements that compute the lap-ingest jobs independently, over views named
after the landed tables. The tests compare each job with its statement."""

# Common table expressions, in dependency order. Each statement below is a WITH over some
# prefix of them.
LAP_VERSIONS_CTE = """
lap_versions AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY series_id, season, event_name, session_type, driver, lap_number
      ORDER BY ingested_at DESC) AS rn
    FROM lap_records) WHERE rn = 1)"""

RACE_LAPS_CTE = """
race_events AS (
  SELECT series_id, season, event_name, min(round_number) AS round_number
  FROM event_calendar WHERE round_number > 0 GROUP BY ALL),
race_laps AS (
  SELECT v.*, e.round_number FROM lap_versions v JOIN race_events e USING (series_id, season, event_name))"""

QUICK_LAPS_CTE = """
race_mins AS (
  SELECT series_id, season, event_name, session_type, min(lap_time_ms) AS min_ms
  FROM race_laps GROUP BY ALL),
race_quick AS (
  SELECT r.*, r.lap_time_ms / 1000.0 AS LapTime
  FROM race_laps r JOIN race_mins m USING (series_id, season, event_name, session_type)
  WHERE r.lap_time_ms IS NOT NULL AND r.lap_time_ms * 100 < 107 * m.min_ms)"""

SAMPLES_CTE = """
samples AS (
  SELECT DISTINCT ON (series_id, season, event_name, session_type, sample_time)
         series_id, season, event_name, session_type, epoch_us(sample_time) AS t_us,
         CASE WHEN isnan(track_temp) THEN NULL ELSE track_temp END AS TrackTemp,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS Humidity,
         CASE WHEN isnan(air_temp) THEN NULL ELSE air_temp END AS AirTemp,
         CASE WHEN isnan(wind_speed) THEN NULL ELSE wind_speed END AS WindSpeed,
         wind_direction AS WindDirection, rainfall AS Rainfall,
         CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS AirPressure
  FROM weather_samples)"""


def weather_match_cte(laps: str, name: str) -> str:
    """As-of match of the laps in CTE ``laps`` to samples: first sample in [anchor, end],
    else the last one before the anchor."""
    return f"""
{name}_anchor AS (
  SELECT *, coalesce(epoch_us(lap_start), epoch_us(lap_end) - lap_time_ms * 1000, epoch_us(lap_end)) AS a_us,
         epoch_us(lap_end) AS e_us
  FROM {laps}),
{name}_next AS (
  SELECT l.series_id, l.season, l.event_name, l.session_type, l.driver, l.lap_number, s.t_us AS n_t
  FROM {name}_anchor l ASOF LEFT JOIN samples s
    ON l.series_id = s.series_id AND l.season = s.season AND l.event_name = s.event_name
   AND l.session_type = s.session_type AND s.t_us >= l.a_us),
{name}_prev AS (
  SELECT l.series_id, l.season, l.event_name, l.session_type, l.driver, l.lap_number, s.t_us AS p_t
  FROM {name}_anchor l ASOF LEFT JOIN samples s
    ON l.series_id = s.series_id AND l.season = s.season AND l.event_name = s.event_name
   AND l.session_type = s.session_type AND l.a_us > s.t_us),
{name} AS (
  SELECT l.*, CASE WHEN n.n_t IS NOT NULL AND n.n_t <= l.e_us THEN n.n_t ELSE p.p_t END AS m_t
  FROM {name}_anchor l
  JOIN {name}_next n USING (series_id, season, event_name, session_type, driver, lap_number)
  JOIN {name}_prev p USING (series_id, season, event_name, session_type, driver, lap_number))"""


LAP_TABLE_CTE = (
    SAMPLES_CTE + "," + weather_match_cte("race_quick", "quick_matched") + """,
lap_table AS (
  SELECT q.series_id, q.season AS Year, q.round_number AS RoundNumber, q.event_name AS EventName,
         q.session_type AS SessionType, q.driver AS Driver, q.team AS TeamName, q.lap_number,
         q.LapTime, q.sector1_ms / 1000.0 AS Sector1Time, q.sector2_ms / 1000.0 AS Sector2Time,
         q.sector3_ms / 1000.0 AS Sector3Time, q.compound AS Compound, q.tyre_life AS TyreLife,
         CAST(q.fresh_tyre AS INTEGER) AS FreshTyre, q.speed_st AS SpeedST,
         s.TrackTemp, s.Humidity, s.AirTemp, s.WindSpeed, s.WindDirection, s.Rainfall, s.AirPressure
  FROM quick_matched q LEFT JOIN samples s
    ON q.series_id = s.series_id AND q.season = s.season AND q.event_name = s.event_name
   AND q.session_type = s.session_type AND q.m_t = s.t_us)""")

# The lap table as a WITH prefix: statements elsewhere append ", more AS (...) SELECT ...".
LAPS_WITH = "WITH " + ",".join([LAP_VERSIONS_CTE, RACE_LAPS_CTE, QUICK_LAPS_CTE, LAP_TABLE_CTE])

INGEST_LAPS = LAPS_WITH + "\nSELECT * FROM lap_table"

LATEST_LAP_VERSIONS = "WITH " + LAP_VERSIONS_CTE + """
SELECT * REPLACE (lap_start AT TIME ZONE 'UTC' AS lap_start, lap_end AT TIME ZONE 'UTC' AS lap_end,
                  ingested_at AT TIME ZONE 'UTC' AS ingested_at)
FROM lap_versions"""

QUICK_LAPS = "WITH " + LAP_VERSIONS_CTE + """,
mins AS (SELECT series_id, season, event_name, session_type, min(lap_time_ms) AS min_ms FROM lap_versions GROUP BY ALL)
SELECT v.series_id, v.season, v.event_name, v.session_type, v.driver, v.lap_number,
       v.lap_time_ms / 1000.0 AS LapTime, m.min_ms / 1000.0 AS MinLapTime
FROM lap_versions v JOIN mins m USING (series_id, season, event_name, session_type)
WHERE v.lap_time_ms IS NOT NULL AND v.lap_time_ms * 100 < 107 * m.min_ms"""

ATTACH_WEATHER = "WITH " + ",".join([LAP_VERSIONS_CTE, SAMPLES_CTE, weather_match_cte("lap_versions", "all_matched")]) + """
SELECT a.series_id, a.season, a.event_name, a.session_type, a.driver, a.lap_number,
       make_timestamp(s.t_us) AS sample_time,
       s.TrackTemp, s.Humidity, s.AirTemp, s.WindSpeed, s.WindDirection, s.Rainfall, s.AirPressure
FROM all_matched a LEFT JOIN samples s
  ON a.series_id = s.series_id AND a.season = s.season AND a.event_name = s.event_name
 AND a.session_type = s.session_type AND a.m_t = s.t_us"""

LAP_LOAD_REPORT = LAPS_WITH + """,
plan AS (
  SELECT DISTINCT e.series_id, e.season, e.round_number, e.event_name, s.session_type
  FROM event_calendar e CROSS JOIN (VALUES ('FP1'), ('FP2'), ('FP3'), ('Q'), ('SQ'), ('SS')) s(session_type)
  WHERE e.round_number > 0),
landed AS (SELECT DISTINCT series_id, season, event_name, session_type FROM lap_records),
written AS (
  SELECT series_id, Year AS season, EventName AS event_name, SessionType AS session_type, count(*) AS n
  FROM lap_table GROUP BY ALL)
SELECT p.series_id, p.season, p.round_number, p.event_name, p.session_type,
       CASE WHEN w.n > 0 THEN 'loaded' WHEN l.series_id IS NOT NULL THEN 'no_quick_laps' ELSE 'missing' END AS status,
       coalesce(w.n, 0) AS quick_laps
FROM plan p
LEFT JOIN landed l USING (series_id, season, event_name, session_type)
LEFT JOIN written w USING (series_id, season, event_name, session_type)"""
