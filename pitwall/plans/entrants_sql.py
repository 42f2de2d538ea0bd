"""DuckDB statement for the repair of entrant names."""

from pitwall.plans.ingest_sql import INGEST_LAPS

# All white space of Unicode.
_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _most_laps(rows: str, keys: str, name: str) -> str:
    """Per ``keys``, the ``name`` with the most laps."""
    return f"""
  SELECT DISTINCT ON ({keys}) {keys}, {name} AS name
  FROM (SELECT {keys}, {name}, sum(n) AS n FROM {rows} GROUP BY ALL) ORDER BY {keys}, n DESC, {name}"""


REPAIR_TEAM_NAMES = f"""
WITH laps AS ({INGEST_LAPS}),
seen AS (
  SELECT series_id, Year, EventName, SessionType, Driver, TeamName, count(*) AS n,
         nullif(lower(trim(regexp_replace(TeamName, '{_SPACE}', ' ', 'g'))), '') AS entrant
  FROM laps GROUP BY ALL),
spelling AS ({_most_laps("(SELECT * FROM seen WHERE entrant IS NOT NULL)", "series_id, Year, entrant", "TeamName")}),
known AS (SELECT * FROM seen JOIN spelling USING (series_id, Year, entrant)),
on_weekend AS ({_most_laps("known", "series_id, Year, EventName, Driver", "name")}),
in_season AS ({_most_laps("known", "series_id, Year, Driver", "name")}),
repaired AS (
  SELECT s.*, coalesce(p.name, w.name, y.name) AS RepairedName
  FROM seen s LEFT JOIN spelling p USING (series_id, Year, entrant)
  LEFT JOIN on_weekend w ON w.series_id = s.series_id AND w.Year = s.Year AND w.EventName = s.EventName AND w.Driver = s.Driver
  LEFT JOIN in_season y ON y.series_id = s.series_id AND y.Year = s.Year AND y.Driver = s.Driver)
SELECT series_id, Year, EventName, SessionType, Driver, TeamName, RepairedName, team_slug AS TeamSlug
FROM repaired LEFT JOIN team_map ON team_name = RepairedName"""
