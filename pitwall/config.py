"""Racing defaults shared by the jobs.

Every operator takes its keys and parameters as arguments; the jobs pass the values
collected here, so a different championship format only needs a different config.
"""

from __future__ import annotations

from dataclasses import dataclass

# Session types an ingest run attempts for each race event, in calendar order.
SESSION_TYPES = ("FP1", "FP2", "FP3", "Q", "SQ", "SS")

# Session types that only run on sprint weekends.
SPRINT_SESSIONS = ("SQ", "SS")

# Track categories used for the one-hot track columns, in column order.
TRACK_TYPES = ("high_aero", "high_speed", "street", "technical")

# Per-session pace metrics spread into one column per session by the pivot.
SESSION_METRICS = ("SessionRank", "DeltaToLeader", "DeltaToTeammate", "TheoreticalDelta")

# Key shorthands.
WEEKEND = ("series_id", "Year", "EventName")
SESSION = WEEKEND + ("SessionType",)
DRIVER_SESSION = SESSION + ("Driver",)
ENTRY = WEEKEND + ("Driver",)


@dataclass(frozen=True)
class RacingConfig:
    """Parameters of the racing jobs."""

    session_types: tuple = SESSION_TYPES
    sprint_sessions: tuple = SPRINT_SESSIONS
    track_types: tuple = TRACK_TYPES
    metrics: tuple = SESSION_METRICS
    # A lap is quick when it is below this multiple of the session's fastest lap.
    quick_factor: float = 1.07
    # From this season on, sprint weekends run SQ (not FP1) as the last session before Q.
    sprint_cutover_year: int = 2024
    # Seasons before this one train the models; this season tests them.
    holdout_year: int = 2025
    target: str = "SessionRank_Q"
    # Width of the time buckets that split a session for the as-of weather match.
    weather_bucket_seconds: int = 900
    # Number of standings rounds summed for points momentum; qualifying weekends averaged for form.
    points_window: int = 3
    form_window: int = 3
    # Values that stand for a missing feature in model vectors: below and above every valid one.
    missing_below: float = -1.0
    missing_above: float = 1e9


DEFAULT = RacingConfig()
