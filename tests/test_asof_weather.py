"""The bucketed as-of weather match equals a brute-force search."""

import random
from datetime import datetime, timedelta, timezone

from pitwall.operators.laps import attach_weather

T0 = datetime(2024, 5, 1, 12, 0, tzinfo=timezone.utc)
LAP_SCHEMA = ("series_id bigint, season int, event_name string, session_type string, driver string, lap_number int, "
              "lap_start timestamp, lap_end timestamp, lap_time_ms bigint")
SAMPLE_SCHEMA = ("series_id bigint, season int, event_name string, session_type string, sample_time timestamp, "
                 "air_temp double, humidity double, pressure double, rainfall boolean, track_temp double, "
                 "wind_direction int, wind_speed double")


def brute_force(laps, samples):
    out = {}
    for lap in laps:
        key = lap[:6]
        start, end, ms = lap[6], lap[7], lap[8]
        anchor = start if start is not None else (end - timedelta(milliseconds=ms) if ms is not None else end)
        same = sorted(s[4] for s in samples if s[:4] == lap[:4])
        inside = [t for t in same if anchor <= t <= end]
        before = [t for t in same if t < anchor]
        out[key] = inside[0] if inside else (before[-1] if before else None)
    return out


def test_bucketed_match_equals_brute_force(spark):
    rng = random.Random(7)
    laps, samples = [], []
    for session in range(4):
        skey = (1, 2024, f"E{session}", "Q")
        # Irregular samples with a long gap, so many laps must reach across several buckets.
        t = T0 + timedelta(seconds=rng.randint(0, 300))
        for _ in range(25):
            t += timedelta(seconds=rng.choice([20, 45, 60, 61, 900, 1800]))
            samples.append(skey + (t, 20.0, 50.0, 1000.0, rng.random() < 0.2, rng.choice([30.0, float("nan")]), 90, 1.5))
        samples.append(samples[-1])  # an exact repeat counts once
        for lap in range(60):
            start = T0 + timedelta(seconds=rng.randint(-600, 14000))
            ms = rng.randint(60000, 120000)
            end = start + timedelta(milliseconds=ms)
            kind = rng.random()
            if kind < 0.2:
                start = None
            if kind < 0.05:
                ms = None
            laps.append(skey[:4] + ("D", lap, start, end, ms))
    lap_df = spark.createDataFrame(laps, LAP_SCHEMA)
    sample_df = spark.createDataFrame(samples, SAMPLE_SCHEMA)
    keys = ["series_id", "season", "event_name", "session_type"]
    # The smallest row limit splits nearly every bucket, so salting is checked as well.
    for bucket, limit in ((60, None), (900, 1_000_000), (3600, 1_000_000), (3600, 3), (900, 2)):
        got = attach_weather(lap_df, sample_df, keys, bucket, keep_sample_time=True,
                             max_rows_per_task=limit).collect()
        want = brute_force(laps, samples)
        assert len(got) == len(laps)
        for r in got:
            key = (r["series_id"], r["season"], r["event_name"], r["session_type"], r["driver"], r["lap_number"])
            expected = want[key]
            assert (r["sample_time"].replace(tzinfo=timezone.utc) if r["sample_time"] else None) == expected, \
                (bucket, limit, key)
            if expected is None:
                assert r["TrackTemp"] is None and r["Rainfall"] is None
