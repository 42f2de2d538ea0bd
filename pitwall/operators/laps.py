"""Lap-level steps of the ingest: race-event filter, quick-lap filter and the as-of
weather match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import nan_to_null
from pitwall.session import checkpoint_dir, copied_if_small, materialize_table, tasks_for


def event_rounds(calendar: DataFrame, keys: Sequence[str] = ("series_id", "season", "event_name"),
                 round_col: str = "round_number") -> DataFrame:
    """Race events of the calendar (round > 0) with their smallest round number."""
    return (calendar.filter(F.col(round_col) > 0)
            .groupBy(*keys).agg(F.min(round_col).alias(round_col)))


def race_laps(laps: DataFrame, calendar: DataFrame,
              keys: Sequence[str] = ("series_id", "season", "event_name"),
              round_col: str = "round_number") -> DataFrame:
    """Laps of race events only, with the event's round number attached.

    The event table has one row per race event, so this inner join neither repeats nor
    drops quick laps of listed events. It is counted first, so that the laps are only shuffled
    for a very large calendar.
    """
    return laps.join(copied_if_small(event_rounds(calendar, keys, round_col)), list(keys), "inner")


def session_minimum(laps: DataFrame, session_keys: Sequence[str], time_col: str, out: str) -> DataFrame:
    """Least ``time_col`` per session (NULLs skipped); sessions with no timed lap are absent."""
    return (laps.filter(F.col(time_col).isNotNull())
            .groupBy(*session_keys).agg(F.min(time_col).alias(out)))


def quick_laps(laps: DataFrame, session_keys: Sequence[str], time_ms_col: str = "lap_time_ms",
               factor: float = 1.07, min_col: str = "MinLapTime", time_col: str = "LapTime",
               materialize: bool = False) -> DataFrame:
    """Timed laps strictly below ``factor`` times their session's fastest lap.

    Adds ``time_col`` (seconds) and ``min_col`` (the session's fastest, in seconds). The
    session minimum is a grouped aggregate joined back, not a window: it combines map-side,
    so a session holding a large share of the rows is never gathered into one task. With
    ``materialize`` the minima are written and counted first, and the laps need not be shuffled
    for the join unless there are millions of sessions.
    """
    seconds = F.col(time_ms_col) / F.lit(1000.0)
    # Compared in whole numbers, so that a lap exactly on the limit is out.
    below = F.col(time_ms_col) * 1000 < F.col("_min_ms") * round(factor * 1000)
    mins = session_minimum(laps, session_keys, time_ms_col, "_min_ms")
    if materialize:
        mins = copied_if_small(materialize_table(mins, "session_minimum"))
    joined = laps.filter(F.col(time_ms_col).isNotNull()).join(mins, list(session_keys), "inner")
    min_seconds = F.col("_min_ms") / F.lit(1000.0)
    return (joined
            .filter(below)
            .withColumn(time_col, seconds)
            .withColumn(min_col, min_seconds)
            .drop("_min_ms"))


WEATHER_FIELDS = (
    # (output name, sample column, is a reading that may be NaN)
    ("TrackTemp", "track_temp", True),
    ("Humidity", "humidity", True),
    ("AirTemp", "air_temp", True),
    ("WindSpeed", "wind_speed", True),
    ("WindDirection", "wind_direction", False),
    ("Rainfall", "rainfall", False),
    ("AirPressure", "pressure", True),
)


def lap_anchor_micros(lap_start="lap_start", lap_end="lap_end", lap_time_ms="lap_time_ms"):
    """Start of the lap in epoch microseconds: lap_start, else lap_end minus the lap time,
    else lap_end."""
    end_us = F.unix_micros(F.col(lap_end))
    return F.coalesce(F.unix_micros(F.col(lap_start)),
                      end_us - F.col(lap_time_ms) * F.lit(1000),
                      end_us)


def hot_buckets(bucket_counts: DataFrame, part: Sequence[str], max_rows_per_task: int,
                broadcast_limit: int = 200_000) -> tuple[DataFrame | None, bool]:
    """Time buckets holding more than ``max_rows_per_task`` laps, with the number of
    splits each needs (``_k``), from a table of lap counts per bucket (``_n``). Returns
    (table or None when there is none, whether it may be broadcast).

    There are at most ``rows / max_rows_per_task`` such buckets, so the table is small by
    construction; its size is still counted before it is broadcast.
    """
    hot = (bucket_counts.filter(F.col("_n") > max_rows_per_task)
           .select(*part, F.ceil(F.col("_n") / F.lit(max_rows_per_task)).cast("int").alias("_k")))
    n_hot = hot.count()
    if n_hot == 0:
        return None, True
    return hot, n_hot <= broadcast_limit


def attach_weather(laps: DataFrame, samples: DataFrame, session_keys: Sequence[str],
                   bucket_seconds: int = 900,
                   lap_start: str = "lap_start", lap_end: str = "lap_end",
                   lap_time_ms: str = "lap_time_ms", sample_time: str = "sample_time",
                   fields=WEATHER_FIELDS, keep_sample_time: bool = False,
                   max_rows_per_task: int | None = 1_000_000) -> DataFrame:
    """As-of match of each lap to one weather sample of the same session.

    The match is the first sample with ``anchor <= t <= lap_end`` (anchor as in
    :func:`lap_anchor_micros`), else the latest sample with ``t < anchor``, else none.

    Spark has no as-of join, and a range join would pair every lap with every sample of its
    session. Instead the session is cut into time buckets of ``bucket_seconds``:

    1. a per-bucket summary (first and last sample of each bucket) with one window over the
       buckets of a session gives every bucket that holds laps the nearest sample of an
       earlier and of a later bucket, as two samples more;
    2. laps and samples are unioned and, inside each (session, bucket), one ordered window
       each way gives every lap its nearest sample before and at-or-after its anchor. The
       laps are shuffled once, for these windows.

    Window partitions are bounded by the rows of one time bucket, so a session with a huge
    share of the laps is spread over many tasks. A bucket that still holds more than
    ``max_rows_per_task`` laps is salted: its laps are split by a hash into ``k`` parts and
    its samples are copied into each part (samples are few per bucket), so every part
    still sees all of the bucket's samples. Repeated samples count once. Every lap keeps
    exactly one output row; unmatched laps get NULL readings. NaN readings become NULL.
    """
    session_keys = list(session_keys)
    width = int(bucket_seconds) * 1_000_000
    readings = [F.col(src).alias(name) if not nan else nan_to_null(src).alias(name)
                for name, src, nan in fields]
    sample_names = [name for name, _, _ in fields]

    s = (samples.select(*session_keys, F.unix_micros(F.col(sample_time)).alias("_t"), *readings)
         .dropDuplicates(session_keys + ["_t"]))
    s = s.withColumn("_b", F.floor(F.col("_t") / F.lit(width)))
    sample_struct = F.struct(F.col("_t").alias("t"), *[F.col(n).alias(n) for n in sample_names])
    sample_type = s.select(sample_struct.alias("x")).schema["x"].dataType

    lap_cols = laps.columns
    l = (laps.withColumn("_t", lap_anchor_micros(lap_start, lap_end, lap_time_ms))
         .withColumn("_end", F.unix_micros(F.col(lap_end)))
         .withColumn("_b", F.floor(F.col("_t") / F.lit(width))))

    lap_side = l.select(*session_keys, "_b", "_t", F.lit(0).alias("_kind"),
                        F.struct(*[F.col(c) for c in lap_cols], F.col("_end")).alias("_lap"),
                        F.lit(None).cast(sample_type).alias("_s"))
    sample_side = s.select(*session_keys, "_b", "_t", F.lit(1).alias("_kind"),
                           F.lit(None).cast(lap_side.schema["_lap"].dataType).alias("_lap"),
                           sample_struct.alias("_s"))
    part = session_keys + ["_b"]
    # Lap count per (session, bucket): one pass over the laps, one small table that serves
    # both the salting decision and the list of buckets that hold laps.
    bucket_counts = l.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    if max_rows_per_task is not None:
        checkpoint_dir(laps.sparkSession)
        bucket_counts = bucket_counts.checkpoint(eager=True)
    # Nearest samples of other buckets, added to the lap's bucket as samples
    summary = s.groupBy(*part).agg(F.min(sample_struct).alias("_first"), F.max(sample_struct).alias("_last"))
    no_sample = F.lit(None).cast(summary.schema["_first"].dataType)
    lap_buckets = bucket_counts.select(*part, F.lit(0).alias("_kind"), no_sample.alias("_first"),
                                       no_sample.alias("_last"))
    buckets = lap_buckets.unionByName(summary.withColumn("_kind", F.lit(1)))
    # A lap-bucket row sorts before the same bucket's sample row both ways, so "before it"
    # means strictly earlier buckets going up and strictly later buckets going down.
    by_session = Window.partitionBy(*session_keys)
    up = by_session.orderBy(F.col("_b").asc(), F.col("_kind").asc()).rowsBetween(Window.unboundedPreceding, -1)
    down = by_session.orderBy(F.col("_b").desc(), F.col("_kind").asc()).rowsBetween(Window.unboundedPreceding, -1)
    fallback = (buckets
                .withColumn("_prev_b", F.last("_last", ignorenulls=True).over(up))
                .withColumn("_next_b", F.last("_first", ignorenulls=True).over(down))
                .filter((F.col("_kind") == 0) & F.col("_b").isNotNull())
                .select(*part, F.explode(F.array("_prev_b", "_next_b")).alias("_s"))
                .filter(F.col("_s").isNotNull()))
    sample_side = sample_side.unionByName(fallback.select(
        *part, F.col("_s.t").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(lap_side.schema["_lap"].dataType).alias("_lap"), "_s"))
    hot, small = (None, True) if max_rows_per_task is None else hot_buckets(bucket_counts, part, max_rows_per_task)
    if hot is not None:
        hot = F.broadcast(hot) if small else hot
        k = F.coalesce(F.col("_k"), F.lit(1))
        lap_side = (lap_side.join(hot, part, "left")
                    .withColumn("_salt", F.pmod(F.xxhash64(F.col("_lap")), k).cast("int")).drop("_k"))
        sample_side = (sample_side.join(hot, part, "left")
                       .withColumn("_salt", F.explode(F.sequence(F.lit(0), k - 1))).drop("_k"))
    else:
        lap_side = lap_side.withColumn("_salt", F.lit(0))
        sample_side = sample_side.withColumn("_salt", F.lit(0))
    both = lap_side.unionByName(sample_side)
    window_part = part + ["_salt"]
    if max_rows_per_task is not None:
        # Each window sorts its whole task, so the tasks must not grow with the laps.
        n_laps = bucket_counts.agg(F.sum("_n")).first()[0] or 0
        both = both.repartition(tasks_for(laps.sparkSession, n_laps), *window_part)
    fwd = Window.partitionBy(*window_part).orderBy(F.col("_t").asc(), F.col("_kind").asc()).rowsBetween(
        Window.unboundedPreceding, -1)
    bwd = Window.partitionBy(*window_part).orderBy(F.col("_t").desc(), F.col("_kind").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    near = (both
            .withColumn("_prev", F.last("_s", ignorenulls=True).over(fwd))
            .withColumn("_next", F.last("_s", ignorenulls=True).over(bwd))
            .filter(F.col("_kind") == 0))

    chosen = F.when(F.col("_next").isNotNull() & (F.col("_next.t") <= F.col("_lap._end")), F.col("_next")).otherwise(F.col("_prev"))
    out = near.select(*[F.col("_lap")[c].alias(c) for c in lap_cols], chosen.alias("_w"))
    extra = [F.timestamp_micros(F.col("_w.t")).alias(sample_time)] if keep_sample_time else []
    return out.select(*lap_cols, *extra, *[F.col("_w")[n].alias(n) for n in sample_names])
