"""Streaming lap ingest and live session views.

Lap deliveries (and weather samples) arrive as files; each micro-batch is merged into a
:class:`~pitwall.plans.lap_store.LapStore` with ``foreachBatch``. The merge re-resolves only
the sessions the batch touches, so a late row or a correction revises its session's
quick-lap threshold, weather match and ranks however late it comes; nothing is dropped for
lateness. The merge is idempotent and progress lives in the stream's checkpoint, so a
restart neither loses nor double-applies a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import DEFAULT, WEEKEND, RacingConfig
from pitwall.operators.session_metrics import (driver_session_level, team_session_summary,
                                               with_session_metrics, with_weekend_conditions)
from pitwall.plans.ingest import RAW_SESSION
from pitwall.plans.lap_store import LAP_SESSION, LapStore, lap_sessions
from pitwall.session import new_work_path
from pitwall.sources.keyed_table import KeyedTable
from pitwall.sources.tables import SCHEMAS, read_stream, read_table, table_path


def session_ranks_of(laps: DataFrame) -> DataFrame:
    """Rank and gap to the leader per driver-session."""
    metrics = with_session_metrics(team_session_summary(laps).repartition(*WEEKEND))
    return driver_session_level(metrics, ["SessionRank", "DeltaToLeader"])


def weekend_conditions_of(laps: DataFrame, config: RacingConfig = DEFAULT) -> DataFrame:
    """Rain flag and pre-qualifying track temperature per weekend."""
    cond = with_weekend_conditions(team_session_summary(laps).repartition(*WEEKEND), config)
    return cond.groupBy(*WEEKEND).agg(F.max("WeekendRainFlag").alias("WeekendRainFlag"),
                                      F.max("AvgPreQualiTemp").alias("AvgPreQualiTemp"))


class LiveLaps:
    """A lap store plus the derived live tables, updated one micro-batch at a time.

    ``weather_source`` is either a static DataFrame of samples or None when samples stream
    in as well (then they are kept in ``<root>/weather``).
    """

    def __init__(self, spark: SparkSession, root: str, calendar: DataFrame, weather: DataFrame | None,
                 ranks: bool = False, conditions: bool = False, config: RacingConfig = DEFAULT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = LapStore(spark, f"{self.root}/store", config)
        self.calendar = calendar
        self.static_weather = weather
        self.ranks = ranks
        self.conditions = conditions
        self.config = config
        self.samples = KeyedTable(spark, f"{self.root}/weather", RAW_SESSION, "season")
        self.rank_table = KeyedTable(spark, f"{self.root}/session_ranks", LAP_SESSION, "Year")
        self.condition_table = KeyedTable(spark, f"{self.root}/weekend_conditions", WEEKEND, "Year")

    def weather(self) -> DataFrame:
        if self.static_weather is not None:
            return self.static_weather
        if self.samples.exists():
            return self.samples.read()
        return self.spark.createDataFrame([], SCHEMAS["weather_samples"])

    def apply(self, laps: DataFrame, samples: DataFrame | None = None) -> None:
        """Merge one batch of raw lap rows (and weather samples) into every table."""
        if laps.isEmpty() and (samples is None or samples.isEmpty()):
            return
        extra = None
        if samples is not None and not samples.isEmpty():
            samples = samples.dropDuplicates(list(RAW_SESSION) + ["sample_time"])
            extra = samples.select(*RAW_SESSION).distinct()
            if self.samples.exists():
                samples = self.samples.read(extra).unionByName(samples).dropDuplicates(list(RAW_SESSION) + ["sample_time"])
            self.samples.replace(samples, extra)
        touched = self.store.merge(laps, self.weather(), self.calendar, extra)
        if not (self.ranks or self.conditions):
            return
        sessions = lap_sessions(touched)
        if self.ranks:
            self.rank_table.replace(session_ranks_of(self.store.laps(sessions)), sessions)
        if self.conditions:
            weekends = sessions.select(*WEEKEND).distinct()
            whole = self.store.lap_table.current_keys().join(weekends, list(WEEKEND), "left_semi")
            self.condition_table.replace(weekend_conditions_of(self.store.laps(whole), self.config), weekends)

    def laps(self) -> DataFrame:
        return self.store.laps()

    def session_ranks(self) -> DataFrame:
        return self.rank_table.read()

    def weekend_conditions(self) -> DataFrame:
        return self.condition_table.read()


def run_lap_stream(spark: SparkSession, lap_source: str, live: LiveLaps, checkpoint: str,
                   max_files_per_trigger: int | None = None, weather_source: str | None = None) -> None:
    """Consume every file now in ``lap_source`` (and ``weather_source``) into ``live``.

    Runs with an available-now trigger: all pending files in order, in micro-batches, then
    stop. Run it again later (same ``checkpoint``) to pick up new files. With a weather
    source both feeds are unioned into one stream of tagged rows, so every batch applies
    its laps and samples together.
    """
    lap_cols = SCHEMAS["lap_records"].fieldNames()
    w_cols = SCHEMAS["weather_samples"].fieldNames()

    def reader(path, name):
        return read_stream(spark, path, name, max_files_per_trigger)

    laps = reader(lap_source, "lap_records")
    if weather_source is None:
        def on_batch(batch: DataFrame, batch_id: int) -> None:
            live.apply(batch)
        stream = laps
    else:
        tagged = laps.select(F.lit("lap").alias("_feed"), F.struct(*lap_cols).alias("lap"),
                             F.lit(None).cast(SCHEMAS["weather_samples"]).alias("sample"))
        samples = reader(weather_source, "weather_samples").select(
            F.lit("sample").alias("_feed"), F.lit(None).cast(SCHEMAS["lap_records"]).alias("lap"),
            F.struct(*w_cols).alias("sample"))
        stream = tagged.unionByName(samples)

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            live.apply(batch.filter(F.col("_feed") == "lap").select("lap.*"),
                       batch.filter(F.col("_feed") == "sample").select("sample.*"))
            batch.unpersist()

    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _live(spark: SparkSession, base_dir: str, ranks: bool, conditions: bool, stream_weather: bool) -> LiveLaps:
    weather = None if stream_weather else read_table(spark, base_dir, "weather_samples")
    return LiveLaps(spark, new_work_path(spark, "live_laps"), read_table(spark, base_dir, "event_calendar"),
                    weather, ranks, conditions)


def stream_lap_ingest_from(spark: SparkSession, base_dir: str, lap_source: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the lap table from the lap files in ``lap_source``; returns the table."""
    live = _live(spark, base_dir, False, False, False)
    run_lap_stream(spark, lap_source, live, f"{live.root}/_checkpoint", max_files_per_trigger)
    return live.laps()


def live_session_ranks_from(spark: SparkSession, base_dir: str, lap_source: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every session's ranks and gaps current from the lap files in ``lap_source``."""
    live = _live(spark, base_dir, True, False, False)
    run_lap_stream(spark, lap_source, live, f"{live.root}/_checkpoint", max_files_per_trigger)
    return live.session_ranks()


def live_weekend_conditions_from(spark: SparkSession, base_dir: str, lap_source: str, weather_source: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep weekend rain flags and pre-qualifying track temperatures current from streamed
    laps and weather samples."""
    live = _live(spark, base_dir, False, True, True)
    run_lap_stream(spark, lap_source, live, f"{live.root}/_checkpoint", max_files_per_trigger, weather_source)
    return live.weekend_conditions()


# ---------------------------------------------------------------- jobs over the landed tables


def stream_lap_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lap table maintained from ``lap_records`` read as a file stream."""
    return stream_lap_ingest_from(spark, base_dir, table_path(base_dir, "lap_records"))


def live_session_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session ranks maintained from ``lap_records`` read as a file stream."""
    return live_session_ranks_from(spark, base_dir, table_path(base_dir, "lap_records"))


def live_weekend_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekend conditions maintained from ``lap_records`` and ``weather_samples`` streams."""
    return live_weekend_conditions_from(spark, base_dir, table_path(base_dir, "lap_records"),
                                        table_path(base_dir, "weather_samples"))
