"""Streaming standings ingest: snapshots arrive as files, in fetch order.

Every micro-batch is stored (deduplicated by snapshot id) and the rounds it touches are
re-resolved from all stored snapshots of those rounds, so a later valid fetch replaces an
earlier one and an invalid fetch changes nothing, whatever order the files come in.
Rejected snapshots are recorded as they arrive. All writes are keyed replacements, so a
replayed batch changes nothing; progress lives in the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import new_work_path
from pitwall.sources.keyed_table import KeyedTable
from pitwall.sources.standings import ROUND_KEY, quarantine_snapshots, standings_rows
from pitwall.sources.tables import SCHEMAS, read_stream, table_path

STANDINGS_COLUMNS = ("kind", "series_id", "season", "round_after", "code", "position", "points", "wins")
REJECT_COLUMNS = ("snapshot_id", "series_id", "season", "round_after", "kind", "reason")
ROUND = ("kind",) + ROUND_KEY


class LiveStandings:
    """Stored snapshots, the combined standings table and the rejects, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshots = KeyedTable(spark, f"{self.root}/snapshots", ROUND, "season")
        self.rows = KeyedTable(spark, f"{self.root}/standings", ROUND, "season")
        self.rejects = KeyedTable(spark, f"{self.root}/rejected", ("snapshot_id", "season"), "season")

    def apply(self, batch: DataFrame) -> None:
        if batch.isEmpty() and self.rows.exists():
            return
        batch = batch.dropDuplicates(["snapshot_id"])
        rounds = batch.select(*ROUND).distinct().checkpoint(eager=True)
        self.rejects.replace(quarantine_snapshots(batch).select(*REJECT_COLUMNS), batch)
        snap_cols = SCHEMAS["standings_snapshots"].fieldNames()
        stored = batch.select(*snap_cols)
        if self.snapshots.exists():
            stored = self.snapshots.read(rounds).unionByName(stored).dropDuplicates(["snapshot_id"])
        stored = stored.checkpoint(eager=True)
        self.snapshots.replace(stored, rounds)
        self.rows.replace(standings_rows(stored, None).select(*STANDINGS_COLUMNS), rounds)

    def standings(self) -> DataFrame:
        return self.rows.read()

    def rejected(self) -> DataFrame:
        return self.rejects.read()


def run_standings_stream(spark: SparkSession, source: str, live: LiveStandings, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Consume every snapshot file now in ``source`` into ``live`` (available-now trigger)."""
    query = (read_stream(spark, source, "standings_snapshots", max_files_per_trigger).writeStream
             .foreachBatch(lambda batch, batch_id: live.apply(batch))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_standings_ingest_from(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both standings tables, kept from the snapshot files in ``source``."""
    live = LiveStandings(spark, new_work_path(spark, "live_standings"))
    run_standings_stream(spark, source, live, f"{live.root}/_checkpoint", max_files_per_trigger)
    return live.standings()


def stream_standings_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both standings tables maintained from ``standings_snapshots`` read as a file stream."""
    return stream_standings_ingest_from(spark, table_path(base_dir, "standings_snapshots"))
