"""Championship-standings snapshots: flattening, validation and choice of the fetch to load.

A snapshot holds a list of standings tables; the first one is the answer. A snapshot is
rejected when that table is missing or empty, or when any of its points texts does not read
as a finite number. For each round the latest valid fetch wins. All checks are built-in
higher-order functions on the array column, so they run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import is_decimal_text, parse_decimal_text

SNAPSHOT_FIELDS = ("snapshot_id", "series_id", "season", "round_after", "kind", "fetched_at")
ROUND_KEY = ("series_id", "season", "round_after")


def first_table(content: str = "content"):
    """The first standings table of a snapshot, NULL when there is none."""
    return F.try_element_at(F.col(content), F.lit(1))


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per entry of each snapshot's first table; points stay text. Empty content
    or an empty first table gives no rows; later tables are ignored; repeats are kept."""
    return (snapshots
            .select(*SNAPSHOT_FIELDS, F.explode(first_table()).alias("e"))
            .select(*SNAPSHOT_FIELDS, "e.position", "e.points", "e.wins", "e.code"))


def rejection_reason(content: str = "content"):
    """'empty', 'bad_points' or NULL (valid) for a snapshot."""
    table = first_table(content)
    empty = F.coalesce(F.size(table) <= 0, F.lit(True))
    bad = F.exists(table, lambda e: ~is_decimal_text(e["points"]))
    return F.when(empty, F.lit("empty")).when(bad, F.lit("bad_points"))


def quarantine_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots a load must reject, with the reason."""
    return (snapshots.withColumn("reason", rejection_reason())
            .filter(F.col("reason").isNotNull())
            .select("snapshot_id", "series_id", "season", "round_after", "kind", "reason"))


def latest_valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per kind and round, the valid snapshot with the latest fetch (ties to the larger id).
    Invalid fetches never win, even when later than a valid one."""
    valid = snapshots.filter(rejection_reason().isNull())
    packed = F.struct("fetched_at", "snapshot_id", "content")
    best = valid.groupBy("kind", *ROUND_KEY).agg(F.max(packed).alias("_s"))
    return best.select("kind", *ROUND_KEY, F.col("_s.snapshot_id").alias("snapshot_id"),
                       F.col("_s.fetched_at").alias("fetched_at"), F.col("_s.content").alias("content"))


def standings_rows(snapshots: DataFrame, kind: str | None, code_as: str = "code") -> DataFrame:
    """Rows of the chosen snapshot of every round: position, points as a number, wins and
    the entry code (named ``code_as``). A code listed twice keeps its smaller position.
    ``kind=None`` keeps both kinds and a ``kind`` column."""
    source = snapshots if kind is None else snapshots.filter(F.col("kind") == kind)
    chosen = latest_valid_snapshots(source)
    entries = chosen.select("kind", *ROUND_KEY, F.explode(first_table()).alias("e"))
    packed = F.struct(F.col("e.position").isNull().alias("_no_position"), F.col("e.position").alias("position"),
                      F.col("e.points").alias("points"), F.col("e.wins").alias("wins"))
    best = entries.groupBy("kind", *ROUND_KEY, F.col("e.code").alias("code")).agg(F.min(packed).alias("_e"))
    rows = best.select("kind", *ROUND_KEY, F.col("_e.position").alias("position"),
                       parse_decimal_text(F.col("_e.points")).alias("points"),
                       F.col("_e.wins").alias("wins"), F.col("code").alias(code_as))
    return rows if kind is None else rows.drop("kind")
