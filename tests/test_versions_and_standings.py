"""Latest-version resolution, keep-first and standings snapshot handling."""

from datetime import datetime

from pitwall.operators.versions import keep_first, latest_versions
from pitwall.sources.standings import quarantine_snapshots, standings_rows
from pitwall.sources.tables import SCHEMAS
from pyspark.sql import functions as F


def test_latest_version_wins_even_when_deleted(spark):
    rows = [("k1", datetime(2024, 1, 1), 90.0), ("k1", datetime(2024, 1, 2), None), ("k1", datetime(2024, 1, 2), None),
            ("k2", datetime(2024, 1, 1), 91.0), ("k2", datetime(2024, 1, 1), 91.0)]
    df = spark.createDataFrame(rows, "k string, at timestamp, t double")
    got = {r["k"]: r["t"] for r in latest_versions(df, ["k"], "at").collect()}
    assert got == {"k1": None, "k2": 91.0}


def test_keep_first_orders_nulls_last(spark):
    df = spark.createDataFrame([("d", None, 2, 90.0), ("d", "B", 3, 90.0), ("d", "A", 4, 91.0)],
                               "k string, team string, lap int, t double")
    order = [F.col("t"), F.col("team").isNull(), F.col("team"), F.col("lap")]
    assert keep_first(df, ["k"], order).first()["team"] == "B"


def snapshot(i, kind, rnd, fetched, entries):
    content = [entries] if entries is not None else []
    return (i, 1, 2024, rnd, kind, fetched, content)


def test_snapshot_choice_and_rejections(spark):
    # Made-up standings payloads, including deliberately broken points texts.
    rows = [
        snapshot(1, "driver", 1, datetime(2024, 3, 1), [(1, "25", 1, "AAA"), (2, "18", 0, "BBB")]),
        snapshot(2, "driver", 1, datetime(2024, 3, 5), [(1, " 26.0 ", 1, "AAA"), (2, "18", 0, "BBB"), (5, "1", 0, "AAA")]),
        snapshot(3, "driver", 1, datetime(2024, 3, 9), [(1, "N/A", 1, "AAA")]),
        snapshot(4, "driver", 2, datetime(2024, 3, 9), None),
        snapshot(5, "driver", 2, datetime(2024, 3, 10), [(1, "", 1, "AAA")]),
        snapshot(6, "driver", 3, datetime(2024, 3, 10), []),
        snapshot(7, "constructor", 1, datetime(2024, 3, 2), [(1, "12.5", 0, "slug")]),
    ]
    snaps = spark.createDataFrame(rows, SCHEMAS["standings_snapshots"])
    reasons = {r["snapshot_id"]: r["reason"] for r in quarantine_snapshots(snaps).collect()}
    assert reasons == {3: "bad_points", 4: "empty", 5: "bad_points", 6: "empty"}
    drivers = {(r["round_after"], r["code"]): (r["position"], r["points"]) for r in standings_rows(snaps, "driver").collect()}
    assert drivers == {(1, "AAA"): (1, 26.0), (1, "BBB"): (2, 18.0)}
    teams = standings_rows(snaps, "constructor").collect()
    assert [(r["code"], r["points"]) for r in teams] == [("slug", 12.5)]
