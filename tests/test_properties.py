"""Properties over generated inputs: points add back up, ranks have no holes, gaps are never
negative, and results do not depend on how the input is partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import spark_rows
from pitwall.config import WEEKEND
from pitwall.operators.history import points_history
from pitwall.operators.session_metrics import team_session_summary, with_session_metrics

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

LAP = st.tuples(st.sampled_from(["E1", "E2"]), st.sampled_from(["FP1", "Q"]), st.sampled_from(["A", "B", "C", "D"]),
                st.sampled_from(["T1", "T2", None]), st.integers(80 * 32, 84 * 32).map(lambda x: x / 32))


def lap_frame(spark, laps):
    rows = [(1, 2024, e, s, d, t, 1, lt, lt / 3, lt / 3, lt / 3, 300.0) for e, s, d, t, lt in laps]
    return spark.createDataFrame(rows, "series_id bigint, Year int, EventName string, SessionType string, "
                                       "Driver string, TeamName string, RoundNumber int, LapTime double, "
                                       "Sector1Time double, Sector2Time double, Sector3Time double, SpeedST double")


@SETTINGS
@given(st.lists(LAP, min_size=1, max_size=30))
def test_session_metrics_laws(spark, laps):
    metrics = with_session_metrics(team_session_summary(lap_frame(spark, laps)).repartition(*WEEKEND)).collect()
    sessions, driver_best, team_best = {}, {}, {}
    for e, s, d, t, lap_time in laps:
        driver_best[e, s, d] = min(lap_time, driver_best.get((e, s, d), lap_time))
        team_best[e, s, t] = min(lap_time, team_best.get((e, s, t), lap_time))
    for r in metrics:
        assert r["DeltaToLeader"] >= 0 and r["TheoreticalDelta"] >= 0
        session = r["EventName"], r["SessionType"]
        # Below zero only for a driver under two team names, whose best lap was for the other one.
        gap = driver_best[*session, r["Driver"]] - team_best[*session, r["TeamName"]]
        assert r["DeltaToTeammate"] == (None if r["TeamName"] is None else gap)
        sessions.setdefault((r["EventName"], r["SessionType"]), set()).add(r["SessionRank"])
    for ranks in sessions.values():
        assert ranks == set(float(i) for i in range(1, len(ranks) + 1))


@SETTINGS
@given(st.lists(LAP, min_size=1, max_size=30), st.integers(1, 5))
def test_metrics_do_not_depend_on_partitioning(spark, laps, parts):
    df = lap_frame(spark, laps)
    one = with_session_metrics(team_session_summary(df.coalesce(1)).repartition(*WEEKEND))
    many = with_session_metrics(team_session_summary(df.repartition(parts)).repartition(*WEEKEND))
    assert spark_rows(one) == spark_rows(many)


@SETTINGS
@given(st.dictionaries(st.integers(1, 20), st.integers(0, 30), min_size=1, max_size=10))
def test_decumulated_points_add_back_up(spark, gains):
    rounds = sorted(gains)
    total, rows = 0, []
    for r in rounds:
        total += gains[r]
        rows.append((1, 2024, r, "A", float(total)))
    df = spark.createDataFrame(rows, "series_id bigint, season int, round_after int, Driver string, points double")
    hist = points_history(df, "Driver", "last3").orderBy("round_after").collect()
    running = 0.0
    for r in hist:
        running += r["points_in_round"]
        assert running == r["points"]
