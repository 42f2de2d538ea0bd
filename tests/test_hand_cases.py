"""Small hand-worked cases for the feature operators, including the easy-to-get-wrong ones."""


from pitwall.config import WEEKEND
from pitwall.operators.history import clean_rounds, lagged_mean, momentum, points_history, prior_year
from pitwall.operators.lookup import map_lookup, one_hot
from pitwall.operators.session_metrics import (session_pivot, team_session_summary, with_session_metrics,
                                               with_weekend_conditions)

LAP_SCHEMA = ("series_id bigint, Year int, EventName string, SessionType string, Driver string, TeamName string, "
              "RoundNumber int, LapTime double, Sector1Time double, Sector2Time double, Sector3Time double, "
              "SpeedST double, TrackTemp double, Rainfall boolean")


def laps(spark, rows):
    full = []
    for r in rows:
        base = dict(series_id=1, Year=2024, EventName="E", SessionType="Q", Driver="A", TeamName="T1", RoundNumber=1,
                    LapTime=90.0, Sector1Time=30.0, Sector2Time=30.0, Sector3Time=30.0, SpeedST=300.0,
                    TrackTemp=30.0, Rainfall=False)
        base.update(r)
        full.append(tuple(base[k.split()[0]] for k in LAP_SCHEMA.split(", ")))
    return spark.createDataFrame(full, LAP_SCHEMA)


def metrics(df):
    return with_session_metrics(team_session_summary(df).repartition(*WEEKEND))


def by_driver(df, *cols):
    return {r["Driver"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_ranks_and_gaps_with_ties_and_missing_best_lap(spark):
    df = laps(spark, [dict(Driver="A", LapTime=90.0), dict(Driver="B", LapTime=90.0),
                      dict(Driver="C", LapTime=91.5), dict(Driver="D", LapTime=None)])
    got = by_driver(metrics(df), "SessionRank", "DeltaToLeader")
    assert got == {"A": (1.0, 0.0), "B": (1.0, 0.0), "C": (2.0, 1.5), "D": (None, None)}


def test_teammate_gap_counts_own_laps_and_null_team_is_alone(spark):
    df = laps(spark, [dict(Driver="A", LapTime=90.0, TeamName="T"), dict(Driver="C", LapTime=91.5, TeamName="T"),
                      dict(Driver="B", LapTime=95.0, TeamName=None), dict(Driver="Z", LapTime=96.0, TeamName=None)])
    got = by_driver(metrics(df), "DeltaToTeammate")
    assert got == {"A": (0.0,), "C": (1.5,), "B": (None,), "Z": (None,)}


def test_teammate_gap_of_a_driver_under_two_team_names(spark):
    df = laps(spark, [dict(Driver="A", LapTime=90.0, TeamName="T"), dict(Driver="A", LapTime=92.0, TeamName="T LTD"),
                      dict(Driver="B", LapTime=91.0, TeamName="T LTD"), dict(Driver="C", LapTime=89.5, TeamName="T")])
    got = {(r["Driver"], r["TeamName"]): r["DeltaToTeammate"] for r in metrics(df).collect()}
    assert got == {("A", "T"): 0.5, ("A", "T LTD"): -1.0, ("B", "T LTD"): 0.0, ("C", "T"): 0.0}


def test_ideal_lap_is_sum_of_own_best_sectors(spark):
    df = laps(spark, [dict(Driver="A", Sector1Time=30.0, Sector2Time=30.0, Sector3Time=30.0),
                      dict(Driver="B", Sector1Time=29.0, Sector2Time=31.0, Sector3Time=31.0),
                      dict(Driver="C", Sector1Time=None, Sector2Time=30.0, Sector3Time=30.0)])
    got = by_driver(metrics(df), "DriverTheoBest", "TheoreticalDelta")
    assert got == {"A": (90.0, 0.0), "B": (91.0, 1.0), "C": (None, None)}


def test_clean_rounds_close_gaps(spark):
    df = spark.createDataFrame([(2024, r) for r in (1, 2, 4, 7, 7)], "Year int, RoundNumber int")
    got = {r["RoundNumber"]: r["CleanRound"] for r in clean_rounds(df, ["Year"], "RoundNumber").collect()}
    assert got == {1: 1, 2: 2, 4: 3, 7: 4}


def standings_df(spark, points):
    return spark.createDataFrame([(1, 2024, i + 1, "A", float(p)) for i, p in enumerate(points)],
                                 "series_id bigint, season int, round_after int, Driver string, points double")


def test_decumulated_and_rolling_points(spark):
    hist = points_history(standings_df(spark, [25, 43, 43, 58]), "Driver", "last3").orderBy("round_after").collect()
    assert [r["points_in_round"] for r in hist] == [25, 18, 0, 15]
    assert [r["last3"] for r in hist] == [25, 43, 43, 33]


def _momentum(spark, standings_rounds, standings_points, lap_rounds):
    st = spark.createDataFrame([(1, 2024, r, "A", float(p)) for r, p in zip(standings_rounds, standings_points)],
                               "series_id bigint, season int, round_after int, Driver string, points double")
    hist = points_history(st, "Driver", "last3").join(clean_rounds(st, ["series_id", "season"], "round_after"),
                                                       ["series_id", "season", "round_after"])
    entries = spark.createDataFrame([(1, 2024, f"E{r}", "A", r) for r in lap_rounds],
                                    "series_id bigint, Year int, EventName string, Driver string, RoundNumber int")
    entries = entries.join(clean_rounds(entries, ["series_id", "Year"], "RoundNumber"), ["series_id", "Year", "RoundNumber"])
    out = momentum(entries, "CleanRound", hist, "last3", ("Driver", "Driver"))
    return [r["last3"] for r in out.orderBy("RoundNumber").collect()]


def test_momentum_uses_previous_clean_round(spark):
    assert _momentum(spark, [1, 2, 3, 4], [25, 43, 43, 58], [1, 2, 3, 4, 5]) == [0, 25, 43, 43, 33]


def test_momentum_shifts_when_a_standings_round_is_missing(spark):
    # Standings exist only after rounds 2 and 3, so each table renumbers on its own and the
    # laps of rounds 2 and 3 see their own round's points.
    assert _momentum(spark, [2, 3], [43, 50], [1, 2, 3]) == [0, 43, 50]


def test_recent_form_runs_across_seasons_and_excludes_current(spark):
    rows = [(2023, 20, 1.0), (2023, 21, 3.0), (2024, 1, 5.0), (2024, 2, 10.0), (2024, 3, 2.0)]
    df = spark.createDataFrame([(1, y, f"E{r}", "A", r, k) for y, r, k in rows],
                               "series_id bigint, Year int, EventName string, Driver string, RoundNumber int, SessionRank double")
    out = lagged_mean(df, ["series_id", "Driver"], ["Year", "RoundNumber"], "SessionRank", "form")
    assert [r["form"] for r in out.orderBy("Year", "RoundNumber").collect()] == [None, 1.0, 2.0, 3.0, 6.0]


def test_prior_year_never_bridges_a_missing_year(spark):
    q = spark.createDataFrame([(1, 2022, "E", "A", 4.0, 0.3), (1, 2024, "E", "A", 2.0, 0.1)],
                              "series_id bigint, Year int, EventName string, Driver string, SessionRank double, DeltaToLeader double")
    entries = q.select("series_id", "Year", "EventName", "Driver")
    out = prior_year(entries, q, ["series_id", "EventName", "Driver"], "Year", {"SessionRank": "last_rank"})
    assert {r["Year"]: r["last_rank"] for r in out.collect()} == {2022: None, 2024: None}


def test_pivot_keeps_all_columns_and_averages_per_session(spark):
    df = laps(spark, [dict(SessionType="FP1", LapTime=90.0), dict(SessionType="FP1", Driver="B", LapTime=91.0),
                      dict(SessionType="Q", LapTime=89.0)])
    out = session_pivot(metrics(df))
    assert len([c for c in out.columns if "_" in c and c.split("_")[-1] in ("FP1", "FP2", "FP3", "Q", "SQ", "SS")]) == 24
    row = {r["Driver"]: r for r in out.collect()}["B"]
    assert row["SessionRank_FP1"] == 2.0 and row["DeltaToLeader_FP1"] == 1.0 and row["SessionRank_Q"] is None


def test_pre_quali_temperature_and_fallback(spark):
    conventional = laps(spark, [dict(EventName="C", SessionType="FP3", TrackTemp=t) for t in (30.0, 30.0, 36.0)]
                        + [dict(EventName="C", SessionType="Q", TrackTemp=50.0)])
    no_fp3 = laps(spark, [dict(EventName="N", SessionType="FP1", TrackTemp=20.0),
                          dict(EventName="N", SessionType="Q", TrackTemp=30.0),
                          dict(EventName="N", SessionType="Q", Driver="B", TrackTemp=40.0)])
    out = with_weekend_conditions(team_session_summary(conventional.unionByName(no_fp3)))
    got = {r["EventName"]: r["AvgPreQualiTemp"] for r in out.collect()}
    assert got == {"C": 32.0, "N": 30.0}


def test_rain_flag_treats_null_as_dry(spark):
    dry = laps(spark, [dict(EventName="D", Rainfall=None), dict(EventName="D", Driver="B", Rainfall=None)])
    wet = laps(spark, [dict(EventName="W", Rainfall=None), dict(EventName="W", Driver="B", Rainfall=True)])
    out = with_weekend_conditions(team_session_summary(dry.unionByName(wet)))
    assert {r["EventName"]: r["WeekendRainFlag"] for r in out.collect()} == {"D": 0, "W": 1}


def test_sprint_flag_comes_from_loaded_sessions(spark):
    df = laps(spark, [dict(EventName="S", SessionType="SQ"), dict(EventName="S", SessionType="Q"),
                      dict(EventName="C", SessionType="FP3")])
    out = with_weekend_conditions(team_session_summary(df))
    assert {r["EventName"]: r["IsSprint"] for r in out.collect()} == {"S": 1, "C": 0}


def test_unlisted_event_gets_no_track_type(spark):
    events = spark.createDataFrame([("Listed",), ("Unlisted",), ("listed",)], "EventName string")
    lookup = spark.createDataFrame([("Listed", "street")], "event_name string, track_type string")
    typed = one_hot(map_lookup(events, "EventName", lookup, "event_name", "track_type", "TrackType"), "TrackType",
                    ("high_aero", "street"), "Track")
    got = {r["EventName"]: (r["Track_high_aero"], r["Track_street"]) for r in typed.collect()}
    assert got == {"Listed": (0, 1), "Unlisted": (0, 0), "listed": (0, 0)}


def test_sorted_codes_follow_code_points_across_partitions(spark):
    from pitwall.operators.lookup import sorted_codes

    values = ["b", "a", "B", "é", "e", "Z", "a"] + [f"v{i:03d}" for i in range(200)]
    df = spark.createDataFrame([("x", v) for v in values] + [("y", "q"), ("y", "p"), ("y", None)],
                               "column_name string, value string").repartition(7)
    got = {(r["column_name"], r["value"]): r["code"] for r in sorted_codes(df, "column_name", "value").collect()}
    xs = sorted(set(values), key=lambda s: [ord(c) for c in s])
    assert {v: got[("x", v)] for v in xs} == {v: i for i, v in enumerate(xs)}
    assert (got[("y", "p")], got[("y", "q")]) == (0, 1) and ("y", None) not in got
