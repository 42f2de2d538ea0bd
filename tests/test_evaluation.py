"""Scoring of predicted orders on hand-built predictions."""

from pitwall.operators import evaluation as ev

COLS = "model string, series_id bigint, Year int, EventName string, Driver string, TeamName string, True_Rank double, Raw_Prediction double"


def test_pick_scores(spark):
    # Four events; the model's pick (lowest score) truly qualified 1, 2, 1 and 6.
    rows = []
    for event, pick_rank in zip(["E1", "E2", "E3", "E4"], [1, 2, 1, 6]):
        rows.append(("m", 1, 2025, event, "P", "T", float(pick_rank), 0.5))
        rows.append(("m", 1, 2025, event, "Q", "T", 3.0 if pick_rank != 3 else 4.0, 2.0))
    ranked = ev.rank_predictions(spark.createDataFrame(rows, COLS))
    picks = ev.pole_picks(ranked)
    acc = ev.pole_accuracy(picks).first()
    assert (acc["events"], acc["pole_hits"], acc["pole_accuracy"]) == (4, 2, 50.0)
    assert ev.pick_mae(picks).first()["pick_mae"] == 1.5
    assert ev.top_n_accuracy(picks).first()["top3_accuracy"] == 75.0
    board = ev.leaderboard(ranked).first()
    assert (board["pole_hits"], board["pole_accuracy"], board["pick_mae"], board["top3_accuracy"]) == (2, 50.0, 1.5, 75.0)


def test_ranks_are_never_shared(spark):
    rows = [("m", 1, 2025, "E", d, t, 1.0, 1.0) for d, t in [("B", "T"), ("A", "U"), ("A", "T")]]
    ranked = ev.rank_predictions(spark.createDataFrame(rows, COLS)).orderBy("Predicted_Rank").collect()
    assert [(r["Driver"], r["TeamName"], r["Predicted_Rank"]) for r in ranked] == [("A", "T", 1), ("A", "U", 2), ("B", "T", 3)]


def test_report_skips_events_without_pole_sitter_and_matrices(spark):
    rows = [("m1", 1, 2025, "E1", "A", "T", 2.0, 1.0), ("m1", 1, 2025, "E1", "B", "T", 1.0, 2.0),
            ("m2", 1, 2025, "E1", "A", "T", 2.0, 2.0), ("m2", 1, 2025, "E1", "B", "T", 1.0, 1.0),
            ("m1", 1, 2025, "E2", "C", "T", 2.0, 1.0)]
    picks = ev.pole_picks(ev.rank_predictions(spark.createDataFrame(rows, COLS)))
    winners = spark.createDataFrame([(1, "E1", "B")], "series_id bigint, EventName string, Driver string")
    report = ev.event_report(picks, winners)
    assert {(r["model"], r["Pick_Driver"], r["Pick_Position"], r["Hit"]) for r in report.collect()} == \
        {("m1", "A", 2, False), ("m2", "B", 1, True)}
    hits = ev.hit_matrix(report, ["m1", "m2"]).first()
    labels = ev.position_label_matrix(report, ["m1", "m2"]).first()
    assert (hits["m1"], hits["m2"], labels["m1"], labels["m2"]) == (0, 1, "P2", "P1")


def test_importance_shares(spark):
    imp = spark.createDataFrame([("a", "x", 3.0), ("a", "y", 1.0), ("b", "x", 0.0), ("b", "y", 0.0)],
                                "model string, feature string, importance double")
    shares = {(r["model"], r["feature"]): r["importance"] for r in ev.feature_shares(imp).collect()}
    assert shares == {("a", "x"): 0.75, ("a", "y"): 0.25, ("b", "x"): None, ("b", "y"): None}
    top = ev.top_k_features(ev.feature_shares(imp), 1).collect()
    assert {(r["model"], r["feature"]) for r in top} == {("a", "x"), ("b", "x")}


def test_formatted_report_and_decoding(spark):
    from pitwall.operators.lookup import decode_codes, sorted_codes

    report = spark.createDataFrame([(1, "Küstenring GP", "m", "A", "B", 3, False)],
                                   "series_id bigint, EventName string, model string, Actual_Driver string, "
                                   "Pick_Driver string, Pick_Position int, Hit boolean")
    row = ev.formatted_report(report).first()
    assert (row["Event"], row["Pick_Label"], row["Status"]) == ("KÜSTENRING GP", "P3", "MISS")
    names = spark.createDataFrame([("Driver", "B"), ("Driver", "A")], "column_name string, value string")
    codes = sorted_codes(names, "column_name", "value")
    coded = spark.createDataFrame([(1.0,), (0.0,), (7.0,)], "c double")
    assert {r["c"]: r["Driver"] for r in decode_codes(coded, "c", codes, "Driver", "Driver").collect()} == \
        {1.0: "B", 0.0: "A", 7.0: None}
