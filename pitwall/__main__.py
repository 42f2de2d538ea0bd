"""Command line: run the stored-table jobs, e.g. under spark-submit.

    python -m pitwall ingest-laps LANDED TARGET
    python -m pitwall ingest-standings LANDED DRIVERS CONSTRUCTORS
    python -m pitwall features LAPS DRIVERS CONSTRUCTORS LANDED OUT
    python -m pitwall train-evaluate LANDED OUT

LANDED is the folder of landed tables (<name>.parquet). Reports and leaderboards are
printed; tables are written as Parquet.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pitwall")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("ingest-laps", help="replace the lap table and print the session report")
    p.add_argument("landed")
    p.add_argument("target")
    p = sub.add_parser("ingest-standings", help="replace both standings tables and count rejected snapshots")
    p.add_argument("landed")
    p.add_argument("drivers")
    p.add_argument("constructors")
    p.add_argument("--rejected", help="write all rejected snapshots to this table")
    p = sub.add_parser("features", help="write the feature table from the stored tables")
    p.add_argument("laps")
    p.add_argument("drivers")
    p.add_argument("constructors")
    p.add_argument("landed", help="folder holding track_types and team_map")
    p.add_argument("out")
    p = sub.add_parser("train-evaluate", help="train the ensembles, store their outputs, print the leaderboard")
    p.add_argument("landed")
    p.add_argument("out")
    args = parser.parse_args(argv)

    from pitwall.session import build_session

    spark = build_session(args.master)
    if args.command == "ingest-laps":
        from pitwall.plans.lap_store import run_lap_ingest

        report = run_lap_ingest(spark, args.landed, args.target)
        report.groupBy("status").count().orderBy("status").show()
    elif args.command == "ingest-standings":
        from pitwall.plans.standings import quarantine_standings, run_standings_ingest

        # Reported first, so that a load that fails still says what was rejected.
        rejected = quarantine_standings(spark, args.landed)
        if args.rejected:
            rejected.write.mode("overwrite").parquet(args.rejected)
        rejected.groupBy("kind", "reason").count().orderBy("kind", "reason").show(truncate=False)
        run_standings_ingest(spark, args.landed, args.drivers, args.constructors)
    elif args.command == "features":
        from pitwall.plans.features import feature_table_from_store

        table = feature_table_from_store(spark, args.laps, args.drivers, args.constructors, args.landed)
        table.write.mode("overwrite").partitionBy("Year").parquet(args.out)
    elif args.command == "train-evaluate":
        from pitwall.plans.evaluation import train_and_evaluate_frame
        from pitwall.plans.training import materialized_inputs

        features, inputs = materialized_inputs(spark, args.landed)
        train_and_evaluate_frame(spark, features, inputs, args.out).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
