"""The command line runs the stored-table jobs end to end."""

from compare import spark_rows
from pitwall.__main__ import main
from pitwall.plans.features import feature_table
from pitwall.session import new_work_path


def test_ingest_then_features_from_the_command_line(spark, small_dir):
    laps, drivers, teams, out = (new_work_path(spark, n) for n in ("laps", "drivers", "teams", "features"))
    assert main(["ingest-laps", small_dir, laps]) == 0
    assert main(["ingest-standings", small_dir, drivers, teams]) == 0
    assert main(["features", laps, drivers, teams, small_dir, out]) == 0
    written = spark.read.parquet(out).select(*feature_table(spark, small_dir).columns)
    assert spark_rows(written) == spark_rows(feature_table(spark, small_dir))
