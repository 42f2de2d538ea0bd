"""Features that a weekend has before its qualifying do not depend on it."""

from compare import spark_rows
from pyspark.sql import functions as F

from pitwall.plans.features import pre_qualifying_frame
from pitwall.plans.ingest import lap_table
from pitwall.plans.standings import standings_frames
from pitwall.sources.tables import read_table


def test_removing_the_own_qualifying_changes_only_the_label(spark, small_dir):
    laps = lap_table(spark, small_dir).checkpoint()
    drivers, teams = standings_frames(read_table(spark, small_dir, "standings_snapshots"))

    def features(rows):
        table = pre_qualifying_frame(rows, drivers, teams, read_table(spark, small_dir, "track_types"),
                                     read_table(spark, small_dir, "team_map"))
        return table.where(weekend)

    last = laps.where("Year = 2025 and SessionType = 'Q'").orderBy(F.desc("RoundNumber"), "series_id", "EventName").first()
    weekend = (F.col("series_id") == last.series_id) & (F.col("Year") == 2025) & (F.col("EventName") == last.EventName)
    full, without = features(laps), features(laps.where(~(weekend & (F.col("SessionType") == "Q"))))
    assert full.where("SessionRank_Q is not null").count() > 0
    assert without.where("SessionRank_Q is not null").count() == 0
    assert spark_rows(full.drop("SessionRank_Q")) == spark_rows(without.drop("SessionRank_Q"))
