"""The feature table built from stored tables equals the statement over the landed feeds."""

from compare import assert_same
from pitwall.plans.features_sql import BUILD_FEATURE_TABLE
from pitwall.plans.stored_features import store_and_build_features


def test_features_from_stored_tables(spark, small_dir):
    assert_same(store_and_build_features(spark, small_dir), BUILD_FEATURE_TABLE, small_dir)
