"""Contributions of features equal Shapley values computed from all sets of known features."""

from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.plans.explanation import explain_model, tree_nodes, tree_weights
from pitwall.plans.features import feature_columns
from pitwall.plans.training import ModelSpec, fit_model, model_feature_list, optional_inputs, to_vectors

NAMES = model_feature_list(feature_columns())
USED = [NAMES.index(n) for n in ("IsSprint", "RecentQForm", "MaxSpeedST", "SessionRank_FP1")]


@pytest.fixture(scope="module")
def inputs(spark):
    values = F.array(*[F.when(F.rand(i) > 0.2, F.round(F.rand(i + 50) * 9)) if i in USED else F.lit(0.0) for i in range(len(NAMES))])
    rows = spark.range(400).select(
        F.lit(1).cast("long").alias("series_id"), F.lit(2025).alias("Year"), F.lit("E").alias("EventName"),
        F.col("id").cast("string").alias("Driver"), F.lit("T").alias("TeamName"),
        F.when(F.col("id") % 10 > 0, "train").otherwise("test").alias("split"), values.alias("features")).checkpoint()
    a, b, c, d = [F.coalesce(F.col("features")[i], F.lit(12.0)) for i in USED]
    return rows.withColumn("label", a * b / 4 + F.greatest(c, d)).checkpoint()


def score(nodes, weights, row, known, feature_of):
    """Score of a row when only the features in ``known`` are known, node by node."""
    def value(tree, i):
        node = nodes[tree, i]
        if node.leftChild < 0:
            return node.prediction
        left, right = nodes[tree, node.leftChild], nodes[tree, node.rightChild]
        if feature_of[node.featureIndex] in known:
            return value(tree, left.id if row[node.featureIndex] <= node.threshold else right.id)
        return (value(tree, left.id) * left.rows + value(tree, right.id) * right.rows) / (left.rows + right.rows)

    return sum(w * value(tree, 0) for tree, w in enumerate(weights))


@pytest.mark.parametrize("family,params", [("forest", (("numTrees", 4), ("maxDepth", 4), ("seed", 1))),
                                           ("boosted", (("maxIter", 4), ("stepSize", 0.3), ("maxDepth", 3), ("seed", 1)))])
def test_contributions_are_shapley_values(spark, inputs, family, params):
    model, _ = fit_model(inputs, ModelSpec("m", family, params))
    rows = {r.Driver: r for r in explain_model(inputs, "m", model).collect()}
    vectors = {r.Driver: r.features_vec.toArray() for r in to_vectors(inputs.where("split = 'test'")).collect()}
    assert rows.keys() == vectors.keys() and len({r.base_value for r in rows.values()}) == 1
    nodes = {(n.treeID, n.id): n for n in tree_nodes(spark, model).itertuples()}
    feature_of = [*range(len(NAMES)), *optional_inputs()]
    for driver, row in rows.items():
        given = np.array(row.contributions)
        assert row.base_value + given.sum() == pytest.approx(row.Raw_Prediction, abs=1e-6)
        assert len(given) == len(NAMES) and not np.delete(given, USED).any()
        v = {known: score(nodes, tree_weights(model), vectors[driver], known, feature_of)
             for size in range(5) for known in combinations(USED, size)}
        assert v[()] == pytest.approx(row.base_value)
        for f in USED:
            others = [g for g in USED if g != f]
            expected = sum((v[tuple(sorted((*known, f)))] - v[known]) / (4 * comb(3, len(known)))
                           for size in range(4) for known in combinations(others, size))
            assert given[f] == pytest.approx(expected, abs=1e-9)
