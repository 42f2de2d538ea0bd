"""Why a model predicts what it does: how far each feature moved a driver's predicted rank.

A feature's contribution is its Shapley value: the mean change of the score when the feature
becomes known, over all orders in which the features can become known. A split on an unknown
feature averages both branches, weighted by the training rows that reached them.

A leaf then adds its value times one factor for each feature on its path: whether the row follows
the path's splits on that feature, or, while it is unknown, the share of training rows that did.
Only the few features on a path matter, so a small table for each leaf holds the contributions for
every combination of splits followed, and each row looks its own up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import DEFAULT, RacingConfig
from pitwall.plans.features import feature_columns
from pitwall.plans.training import KEY, fit_all, materialized_inputs, model_feature_list, optional_inputs, to_vectors
from pitwall.session import new_work_path


@dataclass(frozen=True)
class Leaf:
    """One leaf: the features on its path, the splits on each as (input, threshold, goes left), and
    the contribution of each feature by combination of features whose splits the row follows."""

    features: tuple
    splits: tuple
    table: np.ndarray


def contribution_table(value: float, shares: np.ndarray) -> np.ndarray:
    """Contributions of the features of one path; row c is for a row of data that follows the
    splits on exactly the features whose bits are set in c."""
    k = len(shares)
    follows = ((np.arange(2**k)[:, None] >> np.arange(k)) & 1).astype(float)
    table = np.zeros((2**k, k))
    for g in range(k):
        others = [h for h in range(k) if h != g]
        for size in range(k):
            for known in combinations(others, size):
                unknown = [h for h in others if h not in known]
                reached = follows[:, known].prod(axis=1) * shares[unknown].prod()
                table[:, g] += reached / (k * comb(k - 1, size))
        table[:, g] *= value * (follows[:, g] - shares[g])
    return table


def tree_nodes(spark: SparkSession, model) -> pd.DataFrame:
    """All nodes of a fitted ensemble (as many as the model has, whatever the data): treeID, id,
    children, prediction, counted training rows, and the split's input and threshold."""
    path = new_work_path(spark, "tree-nodes")
    model.save(path)
    stored = spark.read.parquet(f"{path}/data")
    node = "nodeData"
    return stored.select(
        "treeID", f"{node}.id", f"{node}.leftChild", f"{node}.rightChild", f"{node}.prediction",
        F.col(f"{node}.impurityStats")[0].alias("rows"), f"{node}.split.featureIndex",
        F.get(f"{node}.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).toPandas()


def tree_weights(model) -> list[float]:
    """What each tree's prediction counts in the ensemble's."""
    if type(model).__name__.startswith("RandomForest"):
        return [1 / model.getNumTrees] * model.getNumTrees
    return list(model.treeWeights)


def leaves_of(nodes: pd.DataFrame, weights: list[float], feature_of: list[int]) -> tuple[float, list[Leaf]]:
    """(score when nothing is known, leaves). ``feature_of`` names the feature behind each input."""
    base, leaves = 0.0, []
    for tree, rows in nodes.groupby("treeID"):
        by_id = {row.id: row for row in rows.itertuples()}
        open_nodes = [(by_id[0], {})]
        while open_nodes:
            node, path = open_nodes.pop()
            if node.leftChild < 0:
                value = node.prediction * weights[tree]
                shares = np.array([share for share, _ in path.values()])
                base += value * shares.prod()
                if path:
                    leaves.append(Leaf(tuple(path), tuple(splits for _, splits in path.values()), contribution_table(value, shares)))
                continue
            feature = feature_of[node.featureIndex]
            share, splits = path.get(feature, (1.0, ()))
            for child, left in ((by_id[node.leftChild], True), (by_id[node.rightChild], False)):
                step = (share * child.rows / node.rows, (*splits, (node.featureIndex, node.threshold, left)))
                open_nodes.append((child, path | {feature: step}))
    return base, leaves


def contributions_of(inputs: np.ndarray, leaves: list[Leaf], n_features: int) -> np.ndarray:
    """One row of contributions for each row of model inputs."""
    out = np.zeros((len(inputs), n_features))
    for leaf in leaves:
        code = np.zeros(len(inputs), np.int64)
        for bit, splits in enumerate(leaf.splits):
            follows = np.ones(len(inputs), bool)
            for column, threshold, left in splits:
                follows &= (inputs[:, column] <= threshold) == left
            code |= follows.astype(np.int64) << bit
        out[:, leaf.features] += leaf.table[code]
    return out


def explain_model(inputs: DataFrame, name: str, model, config: RacingConfig = DEFAULT) -> DataFrame:
    """Every 'test' row with its score, the score when nothing is known, and the contribution of
    each feature, in the order of the model's features."""
    n_features = len(model_feature_list(feature_columns(config), config))
    feature_of = [*range(n_features), *optional_inputs(config)]
    base, leaves = leaves_of(tree_nodes(inputs.sparkSession, model), tree_weights(model), feature_of)

    def explain(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = contributions_of(np.stack(batch.pop("inputs").to_numpy()), leaves, n_features)
                yield batch.assign(contributions=list(found))

    test = model.transform(to_vectors(inputs.where("split = 'test'"), config)).select(
        F.lit(name).alias("model"), *KEY, F.col("prediction").alias("Raw_Prediction"), F.lit(base).alias("base_value"),
        vector_to_array("features_vec").alias("inputs"))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in test.drop("inputs").schema)
    return test.mapInPandas(explain, f"{columns}, contributions array<double>")


def explain_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contributions of all features to every test-season score of the four ensembles."""
    _, inputs = materialized_inputs(spark, base_dir)
    explained = [explain_model(inputs, name, model) for name, model in fit_all(inputs)[0].items()]
    result = explained[0]
    for more in explained[1:]:
        result = result.unionByName(more)
    return result
