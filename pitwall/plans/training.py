"""Model training: feature list, chronological split, category codes, model inputs and the
four tree ensembles.

Training uses Spark MLlib's distributed trees. The four ensembles are one random forest and
three presets of gradient-boosted trees with the round counts, depths, learning rates and
seeds of the modelling setup; scores differ from other tree libraries, the roles are the same.
MLlib trees reject NaN, so each feature that can be missing enters the model twice, once with
missing below every valid value and once above: a split can group missing values with the low
ones or with the high ones, whichever fits better.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from pitwall.config import DEFAULT, RacingConfig
from pitwall.operators.evaluation import feature_shares, top_k_features
from pitwall.operators.history import earlier_mean
from pitwall.operators.laps import event_rounds
from pitwall.operators.lookup import sorted_codes
from pitwall.plans.features import feature_columns, feature_table
from pitwall.session import checkpoint_dir
from pitwall.sources.tables import read_table

KEY = ("series_id", "Year", "EventName", "Driver", "TeamName")
CODED_COLUMNS = ("Driver", "TeamName", "EventName")
PREDICTION_COLUMNS = ("model", "series_id", "Year", "EventName", "Driver", "TeamName", "True_Rank", "Raw_Prediction")


@dataclass(frozen=True)
class ModelSpec:
    """One ensemble: its name, family ('forest' or 'boosted') and MLlib parameters."""

    name: str
    family: str
    params: tuple

    def estimator(self):
        params = dict(self.params)
        cls = RandomForestRegressor if self.family == "forest" else GBTRegressor
        return cls(featuresCol="features_vec", labelCol="label", predictionCol="prediction", **params)


# Memory for the split statistics of one pass over the rows, in MB. A pass over few trees whose
# statistics stay in the processor's cache is much faster than one over the whole forest.
FOREST_PASS_MB = 2

# Rows of one training partition, at most about.
PART_ROWS = 1_000_000

# The four ensembles: 150 trees or boosting rounds of depth 4; boosted presets learn at 0.05.
MODELS = (
    ModelSpec("Random Forest", "forest", (("numTrees", 150), ("maxDepth", 4), ("seed", 1),
                                          ("featureSubsetStrategy", "all"), ("maxMemoryInMB", FOREST_PASS_MB))),
    ModelSpec("XGBoost", "boosted", (("maxIter", 150), ("stepSize", 0.05), ("maxDepth", 4), ("seed", 67),
                                     ("maxBins", 256), ("checkpointInterval", 10))),
    ModelSpec("LightGBM", "boosted", (("maxIter", 150), ("stepSize", 0.05), ("maxDepth", 4), ("seed", 1),
                                      ("maxBins", 256), ("minInstancesPerNode", 20), ("checkpointInterval", 10))),
    ModelSpec("CatBoost", "boosted", (("maxIter", 150), ("stepSize", 0.05), ("maxDepth", 4), ("seed", 1),
                                      ("maxBins", 256), ("subsamplingRate", 0.8), ("checkpointInterval", 10))),
)
MODEL_NAMES = tuple(m.name for m in MODELS)


def model_by_name(name: str) -> ModelSpec:
    return next(m for m in MODELS if m.name == name)


def model_feature_list(columns, config: RacingConfig = DEFAULT) -> list[str]:
    """Feature-table columns that feed the models: all but the target, every other ``*_Q``
    column, series_id and Year (the split column)."""
    drop = {config.target, "series_id", "Year"}
    return [c for c in columns if c not in drop and not c.endswith("_Q")]


def model_feature_columns_frame(features: DataFrame, config: RacingConfig = DEFAULT) -> DataFrame:
    """``position, feature`` rows for the model inputs, in feature-table order."""
    names = model_feature_list(features.columns, config)
    spark = features.sparkSession
    schema = T.StructType([T.StructField("position", T.IntegerType(), False),
                           T.StructField("feature", T.StringType(), False)])
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], schema)


def temporal_split_frame(features: DataFrame, config: RacingConfig = DEFAULT) -> DataFrame:
    """Labelled rows up to the holdout season: 'train' before it, 'test' in it."""
    year = F.col("Year")
    return (features.filter(F.col(config.target).isNotNull() & (year <= config.holdout_year))
            .select(*KEY, F.when(year < config.holdout_year, F.lit("train")).otherwise(F.lit("test")).alias("split"),
                    F.col(config.target).alias("label")))


def category_codes_frame(features: DataFrame, columns=CODED_COLUMNS) -> DataFrame:
    """0-based code of every distinct value of each name column, in code-point order, so the
    trees can use names as numbers. Each column is coded on its own."""
    pairs = features.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                                for c in columns])).alias("p")).select("p.*")
    return sorted_codes(pairs, "column_name", "value")


def model_inputs_frame(features: DataFrame, config: RacingConfig = DEFAULT, unlabelled: bool = False) -> DataFrame:
    """Labelled rows with ``features``: the model columns as doubles in order, names replaced
    by their codes, missing values kept as NULL. ``unlabelled`` keeps the holdout season's
    rows without a label too, to be scored."""
    codes = category_codes_frame(features)
    usable = F.col(config.target).isNotNull() | (F.lit(unlabelled) & (F.col("Year") == config.holdout_year))
    rows = (features.filter(usable & (F.col("Year") <= config.holdout_year))
            .withColumn("split", F.when(F.col("Year") < config.holdout_year, F.lit("train")).otherwise(F.lit("test")))
            .withColumn("label", F.col(config.target)))
    for c in CODED_COLUMNS:
        lookup = codes.filter(F.col("column_name") == c).select(F.col("value").alias(f"_{c}_v"),
                                                               F.col("code").alias(f"_{c}_code"))
        rows = rows.join(lookup, F.col(c) == F.col(f"_{c}_v"), "left")
    names = model_feature_list(features.columns, config)
    values = [F.col(f"_{n}_code").cast("double") if n in CODED_COLUMNS else F.col(n).cast("double") for n in names]
    return rows.select(*KEY, "split", "label", F.array(*values).alias("features"))


def name_label_means_frame(labelled: DataFrame, calendar: DataFrame) -> DataFrame:
    """Past results in place of names: for each labelled row and name column, ``<column>_mean`` is
    the mean label of the same name in the same series over strictly earlier rounds. No row sees
    its own weekend's labels or later ones."""
    rows = labelled.join(
        event_rounds(calendar).select("series_id", F.col("season").alias("Year"), F.col("event_name").alias("EventName"),
                                      F.col("round_number").alias("_round")), ["series_id", "Year", "EventName"])
    for name in CODED_COLUMNS:
        rows = earlier_mean(rows, ["series_id", name], ["Year", "_round"], "label", f"{name}_mean")
    return rows.select(*KEY, *[f"{name}_mean" for name in CODED_COLUMNS])


def optional_inputs(config: RacingConfig = DEFAULT) -> list[int]:
    """Places of the model inputs that can be missing: session metrics, last year's result and,
    before a weekend's qualifying, form, temperature and top speed."""
    metrics = tuple(f"{m}_" for m in config.metrics)
    names = model_feature_list(feature_columns(config), config)
    return [i for i, n in enumerate(names) if n.startswith(metrics)
            or n.endswith("_LastYear") or n in ("RecentQForm", "AvgPreQualiTemp", "MaxSpeedST")]


def to_vectors(inputs: DataFrame, config: RacingConfig = DEFAULT) -> DataFrame:
    """MLlib vectors from the ``features`` arrays: all inputs with missing values below the
    valid ones, then the optional inputs again with missing values above them."""
    below = F.transform(F.col("features"), lambda x: F.coalesce(x, F.lit(config.missing_below)))
    above = F.array(*[F.coalesce(F.col("features")[i], F.lit(config.missing_above)) for i in optional_inputs(config)])
    return inputs.withColumn("features_vec", array_to_vector(F.concat(below, above)))


def in_few_parts(rows: DataFrame, parts: int, part_rows: int = PART_ROWS) -> DataFrame:
    """Training rows in about ``parts`` partitions, more only if these would be very large.

    Every level of every tree sends the split statistics of each partition over the network,
    however few rows it has, so partitions beyond the cores only add work. Rows are dealt by
    key: each run trains on the same partitions.
    """
    if rows.rdd.getNumPartitions() <= parts:
        return rows
    return rows.repartition(max(parts, -(-rows.count() // part_rows)), *KEY)


def fit_model(inputs: DataFrame, spec: ModelSpec, config: RacingConfig = DEFAULT, parts: int | None = None):
    """Fit one ensemble on the 'train' rows and score the 'test' rows, whether or not they
    have a label. The rows are trained on in ``parts`` partitions, by default one per core.

    Returns (fitted model, predictions). The training rows are persisted for the many passes
    the trees make; boosted fits checkpoint their state every 10 rounds to the shared
    checkpoint folder so a lost executor does not replay the whole boosting history.
    """
    checkpoint_dir(inputs.sparkSession)
    parts = parts or inputs.sparkSession.sparkContext.defaultParallelism
    rows = in_few_parts(inputs.filter(F.col("split") == "train"), parts)
    # Rows in key order inside each partition, so sampling inside the trees sees the same
    # rows in the same order on every run.
    train = (to_vectors(rows, config).sortWithinPartitions(*KEY).select("features_vec", "label")
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        model = spec.estimator().fit(train)
    finally:
        train.unpersist()
    test = to_vectors(inputs.filter(F.col("split") == "test"), config)
    pred = model.transform(test).select(F.lit(spec.name).alias("model"), *KEY, F.col("label").alias("True_Rank"),
                                        F.col("prediction").alias("Raw_Prediction"))
    return model, pred


def importances_frame(spark: SparkSession, fitted: dict, names: list[str],
                      config: RacingConfig = DEFAULT) -> DataFrame:
    """``model, feature, importance`` from each fitted model's own (gain-based) importances,
    as shares of the model's total; both forms of an optional input count for its feature."""
    rows = []
    for model_name, model in fitted.items():
        values = model.featureImportances.toArray()
        for again, i in enumerate(optional_inputs(config), len(names)):
            values[i] += values[again]
        rows += [(model_name, n, float(values[i])) for i, n in enumerate(names)]
    schema = "model string, feature string, importance double"
    return feature_shares(spark.createDataFrame(rows, schema))


def materialized_inputs(spark: SparkSession, base_dir: str, config: RacingConfig = DEFAULT):
    """(feature table, model inputs), both checkpointed: every model reads the inputs."""
    features = feature_table(spark, base_dir, config).checkpoint(eager=True)
    return features, model_inputs_frame(features, config).checkpoint(eager=True)


def fit_all(inputs: DataFrame, config: RacingConfig = DEFAULT, models=MODELS, parallel: bool = True):
    """Fit every ensemble; returns ({name: model}, predictions of all models in one table).

    The fits are independent, so by default they are submitted from one thread each and
    their Spark jobs run side by side: a boosted fit is a long chain of small jobs that
    would otherwise leave most of the cluster idle.
    """
    if parallel and len(models) > 1:
        with ThreadPoolExecutor(max_workers=len(models)) as pool:
            results = list(pool.map(lambda spec: fit_model(inputs, spec, config), models))
    else:
        results = [fit_model(inputs, spec, config) for spec in models]
    fitted, preds = {}, None
    for spec, (model, pred) in zip(models, results):
        fitted[spec.name] = model
        preds = pred if preds is None else preds.unionByName(pred)
    return fitted, preds


# ---------------------------------------------------------------- jobs


def model_feature_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model inputs in order, with their positions."""
    return model_feature_columns_frame(feature_table(spark, base_dir, materialize=False))


def temporal_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled feature rows split into train (before the holdout season) and test."""
    return temporal_split_frame(feature_table(spark, base_dir))


def category_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """0-based codes of driver, team and event names."""
    return category_codes_frame(feature_table(spark, base_dir))


def model_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each labelled row's feature values in model order, names coded."""
    return materialized_inputs(spark, base_dir)[1]


def name_label_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Driver, team and event names of all labelled rows as their mean result so far."""
    labelled = temporal_split_frame(feature_table(spark, base_dir)).checkpoint()
    return name_label_means_frame(labelled, read_table(spark, base_dir, "event_calendar"))


def _fit_one(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    _, inputs = materialized_inputs(spark, base_dir)
    return fit_model(inputs, model_by_name(name))[1]


def fit_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest scores for every test-season row."""
    return _fit_one(spark, base_dir, "Random Forest")


def fit_boosted_trees_xgb(spark: SparkSession, base_dir: str) -> DataFrame:
    """First boosted-trees preset: scores for every test-season row."""
    return _fit_one(spark, base_dir, "XGBoost")


def fit_boosted_trees_lgb(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second boosted-trees preset: scores for every test-season row."""
    return _fit_one(spark, base_dir, "LightGBM")


def fit_boosted_trees_cat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Third boosted-trees preset: scores for every test-season row."""
    return _fit_one(spark, base_dir, "CatBoost")


def test_season_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-season scores of all four ensembles in one long table."""
    _, inputs = materialized_inputs(spark, base_dir)
    return fit_all(inputs)[1]


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each feature's share of each fitted ensemble's total importance."""
    features, inputs = materialized_inputs(spark, base_dir)
    fitted, _ = fit_all(inputs)
    return importances_frame(spark, fitted, model_feature_list(features.columns))


def top_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most important features of each ensemble."""
    return top_k_features(feature_importance(spark, base_dir), 10)
