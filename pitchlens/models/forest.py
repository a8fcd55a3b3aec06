"""The league-level forecast: a random-forest regression on seven features.

MLlib trains the forest with distributed split statistics, so training
rows never gather on one machine. A seed alone does not make a fit
repeatable, since tree sampling depends on how rows are partitioned, so
the training rows are hash-partitioned by ``player_id`` into the session's
number of shuffle partitions and sorted within them before the fit: the same
data and settings then give the same model whatever the input layout.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.schema import FORECAST_FEATURES

NUM_TREES = 10
DEFAULT_SEED = 2023


def forest_pipeline(label: str = "league_level", features: list[str] = FORECAST_FEATURES,
                    num_trees: int = NUM_TREES, seed: int = DEFAULT_SEED, **forest_params) -> Pipeline:
    """Assemble the features in order, then regress the label with a random forest."""
    assembler = VectorAssembler(inputCols=features, outputCol="features_vector", handleInvalid="error")
    forest = RandomForestRegressor(featuresCol="features_vector", labelCol=label, predictionCol="prediction",
                                   numTrees=num_trees, seed=seed, **forest_params)
    return Pipeline(stages=[assembler, forest])


def canonical_layout(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows hash-partitioned by player_id (by default as the session shuffles) and sorted within each partition."""
    partitions = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions, "player_id").sortWithinPartitions("player_id", "fifa_version")


def fit_forecast(training_rows: DataFrame, label: str = "league_level", seed: int = DEFAULT_SEED,
                 num_trees: int = NUM_TREES, partitions: int | None = None, **forest_params) -> PipelineModel:
    """Fit the forest on imputed training rows (player_id, fifa_version, the features, the label)."""
    cols = ["player_id", "fifa_version", *FORECAST_FEATURES] + ([label] if label not in FORECAST_FEATURES else [])
    data = canonical_layout(training_rows.select(*cols), partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return forest_pipeline(label, FORECAST_FEATURES, num_trees, seed, **forest_params).fit(data)
    finally:
        data.unpersist()


def score(model: PipelineModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Predictions for rows carrying the seven features; ``keep`` columns ride along."""
    keep = keep or ["player_id", "fifa_version"]
    return model.transform(rows).select(*keep, F.col("prediction").cast("double"))


def fit_report(model: PipelineModel, training_rows: DataFrame, label: str = "league_level") -> DataFrame:
    """num_trees, n_rows, train_rmse and baseline_rmse (predicting the mean label) in one pass."""
    scored = model.transform(training_rows)
    err = F.col("prediction") - F.col(label)
    num_trees = len(model.stages[-1].trees)
    return scored.agg(
        F.lit(num_trees).cast("int").alias("num_trees"),
        F.count("*").alias("n_rows"),
        F.sqrt(F.avg(err * err)).alias("train_rmse"),
        F.stddev_pop(F.col(label)).alias("baseline_rmse"))
