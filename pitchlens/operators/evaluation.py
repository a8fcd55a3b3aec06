"""Evaluating the potential call: confusion counts, ratios, ROC AUC, summaries.

Counts are one aggregate pass (partial aggregation on every partition, a
single tiny final merge), never one job per cell. Ratios use
``try_divide``, so an undefined ratio is NULL instead of NaN or an error.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.schema import FORECAST_FEATURES, POTENTIAL_THRESHOLD

CONFUSION_COLUMNS = ["tp", "fp", "fn", "tn", "n_unscored"]
METRIC_COLUMNS = ["accuracy", "precision", "recall", "f1"]


def prediction_vs_outcome(training_predictions: DataFrame, outcome: DataFrame) -> DataFrame:
    """Each training player's prediction next to its next-season league level (NULL kept).

    ``outcome`` has one row per player (player_id, league_level), so the join
    never multiplies rows, and two players with equal pairs stay two rows.
    """
    return (training_predictions.select("player_id", "prediction")
            .join(outcome.select("player_id", "league_level"), "player_id")
            .select("player_id", "prediction", "league_level"))


def confusion_matrix(pairs: DataFrame, actual: str = "league_level", prediction: str = "prediction",
                     threshold: float = POTENTIAL_THRESHOLD, positive_level: int = 1) -> DataFrame:
    """tp, fp, fn, tn and n_unscored in one row.

    Actual positive: ``actual == positive_level``. Predicted positive:
    ``prediction <= threshold``. A NULL actual is in no cell and counts as
    unscored.
    """
    a, p = F.col(actual), F.col(prediction)
    pos_actual = a == positive_level
    pos_pred = p <= threshold
    scored = a.isNotNull()
    return pairs.agg(
        F.count_if(scored & pos_actual & pos_pred).alias("tp"),
        F.count_if(scored & ~pos_actual & pos_pred).alias("fp"),
        F.count_if(scored & pos_actual & ~pos_pred).alias("fn"),
        F.count_if(scored & ~pos_actual & ~pos_pred).alias("tn"),
        F.count_if(~scored).alias("n_unscored"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def metric_columns() -> list[Column]:
    """accuracy, precision, recall and F1 over columns tp, fp, fn, tn."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return [
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
    ]


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 as fractions; NULL where undefined."""
    return confusion.select(*metric_columns())


def evaluate_predictions(pairs: DataFrame, **kwargs) -> DataFrame:
    """Confusion counts, unscored count and the four metrics in one row."""
    return confusion_matrix(pairs, **kwargs).select(*CONFUSION_COLUMNS, *metric_columns())


def roc_auc(scored: DataFrame, label: Column, score: Column) -> DataFrame:
    """Exact area under the ROC curve as a one-row DataFrame (column ``auc``).

    ``label`` is a boolean column (positive class), ``score`` ranks rows.
    The area is the probability that a random positive scores above a
    random negative, ties counting one half; NULL when a class is empty.
    The curve is computed by MLlib's distributed evaluator without binning
    (a sort of the distinct scores), so no score is collected.
    """
    spark = scored.sparkSession
    data = scored.select(F.when(label, 1.0).otherwise(0.0).alias("label"),
                         score.cast("double").alias("score")).filter(F.col("score").isNotNull())
    counts = data.agg(F.count_if(F.col("label") == 1.0).alias("p"),
                      F.count_if(F.col("label") == 0.0).alias("n")).first()
    auc = None
    if counts["p"] and counts["n"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0)
        auc = float(evaluator.evaluate(data))
    return spark.createDataFrame([(auc,)], "auc double")


def calibration(pairs: DataFrame, actual: str = "league_level", prediction: str = "prediction",
                positive_level: int = 1) -> DataFrame:
    """Per predicted level (prediction rounded to a whole level): rows, mean prediction, and the
    share of scored rows whose actual level is ``positive_level``; NULL actuals count as unscored."""
    scored = F.col(actual).isNotNull()
    return (pairs.withColumn("predicted_level", F.round(F.col(prediction)).cast("int"))
            .groupBy("predicted_level")
            .agg(F.count("*").alias("n"),
                 F.avg(prediction).alias("mean_prediction"),
                 F.try_divide(F.count_if(scored & (F.col(actual) == positive_level)).cast("double"),
                              F.count_if(scored).cast("double")).alias("top_level_share"),
                 F.count_if(~scored).alias("n_unscored")))


def _summary(df: DataFrame, columns: list[str], group: list[str]) -> DataFrame:
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    stacked = F.stack(F.lit(len(columns)), *[
        item for c in columns for item in
        (F.lit(c), F.col(f"{c}__count"), F.col(f"{c}__mean"), F.col(f"{c}__stddev"),
         F.col(f"{c}__min"), F.col(f"{c}__max"))
    ]).alias("column", "count", "mean", "stddev", "min", "max")
    return wide.select(*group, stacked)


def describe_columns(df: DataFrame, columns: list[str] = FORECAST_FEATURES) -> DataFrame:
    """count, mean, sample stddev, min and max of each column, one row per column."""
    return _summary(df, columns, [])


def describe_by_season(df: DataFrame, columns: list[str] = FORECAST_FEATURES) -> DataFrame:
    """The same summary per fifa_version."""
    return _summary(df, columns, ["fifa_version"])


def _describe_sql(source_cte: str, source: str, group: list[str]) -> str:
    cols = ", ".join(FORECAST_FEATURES)
    g = "".join(f"{c}, " for c in group)
    return f"""WITH {source_cte},
u AS (SELECT {g}name AS "column", v FROM (SELECT {g}{cols} FROM {source})
      UNPIVOT INCLUDE NULLS (v FOR name IN ({cols})))
SELECT {g}"column", CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
       CAST(min(v) AS DOUBLE) AS min, CAST(max(v) AS DOUBLE) AS max
FROM u GROUP BY ALL"""
