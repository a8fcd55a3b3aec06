"""The batch forecast job and its variants.

``run_forecast`` trains the 10-tree forest on season 22, reports its fit
(summary of training predictions, ROC AUC, confusion metrics), scores
every season-23 player, newcomers included, and can export the report as
one headered CSV file. Two label choices exist:

* ``same_season``: the season-22 league level, which is also the last
  feature, so the forest mostly echoes the current league. This is the
  application's original behaviour and the default.
* ``next_season``: the level the player reached one season later, the
  criterion that defines potential. ``evaluate_next_season`` measures it
  honestly on a later, held-out season pair.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlens.functions.columns import potential_flag
from pitchlens.models import forest
from pitchlens.operators import current, evaluation, features, forecast, seasons
from pitchlens.schema import SCORE_SEASON, TRAIN_SEASON
from pitchlens.session import stable
from pitchlens.sources.csv import write_csv

# What a stored report is read back for.
STORED_PREDICTION = T.StructType([T.StructField("player_id", T.LongType()), T.StructField("prediction", T.DoubleType())])


@dataclass
class ForecastRun:
    """Everything the batch forecast job produces."""

    model: PipelineModel
    fit: DataFrame
    training_summary: DataFrame
    auc: DataFrame
    evaluation: DataFrame
    scores: DataFrame
    report: DataFrame


def training_rows(raw: DataFrame, target: str = "same_season", season: int = TRAIN_SEASON) -> DataFrame:
    """Imputed training rows of ``season``; with ``next_season`` the label is the next level."""
    rows = features.training_set(raw, season, season + 1)
    if target == "same_season":
        return rows
    if target == "next_season":
        labels = seasons.next_season_outcome(raw, season, season + 1).filter(F.col("league_level").isNotNull())
        return rows.join(labels.select("player_id", F.col("league_level").cast("double").alias("next_league_level")),
                         "player_id")
    raise ValueError(f"target must be same_season or next_season, not {target!r}")


def label_of(target: str) -> str:
    """The label column of a target choice."""
    return "league_level" if target == "same_season" else "next_league_level"


def fit(raw: DataFrame, target: str = "same_season", season: int = TRAIN_SEASON,
        seed: int = forest.DEFAULT_SEED) -> tuple[PipelineModel, DataFrame]:
    """Fit the forest; returns the model and the (materialised) training rows."""
    rows = stable(training_rows(raw, target, season))
    return forest.fit_forecast(rows, label_of(target), seed), rows


def run_forecast(raw: DataFrame, target: str = "same_season", seed: int = forest.DEFAULT_SEED,
                 output_path: str | None = None, mode: str = "error",
                 metrics_path: str | None = None) -> ForecastRun:
    """Train, report, score season 23 and optionally export the report and the fit reports.

    ``output_path`` receives the season report as one headered CSV file;
    ``metrics_path`` receives one small Parquet table per fit report (fit,
    training_summary, auc, evaluation).
    """
    model, rows = fit(raw, target, TRAIN_SEASON, seed)
    label = label_of(target)
    trained = forest.score(model, rows, ["player_id", "fifa_version", label])
    outcome = seasons.next_season_outcome(raw)
    pairs = evaluation.prediction_vs_outcome(trained, outcome)
    # The unimputed row rides along, so the report needs no join back to the season's rows.
    season23 = current.season_snapshot(raw, SCORE_SEASON).withColumn("_row", F.struct(*forecast.REPORT_COLUMNS))
    scored = forest.score(model, features.impute_scoring(features.forecast_inputs(season23, ["_row"])),
                          ["player_id", "fifa_version", "_row"])
    # Materialised once: it is exported and returned.
    report = stable(forecast.report_columns(scored.select("player_id", "prediction", "_row.*")))
    run = ForecastRun(
        model=model,
        fit=forest.fit_report(model, rows, label),
        training_summary=evaluation.describe_columns(trained, ["prediction"]),
        auc=evaluation.roc_auc(trained, F.col(label) > 0.5, F.col("prediction")),
        evaluation=evaluation.evaluate_predictions(pairs),
        scores=scored.drop("_row"),
        report=report,
    )
    # The report goes first: an existing report folder stops the job before anything is written.
    if output_path is not None:
        write_csv(report, output_path, mode=mode)
    if metrics_path is not None:
        for name in ("fit", "training_summary", "auc", "evaluation"):
            getattr(run, name).coalesce(1).write.mode(mode).parquet(posixpath.join(metrics_path, name))
    return run


def score_forecast(raw: DataFrame, seed: int = forest.DEFAULT_SEED) -> DataFrame:
    """Forest predictions for the training rows (season 22) and every season-23 player."""
    model, rows = fit(raw, "same_season", TRAIN_SEASON, seed)
    season23 = features.scoring_rows(raw, SCORE_SEASON)
    return forest.score(model, rows).unionByName(forest.score(model, season23))


def forecast_next_season(raw: DataFrame, seed: int = forest.DEFAULT_SEED) -> DataFrame:
    """Season-24 level forecast for every season-23 player: player_id, prediction, flag."""
    model, _ = fit(raw, "next_season", TRAIN_SEASON, seed)
    scored = forest.score(model, features.scoring_rows(raw, SCORE_SEASON), ["player_id"])
    return scored.withColumn("flag", potential_flag("prediction"))


def evaluate_next_season(raw: DataFrame, seed: int = forest.DEFAULT_SEED,
                         train_season: int = TRAIN_SEASON - 1) -> DataFrame:
    """Train on (s, s + 1), evaluate on the held-out pair (s + 1, s + 2)."""
    model, _ = fit(raw, "next_season", train_season, seed)
    test_rows = features.training_set(raw, train_season + 1, train_season + 2)
    predicted = forest.score(model, test_rows, ["player_id"])
    outcome = seasons.next_season_outcome(raw, train_season + 1, train_season + 2)
    return evaluation.evaluate_predictions(evaluation.prediction_vs_outcome(predicted, outcome))


def forecast_calibration(raw: DataFrame, target: str = "same_season", seed: int = forest.DEFAULT_SEED) -> DataFrame:
    """How often players of each predicted level reached a top league next season (training rows)."""
    model, rows = fit(raw, target, TRAIN_SEASON, seed)
    predicted = forest.score(model, rows, ["player_id"])
    pairs = evaluation.prediction_vs_outcome(predicted, seasons.next_season_outcome(raw))
    return evaluation.calibration(pairs)
