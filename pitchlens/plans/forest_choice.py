"""Choosing the next-season forecast's forest on seasons held out in time order."""

from __future__ import annotations

from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.models import forest
from pitchlens.operators import features, seasons
from pitchlens.schema import SCORE_SEASON, TRAIN_SEASON
from pitchlens.session import stable

SETTINGS = tuple(product((10, 50), (5, 10)))
RESULT = ("num_trees int, max_depth int, validation_rows bigint, validation_rmse double, "
          "test_rows bigint, test_rmse double, chosen boolean")


def labelled_seasons(raw: DataFrame, last: int = TRAIN_SEASON) -> DataFrame:
    """The forecast's inputs in ``last`` and the two seasons before, nothing filled, with each player's next level."""
    labels = (seasons.next_season_label(raw.filter(F.col("fifa_version").between(last - 2, last + 1)))
              .filter("next_league_level is not null")
              .select("player_id", "fifa_version", F.col("next_league_level").cast("double").alias("next_league_level")))
    typed = features.typed_features(raw.filter(F.col("fifa_version").between(last - 2, last)))
    return typed.join(labels, ["player_id", "fifa_version"])


def _measured(predicted: DataFrame) -> tuple[int, float | None]:
    """Number of rows and root mean squared error."""
    miss = F.col("prediction") - F.col("next_league_level")
    return tuple(predicted.agg(F.count("*"), F.sqrt(F.avg(miss * miss))).first())


def level_baseline(known: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` with the mean next level of ``known`` rows of the same league level, no level being one too."""
    usual = known.groupBy(F.col("league_level").alias("level")).agg(F.avg("next_league_level").alias("by_level"))
    overall = known.agg(F.avg("next_league_level")).first()[0]
    return (asked.join(usual, F.col("league_level").eqNullSafe(F.col("level")), "left")
            .withColumn("prediction", F.coalesce("by_level", F.lit(overall).cast("double"))))


def select_forecast_model(raw: DataFrame, model_path: str, settings: tuple[tuple[int, int], ...] = SETTINGS,
                          last: int = TRAIN_SEASON, seed: int = forest.DEFAULT_SEED) -> DataFrame:
    """Errors of each (trees, depth) setting and of a baseline, and which forest is chosen.

    A forest is fitted on one season and measured on the next: first to choose the
    setting, then a season later to test it. The chosen one is fitted anew on
    ``last`` and saved under ``model_path`` for ``score_with_saved``. The baseline, in
    the row with 0 trees, only knows the current league level.
    """
    rows = stable(labelled_seasons(raw, last))
    sets = [rows.filter(F.col("fifa_version") == last - back) for back in (2, 1, 0)]

    def fitted(season_rows: DataFrame, trees: int, depth: int) -> PipelineModel:
        return forest.fit_forecast(features.impute_training(season_rows), "next_league_level", seed, trees, maxDepth=depth)

    found = {(0, 0): [_measured(level_baseline(known, asked)) for known, asked in zip(sets, sets[1:])]}
    for trees, depth in settings:
        found[trees, depth] = [_measured(fitted(known, trees, depth).transform(features.impute_scoring(asked)))
                               for known, asked in zip(sets, sets[1:])]
    chosen = min(settings, key=lambda s: (found[s][0][1], *s))
    fitted(sets[-1], *chosen).save(model_path)
    return raw.sparkSession.createDataFrame(
        [(*setting, *validation, *test, setting == chosen) for setting, (validation, test) in found.items()], RESULT)


def score_with_saved(raw: DataFrame, model_path: str, season: int = SCORE_SEASON) -> DataFrame:
    """``player_id`` and ``prediction``, the next season's league level, for each player of ``season``."""
    return forest.score(PipelineModel.load(model_path), features.scoring_rows(raw, season), ["player_id"])
