"""Forecast and playing-style features: typing, imputation and vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlens.functions.columns import parse_money, ratings_array
from pitchlens.operators.current import latest_rows
from pitchlens.operators.seasons import retained_players
from pitchlens.schema import (
    CONTRACT_COLUMNS,
    FORECAST_FEATURES,
    SCORE_SEASON,
    STYLE_RATINGS,
    TRAIN_SEASON,
)
from pitchlens.operators.evaluation import _describe_sql
from pitchlens.sqltext import LATEST_CTE, money

TYPED_COLUMNS = ["player_id", "fifa_version", "player_positions", *FORECAST_FEATURES, *CONTRACT_COLUMNS]

# Fill values of the training job: a missing league level becomes 0, any other feature 6.
TRAINING_LEVEL_FILL = 0.0
TRAINING_OTHER_FILL = 6.0
# Fill value of the scoring job: every missing feature becomes 0.
SCORING_FILL = 0.0


def forecast_inputs(latest: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Project id, season, positions, the seven features as double and the contract columns.

    ``value_eur`` may arrive as text (parsed here) or already as a number.
    ``keep`` names extra columns to carry after the contract columns.
    """
    def feature(c: str):
        if c == "value_eur" and isinstance(latest.schema[c].dataType, T.StringType):
            return parse_money(c)
        return F.col(c).cast("double")
    feats = [feature(c).alias(c) for c in FORECAST_FEATURES]
    return latest.select("player_id", "fifa_version", "player_positions", *feats, *CONTRACT_COLUMNS,
                         *(keep or []))


def typed_features(raw: DataFrame) -> DataFrame:
    """Forecast inputs of every latest row, nothing imputed."""
    return forecast_inputs(latest_rows(raw))


def _fill(c: str, value: float) -> Column:
    return F.when(F.col(c).isNull() | F.isnan(c), F.lit(value)).otherwise(F.col(c)).alias(c)


def impute(typed: DataFrame, level_fill: float, other_fill: float) -> DataFrame:
    """Replace NULL or NaN forecast features; contract columns are never filled."""
    fills = {c: _fill(c, level_fill if c == "league_level" else other_fill) for c in FORECAST_FEATURES}
    return typed.withColumns(fills)


def impute_training(typed: DataFrame) -> DataFrame:
    """Training fill: league level 0, other features 6."""
    return impute(typed, TRAINING_LEVEL_FILL, TRAINING_OTHER_FILL)


def impute_scoring(typed: DataFrame) -> DataFrame:
    """Scoring fill: every feature 0."""
    return impute(typed, SCORING_FILL, SCORING_FILL)


def training_set(raw: DataFrame, season: int = TRAIN_SEASON, next_season: int = SCORE_SEASON) -> DataFrame:
    """Typed, imputed latest rows of ``season`` for players also in ``next_season``."""
    return impute_training(forecast_inputs(retained_players(raw, season, next_season)))


def scoring_rows(raw: DataFrame, season: int = SCORE_SEASON) -> DataFrame:
    """Typed latest rows of ``season``, every missing feature 0: the rows the forecast scores."""
    latest = latest_rows(raw).filter(F.col("fifa_version") == season)
    return impute_scoring(forecast_inputs(latest))


def forecast_vector(rows: DataFrame) -> DataFrame:
    """player_id and the seven features as an ordered array of doubles."""
    return rows.select("player_id", F.array(*[F.col(c).cast("double") for c in FORECAST_FEATURES]).alias("features"))


def style_vector(players: DataFrame, missing: str = "zero") -> DataFrame:
    """player_id and the 40 ratings as an ordered array of doubles.

    ``missing`` decides what a NULL rating does: ``zero`` reads it as 0,
    ``drop`` leaves the row out, ``error`` fails the job.
    """
    any_null = F.exists(F.array(*[F.col(r) for r in STYLE_RATINGS]), lambda x: x.isNull())
    if missing == "zero":
        return players.select("player_id", ratings_array(STYLE_RATINGS).alias("features"))
    if missing == "drop":
        return players.filter(~any_null).select("player_id", ratings_array(STYLE_RATINGS, None).alias("features"))
    if missing == "error":
        vec = F.when(any_null, F.raise_error(F.concat(F.lit("missing rating for player "),
                                                      F.col("player_id").cast("string"))))
        return players.select("player_id", F.coalesce(vec.cast("array<double>"),
                                                      ratings_array(STYLE_RATINGS, None)).alias("features"))
    raise ValueError(f"missing must be zero, drop or error, not {missing!r}")


def index_positions(rows: DataFrame) -> DataFrame:
    """Index each whole position string by frequency: 0 for the most frequent.

    Equal counts order by the string. The ranking runs over the aggregated
    vocabulary of distinct position strings, which is bounded by the
    combinations of position codes, not by the number of rows.
    """
    counts = rows.groupBy("player_positions").agg(F.count("*").alias("count"))
    w = Window.orderBy(F.col("count").desc(), F.col("player_positions").asc())
    return counts.withColumn("index", (F.row_number().over(w) - 1).cast("double"))


_TYPED = f"""{LATEST_CTE},
typed AS (SELECT player_id, fifa_version, player_positions, CAST(overall AS DOUBLE) AS overall,
                 CAST(potential AS DOUBLE) AS potential, {money('value_eur')},
                 CAST(age AS DOUBLE) AS age, CAST(height_cm AS DOUBLE) AS height_cm,
                 CAST(weight_kg AS DOUBLE) AS weight_kg, CAST(league_level AS DOUBLE) AS league_level,
                 club_joined_date, club_contract_valid_until_year FROM latest)"""


def _imputed_select(level: float, other: float) -> str:
    cols = []
    for c in FORECAST_FEATURES:
        v = level if c == "league_level" else other
        cols.append(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN {v} ELSE {c} END AS {c}")
    return ("SELECT player_id, fifa_version, player_positions, " + ", ".join(cols)
            + ", club_joined_date, club_contract_valid_until_year FROM typed")


# Reference SQL: typed forecast inputs of every latest row.
TYPED_FEATURES_SQL = f"WITH {_TYPED}\nSELECT * FROM typed"
# Reference SQL: training-style imputation of the typed inputs.
IMPUTE_TRAINING_SQL = f"WITH {_TYPED}\n{_imputed_select(0.0, 6.0)}"
# Reference SQL: scoring-style imputation of the typed inputs.
IMPUTE_SCORING_SQL = f"WITH {_TYPED}\n{_imputed_select(0.0, 0.0)}"
# Reference SQL: the forecast's training rows.
TRAINING_SET_SQL = f"""WITH {_TYPED}
{_imputed_select(0.0, 6.0)} WHERE fifa_version = {TRAIN_SEASON}
  AND player_id IN (SELECT player_id FROM player_seasons WHERE fifa_version = {SCORE_SEASON})"""
TRAINING_CTE = f"""{_TYPED},
training AS ({_imputed_select(0.0, 6.0)} WHERE fifa_version = {TRAIN_SEASON}
  AND player_id IN (SELECT player_id FROM player_seasons WHERE fifa_version = {SCORE_SEASON}))"""
# Reference SQL: the seven training features as one array.
FORECAST_VECTOR_SQL = f"""WITH {TRAINING_CTE}
SELECT player_id, [{", ".join(FORECAST_FEATURES)}]::DOUBLE[] AS features FROM training"""
# Reference SQL: season-23 ratings as one array, NULL as 0.
STYLE_VECTOR_SQL = f"""WITH {LATEST_CTE}
SELECT player_id, [{", ".join(f"coalesce({r}, 0)" for r in STYLE_RATINGS)}]::DOUBLE[] AS features
FROM latest WHERE fifa_version = {SCORE_SEASON}"""
# Reference SQL: position strings of the training rows by frequency.
INDEX_POSITIONS_SQL = f"""WITH {TRAINING_CTE}
SELECT player_positions, count, CAST(row_number() OVER (ORDER BY count DESC, player_positions) - 1 AS DOUBLE) AS index
FROM (SELECT player_positions, CAST(count(*) AS BIGINT) AS count FROM training GROUP BY 1)"""

# Reference SQL: summary of each forecast feature over the training rows.
DESCRIBE_COLUMNS_SQL = _describe_sql(TRAINING_CTE, "training", [])
# Reference SQL: summary of each forecast feature per season, nothing imputed.
DESCRIBE_BY_SEASON_SQL = _describe_sql(_TYPED, "typed", ["fifa_version"])
