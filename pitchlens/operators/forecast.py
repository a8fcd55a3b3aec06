"""Using league-level forecasts: profiles, reports, potential flags and lookups.

Every function here takes the forecast as a DataFrame ``(player_id,
prediction)`` (one row per player) next to player rows, so the same code
serves the fitted forest, a stored forecast or a streaming one.
Predictions join on ``player_id`` with one row per key on both sides, so
no join multiplies rows and no wide ``distinct`` is needed afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.functions.columns import parse_money, potential_flag
from pitchlens.operators.players import POTENTIAL_CARD_COLUMNS, potential_card
from pitchlens.schema import ADMIN_COLUMNS, PLAYER_SEASONS_COLUMNS, POTENTIAL_THRESHOLD, PROFILE_COLUMNS

# Columns of the exported forecast report, after player_id and prediction.
REPORT_COLUMNS = [c for c in PLAYER_SEASONS_COLUMNS if c not in ADMIN_COLUMNS + ["player_id", "loaded_at"]]
# Columns of the candidates list.
CANDIDATE_COLUMNS = [
    "player_id", "prediction", "league_level", "short_name", "player_positions",
    "overall", "potential", "age", "club_name",
]


def attach_profile(predictions: DataFrame, season_rows: DataFrame) -> DataFrame:
    """Predictions next to the raw, unimputed season row: player_id, prediction, the narrow view."""
    rest = [c for c in PROFILE_COLUMNS if c != "player_id"]
    return (predictions.select("player_id", "prediction")
            .join(season_rows.select("player_id", *rest), "player_id")
            .select("player_id", "prediction", *rest))


def attach_short_name(predictions: DataFrame, raw: DataFrame, season: int | None = None) -> DataFrame:
    """One row per (player, short name carried in any season or update).

    A renamed player gets one row per name; pass ``season`` to take names
    from that season's rows only.
    """
    rows = raw if season is None else raw.filter(F.col("fifa_version") == season)
    names = rows.select("player_id", "short_name").distinct()
    return predictions.select("player_id", "prediction").join(names, "player_id")


def report_columns(predicted_rows: DataFrame) -> DataFrame:
    """Season rows that carry their prediction, administrative columns dropped, money parsed."""
    cols = [parse_money(c).alias(c) if c in ("value_eur", "wage_eur") else F.col(c) for c in REPORT_COLUMNS]
    return predicted_rows.select("player_id", "prediction", *cols)


def forecast_report(predictions: DataFrame, season_rows: DataFrame) -> DataFrame:
    """The report of stored predictions: ``report_columns`` of each player's season row."""
    return report_columns(predictions.select("player_id", "prediction")
                          .join(season_rows.select("player_id", *REPORT_COLUMNS), "player_id"))


def potential_flags(predictions: DataFrame, threshold: float = POTENTIAL_THRESHOLD) -> DataFrame:
    """player_id, prediction and the potential flag (1 at or below the threshold)."""
    return predictions.select("player_id", "prediction", potential_flag("prediction", threshold).alias("flag"))


def potential_page(predictions: DataFrame, season_rows: DataFrame,
                   threshold: float = POTENTIAL_THRESHOLD) -> DataFrame:
    """The potential-page card of every player, with the flag in place of the prediction."""
    card = potential_card(predictions.select("player_id", "prediction").join(season_rows, "player_id"))
    return card.withColumn("prediction", potential_flag("prediction", threshold))


def potential_lookup(predictions: DataFrame, season_rows: DataFrame, player_id: int,
                     threshold: float = POTENTIAL_THRESHOLD) -> DataFrame:
    """The potential page of one player; no row when the player has no season row."""
    rows = season_rows.filter(F.col("player_id") == player_id)
    preds = predictions.filter(F.col("player_id") == player_id)
    return potential_page(preds, rows, threshold)


def batch_potential_lookup(potential_requests: DataFrame, predictions: DataFrame, season_rows: DataFrame,
                           threshold: float = POTENTIAL_THRESHOLD) -> DataFrame:
    """Answer every potential-page request: request_id then the page of the named player.

    The page table has one row per player, so the join keeps one answer per
    request; requests for unknown players get none.
    """
    pages = potential_page(predictions, season_rows, threshold)
    return (potential_requests.select("request_id", "player_id").join(pages, "player_id")
            .select("request_id", *POTENTIAL_CARD_COLUMNS))


def stored_forecast_answers(potential_requests: DataFrame, report: DataFrame, season_rows: DataFrame,
                            threshold: float = POTENTIAL_THRESHOLD) -> DataFrame:
    """Answers to potential-page requests from a stored forecast report, the predicted level beside each.

    ``report`` holds ``player_id`` and ``prediction``, one row per player;
    requests for players it does not hold get no answer.
    """
    pages = potential_page(report, season_rows, threshold).join(
        report.select("player_id", F.col("prediction").alias("predicted_level")), "player_id")
    rest = [c for c in POTENTIAL_CARD_COLUMNS if c != "player_id"]
    return (potential_requests.select("request_id", "player_id").join(pages, "player_id")
            .select("request_id", "player_id", "predicted_level", *rest))


def potential_candidates(predictions: DataFrame, season_rows: DataFrame,
                         threshold: float = POTENTIAL_THRESHOLD, top_level: int = 1) -> DataFrame:
    """Players forecast at or below the threshold who are not in a top league now (NULL included)."""
    joined = predictions.select("player_id", "prediction").join(season_rows, "player_id")
    return (joined.filter((F.col("prediction") <= threshold)
                          & ~F.col("league_level").eqNullSafe(F.lit(top_level)))
            .select(*CANDIDATE_COLUMNS))
