"""Who could replace club players whose contracts run out."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.functions.columns import parse_money
from pitchlens.operators.nearest import DEFAULT_BLOCK_ROWS, k_nearest
from pitchlens.operators.similarity import TOP_K, rating_memberships
from pitchlens.schema import SCORE_SEASON
from pitchlens.session import stable
from pitchlens.sqltext import LATEST_CTE, TOKENS_CTE, money, squared_distance

CONTRACT_YEAR = 2023


def _affordable(targets: pd.DataFrame, candidates: pd.DataFrame) -> np.ndarray:
    """Candidates without a club, or of another club and worth no more than the target; unknown values fail."""
    other_club = candidates["club"].to_numpy()[None, :] != targets["club"].to_numpy()[:, None]
    no_dearer = candidates["value"].to_numpy(float)[None, :] <= targets["value"].to_numpy(float)[:, None]
    return candidates["free"].to_numpy(bool)[None, :] | other_club & no_dearer


def contract_replacements(players: DataFrame, year: int = CONTRACT_YEAR, k: int = TOP_K,
                          block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """For each club player with a contract until ``year`` at most, the ``k`` most similar players elsewhere who cost no more.

    ``players`` holds one row per player. Whether a candidate may be signed is
    settled while its distance is compared, so unaffordable players never take a
    place in a list.
    """
    offers = players.select("player_id", F.col("club_team_id").isNull().alias("free"), F.coalesce(
        "club_team_id", F.lit(0)).alias("club"), parse_money("value_eur").alias("value"), "short_name", "club_name")
    members = stable(rating_memberships(players).join(offers.select("player_id", "free", "club", "value"), "player_id"))
    ending = players.filter(F.col("club_team_id").isNotNull() & (F.col("club_contract_valid_until_year") <= year))
    targets = stable(members.join(ending.select("player_id"), "player_id", "left_semi"))
    candidates = members.join(targets.select("position").distinct(), "position", "left_semi")
    found = k_nearest(targets, candidates, k=k, exclude_self=True, block_rows=block_rows,
                      allowed=_affordable, carry=("free", "club", "value"))
    return found.join(offers.withColumnRenamed("player_id", "candidate_id"), "candidate_id").select(
        F.col("query_id").alias("target_id"), "rank", F.col("candidate_id").alias("player_id"), "short_name", "club_name",
        F.col("value").alias("value_eur"), "distance")


# Reference SQL: every target with every player that shares a position and may be signed.
CONTRACT_REPLACEMENTS_SQL = f"""WITH {LATEST_CTE}, {TOKENS_CTE},
players AS (SELECT *, {money("value_eur", "value")} FROM latest WHERE fifa_version = {SCORE_SEASON}),
sharing AS (
  SELECT DISTINCT a.player_id AS target_id, b.player_id
  FROM tokens a JOIN tokens b ON a.position = b.position AND a.player_id <> b.player_id
  WHERE a.fifa_version = {SCORE_SEASON} AND b.fifa_version = {SCORE_SEASON})
SELECT t.player_id AS target_id,
       CAST(row_number() OVER (PARTITION BY t.player_id ORDER BY {squared_distance("t", "c")}, c.player_id) AS INTEGER) AS rank,
       c.player_id, c.short_name, c.club_name, c.value AS value_eur, CAST({squared_distance("t", "c")} AS BIGINT) AS distance
FROM players t JOIN sharing s ON s.target_id = t.player_id JOIN players c ON c.player_id = s.player_id
WHERE t.club_team_id IS NOT NULL AND t.club_contract_valid_until_year <= {CONTRACT_YEAR}
  AND (c.club_team_id IS NULL OR c.club_team_id <> t.club_team_id AND c.value <= t.value)
QUALIFY rank <= {TOP_K}"""
