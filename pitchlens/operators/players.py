"""Player views of one season: position tokens, cohorts, cards and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.functions.columns import parse_money, position_tokens
from pitchlens.schema import ADMIN_COLUMNS, POSITIONS, SCORE_SEASON
from pitchlens.sqltext import LATEST_CTE, POSITIONS_SQL, PROFILE_SQL, TOKENS_CTE, money

# Columns of the card shown in similar-player results.
SIMILARITY_CARD_COLUMNS = [
    "player_id", "short_name", "player_positions", "overall", "potential",
    "value_eur", "wage_eur", "age", "club_name",
]
# Columns of the card shown on the potential page, after the prediction.
POTENTIAL_CARD_COLUMNS = [
    "player_id", "prediction", "short_name", "long_name", "player_positions", "overall",
    "potential", "value_eur", "wage_eur", "age", "club_name", "league_name", "nationality_name",
]


def split_positions(players: DataFrame) -> DataFrame:
    """player_id and the ordered list of position tokens."""
    return players.select("player_id", position_tokens().alias("positions"))


def player_positions(players: DataFrame) -> DataFrame:
    """One row per (player, distinct token), ordinal 1 for the first listed."""
    exploded = players.select("player_id", F.posexplode(position_tokens()).alias("pos", "position"))
    # A token repeated in one list keeps its first ordinal only.
    return (exploded.groupBy("player_id", "position")
            .agg((F.min("pos") + 1).cast("int").alias("ordinal"))
            .select("player_id", "ordinal", "position"))


def position_memberships(players: DataFrame, positions: list[str] | None = POSITIONS) -> DataFrame:
    """(player_id, position) for every distinct token, restricted to ``positions`` unless None.

    Other columns of ``players`` ride along, so cohorts keep their features.
    """
    out = players.withColumn("position", F.explode(F.array_distinct(position_tokens())))
    if positions is not None:
        out = out.filter(F.col("position").isin(positions))
    return out


def players_at_position(players: DataFrame, position: str = "LW") -> DataFrame:
    """Rows whose position tokens include ``position`` exactly (case and blanks count)."""
    return players.filter(F.array_contains(position_tokens(), position))


def similarity_card(players: DataFrame) -> DataFrame:
    """The nine-column card of a similar-player result, money parsed."""
    return players.select(
        *[parse_money(c).alias(c) if c in ("value_eur", "wage_eur") else F.col(c)
          for c in SIMILARITY_CARD_COLUMNS])


def potential_card(players_with_prediction: DataFrame) -> DataFrame:
    """The thirteen-column potential-page card, prediction included, money parsed."""
    return players_with_prediction.select(
        *[parse_money(c).alias(c) if c in ("value_eur", "wage_eur") else F.col(c)
          for c in POTENTIAL_CARD_COLUMNS])


def drop_admin_columns(players: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Drop the season and administrative club and nation columns; all else passes."""
    return players.drop(*(ADMIN_COLUMNS + (extra or [])))


def position_cohort_sizes(players: DataFrame, positions: list[str] = POSITIONS) -> DataFrame:
    """Cohort size n of every position (0 when empty) and k = floor(n / 10) clusters."""
    spark = players.sparkSession
    counts = (position_memberships(players.select("player_id", "player_positions"), positions)
              .groupBy("position").agg(F.count("*").alias("n")))
    catalogue = spark.createDataFrame([(p,) for p in positions], "position string")
    return (catalogue.join(counts, "position", "left")
            .select("position", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
            .withColumn("k", F.floor(F.col("n") / 10).cast("int")))


def player_lookup(players: DataFrame, ids: DataFrame | int) -> DataFrame:
    """Rows of the players named by one id or by a table of ids (column player_id).

    A table of ids is reduced to distinct ids and semi-joined, so each player
    appears once however often it was asked for, and no row is multiplied.
    """
    if isinstance(ids, int):
        return players.filter(F.col("player_id") == ids)
    wanted = ids.select("player_id").where(F.col("player_id").isNotNull()).distinct()
    return players.join(wanted, "player_id", "left_semi")


# Reference SQL: season-23 position lists split into tokens.
SPLIT_POSITIONS_SQL = f"""WITH {LATEST_CTE}
SELECT player_id, string_split_regex(player_positions, ',\\s*') AS positions
FROM latest WHERE fifa_version = {SCORE_SEASON}"""

# Reference SQL: one row per season-23 player and distinct token, first ordinal.
PLAYER_POSITIONS_SQL = f"""WITH {LATEST_CTE}
SELECT player_id, CAST(min(ord) AS INT) AS ordinal, position FROM (
  SELECT player_id, unnest(string_split_regex(player_positions, ',\\s*')) AS position,
         unnest(range(1, len(string_split_regex(player_positions, ',\\s*')) + 1)) AS ord
  FROM latest WHERE fifa_version = {SCORE_SEASON})
GROUP BY player_id, position"""

# Reference SQL: season-23 players whose tokens include LW.
PLAYERS_AT_POSITION_SQL = f"""WITH {LATEST_CTE}
SELECT {PROFILE_SQL} FROM latest
WHERE fifa_version = {SCORE_SEASON}
  AND list_contains(string_split_regex(player_positions, ',\\s*'), 'LW')"""

# Reference SQL: the similar-player card of every season-23 player.
SIMILARITY_CARD_SQL = f"""WITH {LATEST_CTE}
SELECT player_id, short_name, player_positions, overall, potential,
       {money('value_eur')}, {money('wage_eur')}, age, club_name
FROM latest WHERE fifa_version = {SCORE_SEASON}"""

# Reference SQL: season-23 rows without the administrative columns.
DROP_ADMIN_COLUMNS_SQL = f"""WITH {LATEST_CTE}
SELECT * EXCLUDE ({", ".join(ADMIN_COLUMNS)}) FROM latest WHERE fifa_version = {SCORE_SEASON}"""

# Reference SQL: cohort size and cluster count of every position.
POSITION_COHORT_SIZES_SQL = f"""WITH {LATEST_CTE}, {TOKENS_CTE},
catalogue AS (SELECT unnest([{POSITIONS_SQL}]) AS position)
SELECT c.position, CAST(count(t.player_id) AS BIGINT) AS n,
       CAST(count(t.player_id) // 10 AS INT) AS k
FROM catalogue c LEFT JOIN tokens t ON t.position = c.position AND t.fifa_version = {SCORE_SEASON}
GROUP BY c.position"""
