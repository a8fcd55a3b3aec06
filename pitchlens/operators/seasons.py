"""Season-to-season views: retained players, next-season labels, progressions.

Pairs of consecutive seasons are found with a ``lead`` over each player's
latest rows ordered by season, which needs one shuffle of narrow rows by
``player_id``. A player has at most one latest row per season, so no
window partition grows beyond the number of seasons. A pair exists only
when the next row's season is exactly ``s + 1``; a skipped season never
pairs across the gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlens.functions.columns import position_tokens
from pitchlens.operators.current import latest_rows
from pitchlens.schema import SCORE_SEASON, TRAIN_SEASON
from pitchlens.sqltext import LATEST_CTE, PROFILE_SQL


def players_in_season(raw: DataFrame, season: int) -> DataFrame:
    """Distinct ids of players with any row in ``season``."""
    return raw.filter(F.col("fifa_version") == season).select("player_id").distinct()


def retained_players(raw: DataFrame, season: int = TRAIN_SEASON, next_season: int = SCORE_SEASON) -> DataFrame:
    """Latest rows of ``season`` for players who also have a row in ``next_season``."""
    current = latest_rows(raw).filter(F.col("fifa_version") == season)
    return current.join(players_in_season(raw, next_season), "player_id", "left_semi")


def next_season_outcome(raw: DataFrame, season: int = TRAIN_SEASON, next_season: int = SCORE_SEASON) -> DataFrame:
    """(player_id, league_level) of ``next_season`` for players also in ``season``; NULL kept."""
    following = latest_rows(raw).filter(F.col("fifa_version") == next_season)
    return (following.join(players_in_season(raw, season), "player_id", "left_semi")
            .select("player_id", "league_level"))


def with_next_season(latest: DataFrame, columns: list[str]) -> DataFrame:
    """Latest rows paired with the same player's row one season later.

    Adds ``next_<c>`` for each column and keeps only rows whose player has
    a latest row in season ``s + 1``.
    """
    w = Window.partitionBy("player_id").orderBy("fifa_version")
    narrow = latest.select("player_id", "fifa_version", *columns)
    paired = narrow.withColumns(
        {"_next_version": F.lead("fifa_version").over(w),
         **{f"next_{c}": F.lead(c).over(w) for c in columns}})
    return paired.filter(F.col("_next_version") == F.col("fifa_version") + 1).drop("_next_version")


def next_season_label(raw: DataFrame) -> DataFrame:
    """Each player-season labelled with the league level one season later (NULL kept)."""
    paired = with_next_season(latest_rows(raw), ["league_level"])
    return paired.select("player_id", "fifa_version", "league_level", "next_league_level")


def rating_progression(raw: DataFrame) -> DataFrame:
    """Change of overall and potential from each season to the next."""
    paired = with_next_season(latest_rows(raw), ["overall", "potential"])
    return paired.select(
        "player_id", "fifa_version", "overall",
        F.col("next_overall").alias("overall_next"),
        (F.col("next_overall") - F.col("overall")).alias("overall_change"),
        (F.col("next_potential") - F.col("potential")).alias("potential_change"))


def league_transition_matrix(raw: DataFrame) -> DataFrame:
    """Players moving from level_from in season s to level_to in s + 1 (NULL is a level)."""
    paired = with_next_season(latest_rows(raw), ["league_level"])
    return (paired.groupBy("fifa_version", F.col("league_level").alias("level_from"),
                           F.col("next_league_level").alias("level_to"))
            .agg(F.count("*").alias("players")))


def position_changes(raw: DataFrame) -> DataFrame:
    """Players whose listed positions change from one season to the next.

    For every pair of consecutive seasons of a player, compares the position
    tokens (split at each comma and the white space after it, compared
    exactly): ``gained`` holds the tokens of season s + 1 missing in s, in
    their listed order, and ``lost`` the tokens of s missing in s + 1, each
    once; ``main_changed`` tells whether the first listed position differs.
    Only pairs where something changed are returned:
    ``(player_id, fifa_version, positions, next_positions, gained, lost, main_changed)``.
    """
    paired = with_next_season(latest_rows(raw), ["player_positions"])
    before = position_tokens("player_positions")
    after = position_tokens("next_player_positions")
    # array_except keeps the first array's order and drops repeats.
    gained = F.array_except(after, before)
    lost = F.array_except(before, after)
    main_changed = before.getItem(0) != after.getItem(0)
    out = paired.select("player_id", "fifa_version", F.col("player_positions").alias("positions"),
                        F.col("next_player_positions").alias("next_positions"), gained.alias("gained"),
                        lost.alias("lost"), main_changed.alias("main_changed"))
    return out.filter((F.size("gained") > 0) | (F.size("lost") > 0) | F.col("main_changed"))


_PAIRS = f"""WITH {LATEST_CTE},
pairs AS (SELECT a.*, b.league_level AS next_league_level, b.overall AS next_overall,
                 b.potential AS next_potential
          FROM latest a JOIN latest b ON a.player_id = b.player_id AND b.fifa_version = a.fifa_version + 1)"""

# Reference SQL: season-22 rows of players also in season 23.
RETAINED_PLAYERS_SQL = f"""WITH {LATEST_CTE}
SELECT {PROFILE_SQL} FROM latest
WHERE fifa_version = {TRAIN_SEASON}
  AND player_id IN (SELECT player_id FROM player_seasons WHERE fifa_version = {SCORE_SEASON})"""

# Reference SQL: season-23 level of players also in season 22.
NEXT_SEASON_OUTCOME_SQL = f"""WITH {LATEST_CTE}
SELECT player_id, league_level FROM latest
WHERE fifa_version = {SCORE_SEASON}
  AND player_id IN (SELECT player_id FROM player_seasons WHERE fifa_version = {TRAIN_SEASON})"""

# Reference SQL: next-season league level of every player-season.
NEXT_SEASON_LABEL_SQL = f"""{_PAIRS}
SELECT player_id, fifa_version, league_level, next_league_level FROM pairs"""

# Reference SQL: season-to-season rating changes.
RATING_PROGRESSION_SQL = f"""{_PAIRS}
SELECT player_id, fifa_version, overall, next_overall AS overall_next,
       next_overall - overall AS overall_change, next_potential - potential AS potential_change
FROM pairs"""

# Reference SQL: level-to-level moves per season.
LEAGUE_TRANSITION_MATRIX_SQL = f"""{_PAIRS}
SELECT fifa_version, league_level AS level_from, next_league_level AS level_to,
       CAST(count(*) AS BIGINT) AS players
FROM pairs GROUP BY ALL"""

# Reference SQL: consecutive-season pairs whose position tokens or first position differ.
POSITION_CHANGES_SQL = f"""WITH {LATEST_CTE},
pairs AS (SELECT a.player_id, a.fifa_version, a.player_positions AS positions, b.player_positions AS next_positions,
                 string_split_regex(a.player_positions, ',\\s*') AS t0,
                 string_split_regex(b.player_positions, ',\\s*') AS t1
          FROM latest a JOIN latest b ON a.player_id = b.player_id AND b.fifa_version = a.fifa_version + 1),
diff AS (SELECT player_id, fifa_version, positions, next_positions,
                list_filter(t1, lambda x, i: NOT list_contains(t0, x) AND list_position(t1, x) = i) AS gained,
                list_filter(t0, lambda x, i: NOT list_contains(t1, x) AND list_position(t0, x) = i) AS lost,
                t0[1] <> t1[1] AS main_changed
         FROM pairs)
SELECT * FROM diff WHERE len(gained) > 0 OR len(lost) > 0 OR main_changed"""
