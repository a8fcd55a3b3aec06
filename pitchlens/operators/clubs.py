"""Club views: squads of one season next to the club and league reference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.functions.columns import parse_money, position_tokens
from pitchlens.operators.current import latest_rows
from pitchlens.operators.seasons import with_next_season
from pitchlens.schema import SCORE_SEASON
from pitchlens.sqltext import LATEST_CTE, money


def club_squad_profiles(season_rows: DataFrame, clubs: DataFrame) -> DataFrame:
    """Per club of a season's rows: squad size, mean overall, age and parsed value, goalkeepers.

    The club's current league and level come from the reference table
    (one row per club), so clubs missing from it keep NULL there. Players
    without a club are not a squad and are left out.
    """
    squads = (season_rows.filter(F.col("club_team_id").isNotNull())
              .groupBy("club_team_id")
              .agg(F.count("*").alias("squad_size"),
                   F.avg(F.col("overall").cast("double")).alias("mean_overall"),
                   F.avg(F.col("age").cast("double")).alias("mean_age"),
                   F.avg(parse_money("value_eur")).alias("mean_value_eur"),
                   F.count_if(F.array_contains(position_tokens(), "GK")).alias("goalkeepers")))
    ref = clubs.select("club_team_id", "club_name", "league_name", "league_level")
    return (squads.join(ref, "club_team_id", "left")
            .select("club_team_id", "club_name", "league_name", "league_level", "squad_size",
                    "mean_overall", "mean_age", "mean_value_eur", "goalkeepers"))


# Reference SQL: season-23 squads with the club reference.
CLUB_SQUAD_PROFILES_SQL = f"""WITH {LATEST_CTE},
sq AS (SELECT club_team_id, CAST(count(*) AS BIGINT) AS squad_size, avg(overall) AS mean_overall,
              avg(age) AS mean_age, avg({money('value_eur', 'v').rsplit(' AS ', 1)[0]}) AS mean_value_eur,
              CAST(count_if(list_contains(string_split_regex(player_positions, ',\\s*'), 'GK')) AS BIGINT) AS goalkeepers
       FROM latest WHERE fifa_version = {SCORE_SEASON} AND club_team_id IS NOT NULL GROUP BY club_team_id)
SELECT sq.club_team_id, c.club_name, c.league_name, c.league_level, sq.squad_size, sq.mean_overall,
       sq.mean_age, sq.mean_value_eur, sq.goalkeepers
FROM sq LEFT JOIN clubs c USING (club_team_id)"""


def club_development_record(raw: DataFrame, clubs: DataFrame) -> DataFrame:
    """Per club, how its players' overall changed by the next season and what their ages would lead one to expect.

    Season pairs are summed by club and age first, so that the join with the ages'
    means meets a few rows a club however many players it had.
    """
    change = F.col("next_overall") - F.col("overall")
    below, up = ~F.col("league_level").eqNullSafe(1), F.col("next_league_level").eqNullSafe(1)
    pairs = with_next_season(latest_rows(raw), ["overall", "league_level", "age", "club_team_id"])
    by_age = pairs.groupBy("club_team_id", "age").agg(
        F.count("*").alias("pairs"), F.sum(change).alias("change"), F.count_if(below).alias("below_top"),
        F.count_if(below & up).alias("stepped_up"))
    usual = by_age.groupBy("age").agg((F.sum("change") / F.sum("pairs")).alias("usual_change"))
    total = F.sum("pairs")
    record = by_age.filter("club_team_id is not null").join(usual, "age").groupBy("club_team_id").agg(
        total.alias("pairs"), (F.sum("change") / total).alias("mean_change"),
        (F.sum(F.col("pairs") * F.col("usual_change")) / total).alias("expected_change"),
        F.sum("below_top").alias("below_top"), F.sum("stepped_up").alias("stepped_up"))
    return record.join(clubs.select("club_team_id", "club_name"), "club_team_id", "left").select(
        "club_team_id", "club_name", "pairs", "mean_change", "expected_change", "below_top", "stepped_up")


# Reference SQL: each pair of seasons beside the mean change of its age.
CLUB_DEVELOPMENT_RECORD_SQL = f"""WITH {LATEST_CTE},
pairs AS (
  SELECT a.club_team_id, a.age, b.overall - a.overall AS change,
         a.league_level IS DISTINCT FROM 1 AS below, b.league_level IS NOT DISTINCT FROM 1 AS top_next
  FROM latest a JOIN latest b ON a.player_id = b.player_id AND b.fifa_version = a.fifa_version + 1),
usual AS (SELECT age, avg(change) AS usual_change FROM pairs GROUP BY age)
SELECT p.club_team_id, any_value(c.club_name) AS club_name, count(*) AS pairs, avg(change) AS mean_change,
       avg(usual_change) AS expected_change, count_if(below) AS below_top, count_if(below AND top_next) AS stepped_up
FROM pairs p JOIN usual u ON u.age = p.age LEFT JOIN clubs c ON c.club_team_id = p.club_team_id
WHERE p.club_team_id IS NOT NULL GROUP BY p.club_team_id"""
