"""Data-quality audits and profiles of the raw player rows.

Every audit is one pass of partial-then-final aggregation; rules are
evaluated as columns of a single scan so adding a rule adds no job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlens.functions.columns import money_unparsed, position_tokens
from pitchlens.operators.players import position_memberships
from pitchlens.schema import POSITIONS, SEASON_KEY, STYLE_RATINGS, UPDATE_KEY
from pitchlens.sqltext import LATEST_CTE, POSITIONS_SQL, TOKENS_CTE

# Validation rules, in report order.
RULES = [
    "copy_rows", "money_unparsed", "unknown_club", "unknown_nationality",
    "bad_position", "rating_out_of_range", "level_out_of_range",
]
ROW_RULES = RULES[1:]
# Valid range of every rating; NULL is not a violation.
RATING_MIN, RATING_MAX = 1, 99
LEVEL_MIN, LEVEL_MAX = 1, 5


def _rule_flags(rows: DataFrame, clubs: DataFrame, nationalities: DataFrame) -> DataFrame:
    """Adds one boolean column per row rule (True means the rule is broken)."""
    known_clubs = clubs.select("club_team_id").distinct().withColumn("_club_known", F.lit(True))
    known_nats = nationalities.select("nationality_id").distinct().withColumn("_nat_known", F.lit(True))
    # A few bytes per club or nation go to the rows, which stay where they are.
    joined = (rows.join(F.broadcast(known_clubs), "club_team_id", "left")
              .join(F.broadcast(known_nats), "nationality_id", "left"))
    ratings = ["overall", "potential", *STYLE_RATINGS]
    out_of_range = F.lit(False)
    for r in ratings:
        out_of_range = out_of_range | F.coalesce((F.col(r) < RATING_MIN) | (F.col(r) > RATING_MAX), F.lit(False))
    flags: dict[str, Column] = {
        "money_unparsed": F.coalesce(money_unparsed("value_eur") | money_unparsed("wage_eur"), F.lit(False)),
        "unknown_club": F.col("club_team_id").isNotNull() & F.col("_club_known").isNull(),
        "unknown_nationality": F.col("_nat_known").isNull(),
        "bad_position": F.coalesce(
            F.exists(position_tokens(), lambda t: ~t.isin(POSITIONS)), F.lit(False)),
        "rating_out_of_range": out_of_range,
        "level_out_of_range": F.coalesce(
            (F.col("league_level") < LEVEL_MIN) | (F.col("league_level") > LEVEL_MAX), F.lit(False)),
    }
    return joined.withColumns({f"_{k}": v for k, v in flags.items()})


def _flags_per_update(raw: DataFrame, clubs: DataFrame, nationalities: DataFrame) -> DataFrame:
    """Rule flags of each distinct row, keyed by the update key, with its number of copies.

    Rows equal in (player_id, fifa_version, fifa_update) are exact copies,
    so the rules are evaluated on every raw row and then collapsed per key
    with ``max``: only the key, the copy count and six booleans are
    shuffled, and partial aggregation removes copies before the exchange.
    """
    flagged = _rule_flags(raw, clubs, nationalities)
    return flagged.groupBy(*UPDATE_KEY).agg(
        F.count("*").alias("_copies"), *[F.max(f"_{r}").alias(f"_{r}") for r in ROW_RULES])


def validate_player_seasons(raw: DataFrame, clubs: DataFrame, nationalities: DataFrame) -> DataFrame:
    """One row per rule with the number of failing rows; every rule always present.

    ``copy_rows`` counts rows beyond the first of each exact-copy group; the
    other rules count distinct rows.
    """
    spark = raw.sparkSession
    per_row = _flags_per_update(raw, clubs, nationalities)
    totals = per_row.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("copy_rows"),
        *[F.count_if(F.col(f"_{r}")).alias(r) for r in ROW_RULES])
    stacked = F.stack(F.lit(len(RULES)), *[x for r in RULES for x in (F.lit(r), F.col(r))])
    report = totals.select(stacked.alias("rule", "failing_rows"))
    # Keep the rule order stable for readers; the frame is seven rows.
    order = spark.createDataFrame([(r, i) for i, r in enumerate(RULES)], "rule string, _order int")
    return report.join(F.broadcast(order), "rule").orderBy("_order").drop("_order")


def quarantine_reasons(raw: DataFrame, clubs: DataFrame, nationalities: DataFrame) -> DataFrame:
    """Distinct rows breaking at least one rule, with the sorted names of the broken rules."""
    per_row = _flags_per_update(raw, clubs, nationalities)
    return _add_reasons(per_row).filter(F.size("reasons") > 0).select(*UPDATE_KEY, "reasons")


def with_reasons(rows: DataFrame, clubs: DataFrame, nationalities: DataFrame) -> DataFrame:
    """``rows`` with ``reasons``, the sorted names of the rules that each row breaks by itself."""
    return _add_reasons(_rule_flags(rows, clubs, nationalities)).select(*rows.columns, "reasons")


def _add_reasons(flagged: DataFrame) -> DataFrame:
    names = F.array(*[F.when(F.col(f"_{r}"), F.lit(r)) for r in ROW_RULES])
    return flagged.withColumn("reasons", F.array_sort(F.filter(names, lambda x: x.isNotNull())))


def renamed_players(raw: DataFrame) -> DataFrame:
    """Players with two or more distinct short names, names sorted by code point."""
    pairs = raw.select("player_id", "short_name").distinct()
    grouped = pairs.groupBy("player_id").agg(
        F.count("*").cast("int").alias("n_names"),
        F.array_sort(F.collect_list("short_name")).alias("names"))
    return grouped.filter(F.col("n_names") >= 2)


def update_conflicts(raw: DataFrame) -> DataFrame:
    """Player-seasons with several ratings updates: count, first and last date and overall."""
    grouped = raw.groupBy(*SEASON_KEY).agg(
        F.count_distinct("fifa_update").cast("int").alias("n_updates"),
        F.min_by("fifa_update_date", "fifa_update").alias("first_update_date"),
        F.max_by("fifa_update_date", "fifa_update").alias("last_update_date"),
        F.min_by("overall", "fifa_update").alias("overall_first"),
        F.max_by("overall", "fifa_update").alias("overall_last"))
    return grouped.filter(F.col("n_updates") >= 2)


MICROS_PER_DAY = 86_400_000_000


def late_arrivals(raw: DataFrame, days: int = 7) -> DataFrame:
    """Per season: rows, rows landing more than ``days`` after their update date, largest delay."""
    rows = raw.select(*UPDATE_KEY, "fifa_update_date", "loaded_at").distinct()
    delay = F.unix_micros("loaded_at") - F.unix_date("fifa_update_date").cast("bigint") * MICROS_PER_DAY
    return (rows.withColumn("_delay", delay)
            .groupBy("fifa_version")
            .agg(F.count("*").alias("n_rows"),
                 F.count_if(F.col("_delay") > days * MICROS_PER_DAY).alias("late_rows"),
                 F.floor(F.max("_delay") / MICROS_PER_DAY).cast("int").alias("max_delay_days")))


QUANTILES = [0.25, 0.5, 0.75, 0.9]


def approx_rating_quantiles(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of overall per season and position cohort.

    Each cohort keeps a bounded quantile sketch per partition, merged after
    the shuffle, so a cohort holding a large share of the rows costs no more
    than a small one.
    """
    members = position_memberships(latest.select("player_id", "fifa_version", "player_positions", "overall"))
    q = F.percentile_approx("overall", QUANTILES, accuracy)
    grouped = members.groupBy("fifa_version", "position").agg(F.count("*").alias("n"), q.alias("_q"))
    return grouped.select("fifa_version", "position", "n",
                          *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def cohort_style_profiles(players: DataFrame) -> DataFrame:
    """Per position and rating: the number of non-NULL values and their mean."""
    members = position_memberships(players.select("player_id", "player_positions", *STYLE_RATINGS))
    aggs = []
    for r in STYLE_RATINGS:
        aggs += [F.count(r).alias(f"{r}__n"), F.avg(F.col(r).cast("double")).alias(f"{r}__mean")]
    wide = members.groupBy("position").agg(*aggs)
    stacked = F.stack(F.lit(len(STYLE_RATINGS)), *[
        x for r in STYLE_RATINGS for x in (F.lit(r), F.col(f"{r}__n"), F.col(f"{r}__mean"))])
    return wide.select("position", stacked.alias("rating", "n", "mean"))


# Reference SQL: failing rows per rule.
def _validate_sql() -> str:
    ratings = ["overall", "potential", *STYLE_RATINGS]
    rng = " OR ".join(f"coalesce({r} NOT BETWEEN {RATING_MIN} AND {RATING_MAX}, false)" for r in ratings)
    num = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    bad_money = " OR ".join(
        f"(trim({c}) <> '' AND NOT regexp_full_match(trim({c}), '{num}'))" for c in ("value_eur", "wage_eur"))
    return f"""WITH d AS (SELECT DISTINCT * FROM player_seasons),
f AS (SELECT
  coalesce({bad_money}, false) AS money_unparsed,
  (club_team_id IS NOT NULL AND club_team_id NOT IN (SELECT club_team_id FROM clubs)) AS unknown_club,
  (nationality_id NOT IN (SELECT nationality_id FROM nationalities)) AS unknown_nationality,
  coalesce(len(list_filter(string_split_regex(player_positions, ',\\s*'),
                           lambda t: NOT list_contains([{POSITIONS_SQL}], t))) > 0, false) AS bad_position,
  ({rng}) AS rating_out_of_range,
  coalesce(league_level NOT BETWEEN {LEVEL_MIN} AND {LEVEL_MAX}, false) AS level_out_of_range
  FROM d)
SELECT * FROM (
  SELECT 'copy_rows' AS rule, CAST((SELECT count(*) FROM player_seasons) - (SELECT count(*) FROM d) AS BIGINT) AS failing_rows
  UNION ALL SELECT 'money_unparsed', CAST(count_if(money_unparsed) AS BIGINT) FROM f
  UNION ALL SELECT 'unknown_club', CAST(count_if(unknown_club) AS BIGINT) FROM f
  UNION ALL SELECT 'unknown_nationality', CAST(count_if(unknown_nationality) AS BIGINT) FROM f
  UNION ALL SELECT 'bad_position', CAST(count_if(bad_position) AS BIGINT) FROM f
  UNION ALL SELECT 'rating_out_of_range', CAST(count_if(rating_out_of_range) AS BIGINT) FROM f
  UNION ALL SELECT 'level_out_of_range', CAST(count_if(level_out_of_range) AS BIGINT) FROM f)"""


VALIDATE_PLAYER_SEASONS_SQL = _validate_sql()

# Reference SQL: players listed under several short names.
RENAMED_PLAYERS_SQL = """SELECT player_id, CAST(count(*) AS INT) AS n_names, list_sort(list(short_name)) AS names
FROM (SELECT DISTINCT player_id, short_name FROM player_seasons)
GROUP BY player_id HAVING count(*) >= 2"""

# Reference SQL: player-seasons with several ratings updates.
UPDATE_CONFLICTS_SQL = """SELECT player_id, fifa_version, CAST(count(DISTINCT fifa_update) AS INT) AS n_updates,
       arg_min(fifa_update_date, fifa_update) AS first_update_date,
       arg_max(fifa_update_date, fifa_update) AS last_update_date,
       arg_min(overall, fifa_update) AS overall_first, arg_max(overall, fifa_update) AS overall_last
FROM (SELECT DISTINCT * FROM player_seasons)
GROUP BY player_id, fifa_version HAVING count(DISTINCT fifa_update) >= 2"""

# Reference SQL: late rows per season, 7-day threshold.
LATE_ARRIVALS_SQL = """WITH d AS (
  SELECT DISTINCT *, epoch_us(loaded_at) - CAST(epoch(CAST(fifa_update_date AS TIMESTAMP)) AS BIGINT) * 1000000 AS delay
  FROM player_seasons)
SELECT fifa_version, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count_if(delay > 7 * 86400000000) AS BIGINT) AS late_rows,
       CAST(floor(max(delay) / 86400000000) AS INT) AS max_delay_days
FROM d GROUP BY fifa_version"""

# Reference SQL: mean of each rating per season-23 cohort.
COHORT_STYLE_PROFILES_SQL = f"""WITH {LATEST_CTE}, {TOKENS_CTE},
m AS (SELECT t.position, {", ".join("l." + r for r in STYLE_RATINGS)}
      FROM latest l JOIN tokens t USING (player_id, fifa_version)
      WHERE l.fifa_version = 23 AND t.position IN ({POSITIONS_SQL})),
u AS (SELECT * FROM m UNPIVOT INCLUDE NULLS (v FOR rating IN ({", ".join(STYLE_RATINGS)})))
SELECT position, rating, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean FROM u GROUP BY ALL"""


def _quarantine_sql() -> str:
    ratings = ["overall", "potential", *STYLE_RATINGS]
    rng = " OR ".join(f"coalesce({r} NOT BETWEEN {RATING_MIN} AND {RATING_MAX}, false)" for r in ratings)
    num = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    bad_money = " OR ".join(
        f"(trim({c}) <> '' AND NOT regexp_full_match(trim({c}), '{num}'))" for c in ("value_eur", "wage_eur"))
    return f"""WITH d AS (SELECT DISTINCT * FROM player_seasons),
r AS (SELECT player_id, fifa_version, fifa_update, list_sort(list_filter([
  CASE WHEN coalesce({bad_money}, false) THEN 'money_unparsed' END,
  CASE WHEN club_team_id IS NOT NULL AND club_team_id NOT IN (SELECT club_team_id FROM clubs) THEN 'unknown_club' END,
  CASE WHEN nationality_id NOT IN (SELECT nationality_id FROM nationalities) THEN 'unknown_nationality' END,
  CASE WHEN coalesce(len(list_filter(string_split_regex(player_positions, ',\\s*'),
       lambda t: NOT list_contains([{POSITIONS_SQL}], t))) > 0, false) THEN 'bad_position' END,
  CASE WHEN {rng} THEN 'rating_out_of_range' END,
  CASE WHEN coalesce(league_level NOT BETWEEN {LEVEL_MIN} AND {LEVEL_MAX}, false) THEN 'level_out_of_range' END
  ], lambda x: x IS NOT NULL)) AS reasons FROM d)
SELECT * FROM r WHERE len(reasons) > 0"""


# Reference SQL: distinct rows breaking a rule, with their sorted reasons.
QUARANTINE_BAD_ROWS_SQL = _quarantine_sql()
