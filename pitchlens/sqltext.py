"""SQL fragments used by the reference SQL constants beside each query.

The reference SQL states what a query returns in plain SQL over the raw
tables, so tests can compare a Spark plan with an independent engine.
These fragments keep the repeated parts (the latest-row rule, money
parsing) written once.
"""

from __future__ import annotations

from pitchlens.functions.columns import NUMBER_PATTERN
from pitchlens.schema import PLAYER_SEASONS_COLUMNS, POSITIONS, PROFILE_COLUMNS, STYLE_RATINGS

# Latest row per player and season: the highest ratings update (copies are equal).
LATEST_CTE = """latest AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY player_id, fifa_version ORDER BY fifa_update DESC) AS rn_
    FROM player_seasons) WHERE rn_ = 1)"""

# One token row per (player, season, position) of the latest rows.
TOKENS_CTE = """tokens AS (
  SELECT DISTINCT player_id, fifa_version,
         unnest(string_split_regex(player_positions, ',\\s*')) AS position
  FROM latest)"""

# Valid requests: one per request id, route in lower case, player reference parsed.
REQUESTS_CTE = """requests AS (
  SELECT request_id, any_value(received_at) AS received_at, any_value(requested_at) AS requested_at,
         lower(any_value(route)) AS route,
         CASE WHEN regexp_full_match(trim(any_value(player_ref), ' \t\n\r'), '[0-9]+(\\.0)?')
              THEN TRY_CAST(regexp_replace(trim(any_value(player_ref), ' \t\n\r'), '\\.0$', '') AS BIGINT)
         END AS player_id
  FROM scout_requests GROUP BY request_id)"""

POSITIONS_SQL = ", ".join(f"'{p}'" for p in POSITIONS)
PROFILE_SQL = ", ".join(PROFILE_COLUMNS)
ALL_COLUMNS_SQL = ", ".join(PLAYER_SEASONS_COLUMNS)
RATINGS_SQL = ", ".join(STYLE_RATINGS)


def money(column: str, alias: str | None = None) -> str:
    """SQL for money text trimmed and read as a double, NULL otherwise."""
    pattern = NUMBER_PATTERN.removeprefix("^").removesuffix(r"\z")
    expr = (f"CASE WHEN regexp_full_match(trim({column}), '{pattern}') "
            f"THEN CAST(trim({column}) AS DOUBLE) END")
    return f"{expr} AS {alias or column}"


def profile_parsed(prefix: str = "") -> str:
    """Profile column list with both money columns parsed to double."""
    out = []
    for c in PROFILE_COLUMNS:
        if c in ("value_eur", "wage_eur"):
            out.append(money(prefix + c, c))
        else:
            out.append(prefix + c)
    return ", ".join(out)


def squared_distance(a: str, b: str) -> str:
    """Sum of squared rating differences between two aliases, NULL counting as 0."""
    return " + ".join(
        f"(coalesce({a}.{r}, 0) - coalesce({b}.{r}, 0)) * (coalesce({a}.{r}, 0) - coalesce({b}.{r}, 0))"
        for r in STYLE_RATINGS)
