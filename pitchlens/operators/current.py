"""Current rows: from raw deliveries to one row per player and season.

The raw table carries several ratings updates per player and season, plus
exact redelivered copies. Almost every query works on the *latest row*: per
``(player_id, fifa_version)`` the row with the highest ``fifa_update``.

``latest_rows`` is written as ``row_number() = 1`` over a window so that
Catalyst can (a) push season filters below it into the Parquet scan, (b)
prune columns the caller never reads, and (c) insert a partial group limit
before the shuffle, so even a key holding a large share of all rows is
reduced to one row per input partition before it is exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlens.functions.columns import parse_money
from pitchlens.schema import (
    MONEY_COLUMNS,
    PLAYER_SEASONS_SCHEMA,
    PROFILE_COLUMNS,
    SCORE_SEASON,
    SEASON_KEY,
    UPDATE_KEY,
)
from pitchlens.sqltext import LATEST_CTE, PROFILE_SQL, profile_parsed


def latest_rows(raw: DataFrame) -> DataFrame:
    """One row per (player_id, fifa_version): the one with the highest fifa_update."""
    w = Window.partitionBy(*SEASON_KEY).orderBy(F.col("fifa_update").desc())
    return raw.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, keys: list[str], order: str = "fifa_update") -> DataFrame:
    """One row per ``keys``: the one with the highest ``order`` (ties: any, as equal rows are copies)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def one_per_update(raw: DataFrame) -> DataFrame:
    """Each delivered row once: rows equal in (player_id, fifa_version, fifa_update) are copies."""
    w = Window.partitionBy(*UPDATE_KEY).orderBy(F.col("loaded_at").asc())
    return raw.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def bind_columns(df: DataFrame, schema: T.StructType = PLAYER_SEASONS_SCHEMA) -> DataFrame:
    """The declared columns bound by name and cast to their declared types, in declared order."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"delivery lacks columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def with_money_parsed(df: DataFrame) -> DataFrame:
    """Replace the money text columns with doubles (NULL when not a number)."""
    return df.withColumns({c: parse_money(c) for c in MONEY_COLUMNS if c in df.columns})


def distinct_rows(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every distinct raw row once, judged on all columns, shown in ``columns``.

    Distinctness is decided on the full row before projecting, so two rows
    that differ only in a column left out of the view both stay.
    """
    out = raw.distinct()
    return out.select(*(columns or PROFILE_COLUMNS))


def season_snapshot(raw: DataFrame, season: int = SCORE_SEASON) -> DataFrame:
    """Latest row of every player with a row in ``season``, raw values."""
    return latest_rows(raw).filter(F.col("fifa_version") == season)


def current_player_seasons(raw: DataFrame) -> DataFrame:
    """Latest row of every player and season with money parsed; all source columns kept."""
    return with_money_parsed(latest_rows(raw))


# Reference SQL: the season-23 snapshot, raw values.
SEASON_SNAPSHOT_SQL = f"""WITH {LATEST_CTE}
SELECT {PROFILE_SQL} FROM latest WHERE fifa_version = {SCORE_SEASON}"""

# Reference SQL: current row of every player and season, money parsed.
CURRENT_PLAYER_SEASONS_SQL = f"""WITH {LATEST_CTE}
SELECT {profile_parsed()} FROM latest"""

# Reference SQL: distinct raw rows in the narrow view.
DISTINCT_ROWS_SQL = f"""SELECT {PROFILE_SQL} FROM (SELECT DISTINCT * FROM player_seasons)"""
