"""Stored player tables: ingestion of deliveries, the current table and upserts.

All three write through the commit ledger (``pitchlens.sources.ledger``):
a rerun, a restart after a stop, or a batch applied twice leaves the
committed table exactly as one clean run would, and no folder is ever
deleted. Stored tables keep every source column, detailed ratings
included, and are partitioned by season.

An upsert writes its own rows only, as changes beside the table. Readers
settle which row of a key is the newest, and ``compact_latest`` now and
then stores the settled table, so that reads stay cheap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlens.functions.columns import money_unparsed
from pitchlens.operators import quality
from pitchlens.operators.current import (
    bind_columns,
    current_player_seasons,
    latest_per_key,
    one_per_update,
    with_money_parsed,
)
from pitchlens.schema import PLAYER_SEASONS_SCHEMA, SEASON_KEY, UPDATE_KEY
from pitchlens.sources import ledger
from pitchlens.sqltext import profile_parsed

SEASON_COLUMN = "fifa_version"


def read_latest(spark: SparkSession, root: str, keys: list[str], order: str) -> DataFrame | None:
    """The committed table with the row of highest ``order`` per key; None when nothing was committed yet.

    A table without changes since it was last stored whole is read as it is.
    Filters on ``keys`` reach the scans either way.
    """
    paths = ledger.current_paths(spark, root)
    rows = ledger.read_folders(spark, paths)
    return rows if rows is None or set(paths) == {None} else latest_per_key(rows, keys, order)


def read_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The committed player-season table, with the changes of every upsert applied."""
    return read_latest(spark, root, SEASON_KEY, "fifa_update")


def _write_by(rows: DataFrame, column: str, folder: str) -> None:
    """Store rows by ``column``; rebalancing gives each value few files, and a large one several tasks."""
    rows.hint("rebalance", column).write.partitionBy(column).parquet(folder)


def _write_by_season(rows: DataFrame, folder: str) -> None:
    _write_by(rows, SEASON_COLUMN, folder)


def ingest_player_seasons(delivery: DataFrame, table_root: str, quarantine_root: str,
                          run_id: str | None = None) -> DataFrame:
    """Load a raw delivery: bind columns by name, drop redelivered copies, parse money, store by season.

    Rows whose money text is neither blank nor a number also go, with their
    raw text, to the quarantine table; in the player table that money is NULL.
    Returns the committed player table.
    """
    spark = delivery.sparkSession
    unit = run_id or f"run-{uuid.uuid4().hex}"
    rows = bind_columns(delivery, PLAYER_SEASONS_SCHEMA)
    bad_money = F.coalesce(money_unparsed("value_eur") | money_unparsed("wage_eur"), F.lit(False))
    quarantine_folder = ledger.new_folder(quarantine_root, unit)
    # Copies are equal, so the few bad rows can be picked before copies are dropped.
    one_per_update(rows.filter(bad_money)).write.parquet(quarantine_folder)
    folder = ledger.new_folder(table_root, unit)
    _write_by_season(with_money_parsed(one_per_update(rows)), folder)
    ledger.commit(spark, quarantine_root, unit, {None: quarantine_folder})
    # One committed folder per run: a rerun replaces the whole table.
    ledger.commit(spark, table_root, unit, {None: folder})
    return read_table(spark, table_root)


def load_clean_rows(raw: DataFrame, clubs: DataFrame, nationalities: DataFrame, table_root: str,
                    quarantine_root: str, run_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Set aside distinct rows breaking a validation rule (raw values and reasons); load the rest.

    Returns the committed clean table and the committed quarantine table.
    """
    spark = raw.sparkSession
    unit = run_id or f"run-{uuid.uuid4().hex}"
    rows = bind_columns(raw, PLAYER_SEASONS_SCHEMA)
    # A row is set aside by its key, so it needs a whole one.
    breaks = (F.size("reasons") > 0) & ~F.exists(F.array(*[F.col(c).isNull() for c in UPDATE_KEY]), lambda null: null)
    quarantine_folder = ledger.new_folder(quarantine_root, unit)
    # Only the rows that break a rule are shuffled here.
    of_key = F.collect_list("reasons").over(Window.partitionBy(*UPDATE_KEY))
    broken = (quality.with_reasons(rows, clubs, nationalities).filter(breaks)
              .withColumn("reasons", F.array_sort(F.array_distinct(F.flatten(of_key)))))
    one_per_update(broken).write.parquet(quarantine_folder)
    folder = ledger.new_folder(table_root, unit)
    # Dealt out once by season and player, which serves both the choice among copies and the files by season.
    key = [SEASON_COLUMN, *[c for c in UPDATE_KEY if c != SEASON_COLUMN]]
    dealt = quality.with_reasons(rows.repartitionByRange(*key), clubs, nationalities)
    # The first row of a key breaks a rule if any of its rows does.
    first = Window.partitionBy(*key).orderBy(F.col("_breaks").desc(), "loaded_at")
    clean = (dealt.withColumn("_breaks", breaks).withColumn("_rank", F.row_number().over(first))
             .filter((F.col("_rank") == 1) & ~F.col("_breaks")))
    with_money_parsed(clean.select(*rows.columns)).write.partitionBy(SEASON_COLUMN).parquet(folder)
    ledger.commit(spark, quarantine_root, unit, {None: quarantine_folder})
    ledger.commit(spark, table_root, unit, {None: folder})
    return read_table(spark, table_root), ledger.read_current(spark, quarantine_root)


def store_current_player_seasons(raw: DataFrame, table_root: str, run_id: str | None = None) -> DataFrame:
    """Store the current row of every player and season, partitioned by season; returns the stored table."""
    spark = raw.sparkSession
    unit = run_id or f"run-{uuid.uuid4().hex}"
    current = current_player_seasons(bind_columns(raw, PLAYER_SEASONS_SCHEMA))
    folder = ledger.new_folder(table_root, unit)
    _write_by_season(current, folder)
    ledger.commit(spark, table_root, unit, {None: folder})
    return read_table(spark, table_root)


def upsert_latest(rows: DataFrame, root: str, unit: str, keys: list[str], order: str) -> bool:
    """Upsert ``rows`` so the row with the highest ``order`` wins per key; False if ``unit`` was applied.

    Only the batch's own rows are read and written: its newest row of each
    key is appended as a change, which ``read_latest`` settles.
    """
    return append_once(latest_per_key(rows, keys, order), root, unit)


def compact_latest(spark: SparkSession, root: str, keys: list[str], order: str, part_column: str,
                   min_changes: int = 1) -> bool:
    """Store the settled table whole, by ``part_column``, once at least ``min_changes`` changes wait; False if not.

    Readers see the same rows before and after. Like every write to a table
    it must not run beside another one.
    """
    if len(set(ledger.current_paths(spark, root)) - {None}) < min_changes:
        return False
    unit = f"compaction-{uuid.uuid4().hex}"
    folder = ledger.new_folder(root, unit)
    _write_by(read_latest(spark, root, keys, order), part_column, folder)
    ledger.commit(spark, root, unit, {None: folder})
    return True


def merge_player_updates(batch: DataFrame, table_root: str, batch_id: str) -> bool:
    """Upsert one batch of raw rows into the current table; False when the batch was applied before.

    For every (player_id, fifa_version) the row with the highest
    fifa_update wins; a lower or equal update, a late row or a copy changes
    nothing. The stored table is neither read nor rewritten.
    """
    rows = with_money_parsed(bind_columns(batch, PLAYER_SEASONS_SCHEMA))
    return upsert_latest(rows, table_root, batch_id, SEASON_KEY, "fifa_update")


def compact_player_table(spark: SparkSession, table_root: str, min_changes: int = 1) -> bool:
    """Store the player-season table whole once at least ``min_changes`` batches were merged since the last time."""
    return compact_latest(spark, table_root, SEASON_KEY, "fifa_update", SEASON_COLUMN, min_changes)


def append_once(rows: DataFrame, root: str, unit: str) -> bool:
    """Append ``rows`` as one committed unit; False (and nothing written) if ``unit`` was committed."""
    spark = rows.sparkSession
    if ledger.is_committed(spark, root, unit):
        return False
    folder = ledger.new_folder(root, unit)
    rows.write.parquet(folder)
    ledger.commit(spark, root, unit, {unit: folder})
    return True


# Reference SQL: the ingested table, one row per distinct delivered row, money parsed.
INGEST_PLAYER_SEASONS_SQL = f"""SELECT {profile_parsed()} FROM (SELECT DISTINCT * FROM player_seasons)"""
