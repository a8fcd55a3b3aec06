"""Readers for the stored Parquet tables of a data folder.

A data folder holds one Parquet dataset per table (``<dir>/<name>.parquet``).
Reads stay lazy so that Catalyst pushes season filters and column pruning
into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of one table in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, read lazily."""
    return spark.read.parquet(table_path(data_dir, name))


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw player rows as delivered: every update, copies included."""
    return read_table(spark, data_dir, "player_seasons")


def scout_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw request log of the scouting front end."""
    return read_table(spark, data_dir, "scout_requests")


def clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club and league reference, one row per club."""
    return read_table(spark, data_dir, "clubs")


def nationalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nationality reference, one row per nationality."""
    return read_table(spark, data_dir, "nationalities")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "error") -> DataFrame:
    """Store ``df`` as Parquet (optionally partitioned) and return the stored table, read lazily."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_for_lookup(df: DataFrame, path: str, key: str, partitions: int | None = None,
                     mode: str = "error") -> DataFrame:
    """Store ``df`` range-partitioned and sorted by ``key`` for point lookups.

    Each file then covers one key range and its row groups carry tight
    min/max statistics, so a filter on ``key`` skips almost every file and
    row group instead of scanning the table.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, key).sortWithinPartitions(key)
    ordered.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
