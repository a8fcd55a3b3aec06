"""Finding players by typed name: an index from the words of all their names to player ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def name_words(name: str | None) -> list[str]:
    """Words of a name without accents, case or punctuation; letters that don't decompose stay as they are."""
    plain = "".join(c.lower() for c in unicodedata.normalize("NFD", name or "") if unicodedata.category(c)[0] != "M")
    return "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in plain).split()


@F.pandas_udf(T.ArrayType(T.StringType()))
def _words(names: pd.Series) -> pd.Series:
    return names.map(name_words)


def player_name_index(raw: DataFrame) -> DataFrame:
    """``word, player_id, short_name, last_season``: a row for each word in any name that a player has had.

    ``short_name`` is the player's newest. Names are split once each, however many
    updates repeat them.
    """
    names = raw.select("player_id", F.explode(F.array("short_name", "long_name")).alias("name")).distinct()
    words = names.select("player_id", F.explode(_words("name")).alias("word")).distinct()
    newest = raw.groupBy("player_id").agg(F.max(F.struct("fifa_version", "fifa_update", "short_name")).alias("newest"))
    return words.join(newest, "player_id").select(
        "word", "player_id", F.col("newest.short_name").alias("short_name"), F.col("newest.fifa_version").alias("last_season"))


def find_players(index: DataFrame, typed: str) -> DataFrame:
    """Players whose names hold every word of ``typed``: ``player_id, short_name, last_season``."""
    wanted = sorted(set(name_words(typed)))
    return (index.filter(F.col("word").isin(wanted)).groupBy("player_id", "short_name", "last_season")
            .agg(F.count("*").alias("found")).filter(F.col("found") == len(wanted)).drop("found"))
