"""Hot keys: one player-season with a third of all rows; one cohort far larger than a block."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from pitchlens.operators import current


def test_hot_player_season_reduces_to_its_newest_update(spark):
    # Made-up rows: player 1 in season 23 carries 3,000 updates, 6,000 other player-seasons carry one.
    hot = spark.range(1, 3001).select(F.lit(1).cast("bigint").alias("player_id"),
                                      F.lit(23).alias("fifa_version"), F.col("id").cast("int").alias("fifa_update"))
    cold = spark.range(2, 6002).select(F.col("id").alias("player_id"), F.lit(23).alias("fifa_version"),
                                       F.lit(1).alias("fifa_update"))
    raw = hot.unionByName(cold).repartition(16)
    latest = current.latest_rows(raw)
    assert latest.count() == 6001
    assert latest.filter("player_id = 1").first()["fifa_update"] == 3000
