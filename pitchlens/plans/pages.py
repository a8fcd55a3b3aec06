"""One stored table that answers both scouting pages.

A row holds what the pages show of a player: the card, the potential
forecast and the ids of the most similar players. A page then reads one row
by player id instead of joining a forecast, a season table and nearest lists.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlens.models import forest
from pitchlens.operators import current, features, forecast, similarity
from pitchlens.operators.players import POTENTIAL_CARD_COLUMNS
from pitchlens.plans import forecast_job
from pitchlens.schema import SCORE_SEASON
from pitchlens.session import stable
from pitchlens.sources import ledger
from pitchlens.sources.tables import write_for_lookup
from pitchlens.sqltext import money


def scouting_pages(season_rows: DataFrame, forecasts: DataFrame, lists: DataFrame) -> DataFrame:
    """The page row of every season player that has a forecast.

    ``forecasts`` holds ``player_id`` and ``prediction``, ``lists`` the ranked
    nearest lists. ``similar_ids`` is in rank order, and empty for a player
    without candidates.
    """
    similar = lists.groupBy("target_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "player_id"))).getField("player_id").alias("similar_ids"))
    levels = forecasts.select("player_id", F.col("prediction").alias("predicted_level"))
    rest = [c for c in POTENTIAL_CARD_COLUMNS if c not in ("player_id", "prediction")]
    return (forecast.potential_page(forecasts, season_rows).join(levels, "player_id")
            .join(similar.withColumnRenamed("target_id", "player_id"), "player_id", "left")
            .select("player_id", "predicted_level", "prediction", *rest,
                    F.coalesce("similar_ids", F.array().cast("array<bigint>")).alias("similar_ids")))


def publish_scouting_pages(raw: DataFrame, pages_root: str, season: int = SCORE_SEASON) -> DataFrame:
    """Forecast, search and publish the pages of a season from raw player rows; returns the published table.

    The new table takes the old one's place only when it is complete, so a
    run that fails leaves the pages as they were, and a rerun replaces them.
    """
    spark = raw.sparkSession
    # Materialised once: the forecast, the search and the cards read the same season.
    rows = stable(current.season_snapshot(raw, season))
    model, _ = forecast_job.fit(raw)
    forecasts = stable(forest.score(model, features.impute_scoring(features.forecast_inputs(rows)), ["player_id"]))
    run = f"pages-{uuid.uuid4().hex}"
    folder = ledger.new_folder(pages_root, run)
    write_for_lookup(scouting_pages(rows, forecasts, similarity.top_similar_players(rows)), folder, "player_id")
    ledger.commit(spark, pages_root, run, {None: folder})
    return ledger.read_current(spark, pages_root)


# Reference SQL: the cards and similar players of the pages, without the forecast.
PAGE_CARDS_SQL = f"""WITH {similarity._CANDIDATES},
lists AS (SELECT target_id, list(player_id ORDER BY rank) AS similar_ids
          FROM ranked WHERE rank <= {similarity.TOP_K} GROUP BY target_id)
SELECT s.player_id, s.short_name, s.long_name, s.player_positions, s.overall, s.potential, {money('value_eur')},
       {money('wage_eur')}, s.age, s.club_name, s.league_name, s.nationality_name,
       coalesce(l.similar_ids, CAST([] AS BIGINT[])) AS similar_ids
FROM s LEFT JOIN lists l ON l.target_id = s.player_id"""
