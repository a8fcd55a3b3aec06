"""The published page table: contents, replacement by a rerun, and a failed run that changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchlens import queries
from pitchlens.plans import forecast_job, pages
from pitchlens.sources import ledger, tables
from tests.compare import assert_same_rows


def test_pages_hold_cards_forecasts_and_similar_players(spark, sf001, tmp_path):
    root = str(tmp_path / "pages")
    published = queries.publish_scouting_pages(spark, sf001, root)
    assert_same_rows(published.drop("predicted_level", "prediction"), pages.PAGE_CARDS_SQL, sf001)
    scored = {r["player_id"]: r["prediction"] for r in
              forecast_job.score_forecast(tables.player_seasons(spark, sf001)).filter("fifa_version = 23").collect()}
    rows = published.collect()
    assert {r["player_id"]: r["predicted_level"] for r in rows} == pytest.approx(scored)
    assert all(r["prediction"] == int(r["predicted_level"] <= 1.5) for r in rows)

    # A run that fails leaves the published pages readable; the next complete one replaces them.
    raw = tables.player_seasons(spark, sf001)
    broken = raw.withColumn("long_name", F.when(F.col("fifa_version") == 23, F.raise_error(F.lit("made-up failure")))
                            .otherwise(F.col("long_name")))
    with pytest.raises(Exception, match="made-up failure"):
        pages.publish_scouting_pages(broken, root)
    assert ledger.read_current(spark, root).count() == len(rows)
    again = pages.publish_scouting_pages(raw, root)
    assert again.count() == again.select("player_id").distinct().count() == len(rows)


def test_a_player_without_candidates_has_an_empty_list(spark):
    # Made-up season of two players who share no position.
    season = spark.createDataFrame(
        [(1, "Ana", "Ana A", "GK", 70, 80, "5", "x", 20, "Reds", "L", "N"), (2, "Bo", "Bo B", "ST", 71, 81, None, "6", 21, None, None, "N")],
        "player_id bigint, short_name string, long_name string, player_positions string, overall int, potential int,"
        " value_eur string, wage_eur string, age int, club_name string, league_name string, nationality_name string")
    levels = spark.createDataFrame([(1, 1.5), (2, 1.6)], "player_id bigint, prediction double")
    lists = spark.createDataFrame([(2, 2, 8), (2, 1, 9)], "target_id bigint, rank int, player_id bigint")
    got = {r["player_id"]: (r["prediction"], r["similar_ids"]) for r in pages.scouting_pages(season, levels, lists).collect()}
    assert got == {1: (1, []), 2: (0, [9, 8])}
