"""Stored tables: upserts write what arrives, compaction changes no row, bad rows are set aside whole."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pitchlens.functions.columns import potential_flag
from pitchlens.models import forest
from pitchlens.operators import current, features, quality
from pitchlens.plans import forecast_job
from pitchlens.plans import tables as plan_tables
from pitchlens.sources import ledger, tables
from pitchlens.streaming import jobs


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return tables.player_seasons(spark, sf001).cache()


def _same(left, right) -> bool:
    right = right.select(*left.columns)
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_a_small_batch_writes_only_its_own_rows(spark, raw, tmp_path):
    root = str(tmp_path / "table")
    plan_tables.store_current_player_seasons(raw, root)
    before = ledger.current_paths(spark, root)
    # Made-up updates: one newer, one older than the stored row, one of a new player, and a copy.
    one = current.season_snapshot(raw).orderBy("player_id").limit(2).collect()
    newer = raw.sparkSession.createDataFrame([one[0]], raw.schema).withColumn("fifa_update", F.lit(900))
    older = raw.sparkSession.createDataFrame([one[1]], raw.schema).withColumn("fifa_update", F.lit(-1))
    fresh = newer.withColumn("player_id", F.lit(-5).cast("bigint"))
    batch = newer.unionByName(older).unionByName(fresh).unionByName(fresh)
    assert plan_tables.merge_player_updates(batch, root, "small")
    assert not plan_tables.merge_player_updates(batch, root, "small")
    paths = ledger.current_paths(spark, root)
    assert paths[None] == before[None] and set(paths) == {None, "small"}
    assert spark.read.parquet(paths["small"]).count() == 3
    want = current.current_player_seasons(raw.unionByName(batch))
    assert _same(plan_tables.read_table(spark, root), want)

    assert not plan_tables.compact_player_table(spark, root, min_changes=2)
    assert plan_tables.compact_player_table(spark, root)
    assert set(ledger.current_paths(spark, root)) == {None}
    assert _same(plan_tables.read_table(spark, root), want)
    # A batch merged before compaction is still known, and later ones apply on top.
    assert not plan_tables.merge_player_updates(batch, root, "small")
    assert plan_tables.merge_player_updates(newer.withColumn("fifa_update", F.lit(901)), root, "next")
    top = plan_tables.read_table(spark, root).filter(F.col("player_id") == one[0]["player_id"])
    assert top.agg(F.max("fifa_update")).first()[0] == 901
    assert top.count() == want.filter(F.col("player_id") == one[0]["player_id"]).count()


def test_season_filters_reach_every_scan_of_a_table_with_changes(spark, raw, tmp_path):
    root = str(tmp_path / "table")
    plan_tables.store_current_player_seasons(raw, root)
    plan_tables.merge_player_updates(raw.limit(5), root, "few")
    plan = plan_tables.read_table(spark, root).filter("fifa_version = 23")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2
    assert any("PartitionFilters: [isnotnull(fifa_version" in s for s in scans)
    assert any("EqualTo(fifa_version,23)" in s for s in scans)


def test_a_repeated_ingest_run_leaves_one_copy(spark, raw, tmp_path):
    table, rejects = str(tmp_path / "table"), str(tmp_path / "rejects")
    first = plan_tables.ingest_player_seasons(raw, table, rejects, run_id="monday").collect()
    again = plan_tables.ingest_player_seasons(raw, table, rejects, run_id="monday")
    assert again.count() == len(first) == raw.distinct().count()


def test_bad_rows_are_set_aside_whole_and_the_rest_is_loaded(spark, raw, sf001, tmp_path):
    clubs, nations = tables.clubs(spark, sf001), tables.nationalities(spark, sf001)
    clean, bad = plan_tables.load_clean_rows(raw, clubs, nations, str(tmp_path / "clean"), str(tmp_path / "bad"))
    reasons = quality.quarantine_reasons(raw, clubs, nations)
    assert reasons.count() > 0
    assert _same(bad.select(*reasons.columns), reasons)
    # Raw values are kept for repair; nothing is lost or in both tables.
    assert bad.select(*raw.columns).exceptAll(raw.distinct()).isEmpty()
    keys = ["player_id", "fifa_version", "fifa_update"]
    assert _same(clean.select(*keys).unionByName(bad.select(*keys)), raw.select(*keys).distinct())


def test_clean_rows_are_shuffled_once(spark, raw, sf001, tmp_path, monkeypatch):
    plans, write = [], plan_tables.with_money_parsed

    def noted(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(rows)

    monkeypatch.setattr(plan_tables, "with_money_parsed", noted)
    clubs, nations = tables.clubs(spark, sf001), tables.nationalities(spark, sf001)
    clean, _ = plan_tables.load_clean_rows(spark.read.parquet(tables.table_path(sf001, "player_seasons")), clubs, nations,
                                           str(tmp_path / "clean"), str(tmp_path / "bad"))
    wide = [line for line in plans[0].splitlines() if "Exchange rangepartitioning" in line or (
        "Exchange hashpartitioning(player_id" in line)]
    assert len(wide) == 1 and clean.count() > 0


def test_a_key_is_set_aside_if_any_of_its_rows_breaks_a_rule(spark, raw, sf001, tmp_path):
    clubs, nations = tables.clubs(spark, sf001), tables.nationalities(spark, sf001)
    # Made-up rows: the same update once as it was and once, later, with two faults; one faulty row has no season.
    good = raw.join(quality.quarantine_reasons(raw, clubs, nations), ["player_id"], "left_anti").select(*raw.columns).limit(1)
    good = spark.createDataFrame(good.collect(), raw.schema)
    faulty = good.withColumns({"league_level": F.lit(9), "overall": F.lit(500), "loaded_at": F.col("loaded_at") + F.expr("INTERVAL 1 DAY")})
    adrift = faulty.withColumn("fifa_version", F.lit(None).cast("int"))
    clean, bad = plan_tables.load_clean_rows(good.unionByName(faulty).unionByName(adrift), clubs, nations,
                                             str(tmp_path / "clean"), str(tmp_path / "bad"))
    assert [r["reasons"] for r in bad.collect()] == [["level_out_of_range", "rating_out_of_range"]]
    assert [(r["fifa_version"], r["overall"]) for r in clean.collect()] == [(None, 500)]


def test_live_forecasts_follow_each_players_newest_update(spark, raw, tmp_path):
    land, root, saved = (str(tmp_path / n) for n in ("land", "forecasts", "progress"))
    model, _ = forecast_job.fit(raw)
    season = raw.filter("fifa_version = 23")
    newest = F.max("fifa_update").over(current.Window.partitionBy("player_id"))
    marked = season.withColumn("_last", F.col("fifa_update") == newest)
    # The newest updates land first, so the older ones arrive late.
    for rows in (marked.filter("_last"), marked.filter("NOT _last")):
        rows.drop("_last").write.mode("append").parquet(land)
        jobs.start_forecast_scoring(spark, land, model, root, saved, compact_after=2).awaitTermination()
    want = forest.score(model, features.impute_scoring(features.forecast_inputs(
        current.season_snapshot(raw), ["fifa_update"])), ["player_id", "fifa_update"])
    assert _same(jobs.live_forecasts(spark, root), want)
    # The second batch reached the bound, so the table was stored whole.
    assert set(ledger.current_paths(spark, root)) == {None}
