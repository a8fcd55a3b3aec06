"""Streams: a stop and restart from saved progress neither loses nor repeats a row."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from pitchlens.operators import current
from pitchlens.plans import tables as plan_tables
from pitchlens.schema import PROFILE_COLUMNS
from pitchlens.sources import ledger
from pitchlens.streaming import jobs


def _land(df, folder, pieces):
    for piece in pieces:
        df.filter(piece).coalesce(1).write.mode("append").parquet(folder)


def test_player_updates_resume_after_restart(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "player_seasons.parquet"))
    base = tempfile.mkdtemp(prefix="run-")
    land, root, ckpt = (os.path.join(base, n) for n in ("landing", "table", "checkpoint"))
    cut = raw.select(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).first()[0]
    early, late = F.unix_micros("loaded_at") <= cut, F.unix_micros("loaded_at") > cut
    _land(raw, land, [early])
    jobs.start_player_updates(spark, land, root, ckpt).awaitTermination()
    first = plan_tables.read_table(spark, root).count()
    # More rows land, copies of already-applied rows among them; the stream restarts from its checkpoint.
    _land(raw, land, [late, early])
    jobs.start_player_updates(spark, land, root, ckpt).awaitTermination()
    got = plan_tables.read_table(spark, root).select(*PROFILE_COLUMNS)
    want = current.current_player_seasons(raw).select(*PROFILE_COLUMNS)
    assert first > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_request_answers_are_written_once_per_request(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "scout_requests.parquet"))
    base = tempfile.mkdtemp(prefix="run-")
    land, answers, ckpt = (os.path.join(base, n) for n in ("landing", "answers", "checkpoint"))
    # Made-up stored lists: one entry for every id typed in the log.
    ids = {int(r[0].strip()) for r in log.select("player_ref").distinct().collect()
           if r[0] and r[0].strip().isdigit() and r[0].strip().isascii()}
    lists = spark.createDataFrame([(i, 1, 1, 0) for i in sorted(ids)],
                                  "target_id bigint, rank int, player_id bigint, distance bigint")
    _land(log, land, [F.col("request_id") % 2 == 0])
    jobs.start_similar_answers(spark, land, lists, answers, ckpt).awaitTermination()
    # The whole log lands again (every request a second time) plus the other half; answers stay unique.
    _land(log, land, [F.lit(True)])
    jobs.start_similar_answers(spark, land, lists, answers, ckpt).awaitTermination()
    out = ledger.read_current(spark, answers)
    assert out.count() == out.select("request_id", "rank").distinct().count()
    similar = log.filter(F.lower("route") == "/data").select("request_id").distinct()
    assert out.select("request_id").distinct().join(similar, "request_id", "left_anti").count() == 0
