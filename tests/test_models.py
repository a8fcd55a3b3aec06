"""Model invariants: the forest's fit and scores, k-means memberships, cluster search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlens import queries
from pitchlens.models import forest
from pitchlens.operators import current, features, seasons
from pitchlens.plans import forecast_job
from pitchlens.schema import FORECAST_FEATURES
from pitchlens.sources import tables


@pytest.fixture(scope="module")
def raw01(spark, sf01):
    return tables.player_seasons(spark, sf01)


def test_fit_report_beats_the_mean(spark, sf01):
    row = queries.fit_forecast(spark, sf01).first()
    assert row["num_trees"] == forest.NUM_TREES
    assert row["n_rows"] > 0
    assert row["train_rmse"] < row["baseline_rmse"]


def test_same_seed_same_model_whatever_the_input_layout(raw01):
    rows = features.training_set(raw01)
    a = forest.fit_forecast(rows, seed=7)
    b = forest.fit_forecast(rows.repartition(3), seed=7)
    def trees(m):
        return m.stages[-1].toDebugString.split("\n", 1)[1]
    assert trees(a) == trees(b)


def test_scores_within_label_range_and_one_per_row(raw01):
    scored = forecast_job.score_forecast(raw01)
    train = features.training_set(raw01)
    lo, hi = train.agg(F.min("league_level"), F.max("league_level")).first()
    stats = scored.agg(F.min("prediction"), F.max("prediction"), F.count("*"),
                       F.countDistinct("player_id", "fifa_version")).first()
    assert lo <= stats[0] and stats[1] <= hi
    assert stats[2] == stats[3]
    n23 = current.season_snapshot(raw01).count()
    assert stats[2] == train.count() + n23


def test_equal_features_equal_predictions(raw01):
    scored = forecast_job.score_forecast(raw01).filter("fifa_version = 23")
    rows = features.scoring_rows(raw01)
    joined = scored.join(rows, "player_id")
    spread = joined.groupBy(*FORECAST_FEATURES).agg(F.countDistinct("prediction").alias("n"))
    assert spread.filter("n > 1").count() == 0


def test_forecast_report_has_one_row_per_season_player(raw01):
    run = forecast_job.run_forecast(raw01)
    report = run.report
    assert report.count() == current.season_snapshot(raw01).count()
    assert report.select("player_id").distinct().count() == report.count()
    ev = run.evaluation.first()
    assert ev["tp"] + ev["fp"] + ev["fn"] + ev["tn"] + ev["n_unscored"] == features.training_set(raw01).count()
    assert 0.0 <= run.auc.first()["auc"] <= 1.0


def test_next_season_forecast_has_a_level_and_flag_for_every_player(raw01):
    found = forecast_job.forecast_next_season(raw01).toPandas()
    season = current.season_snapshot(raw01).select("player_id").toPandas()
    assert sorted(found["player_id"]) == sorted(season["player_id"])
    # A forest averages its labels: the levels that last season's players reached in the next one.
    reached = seasons.next_season_outcome(raw01).toPandas()["league_level"].dropna()
    assert found["prediction"].between(reached.min(), reached.max()).all()
    assert found["prediction"].corr(found["flag"]) < 0
    assert (found["flag"] == (found["prediction"] <= 1.5)).all()


def test_next_season_evaluation_counts(raw01):
    ev = forecast_job.evaluate_next_season(raw01).first()
    assert ev["tp"] + ev["fp"] + ev["fn"] + ev["tn"] + ev["n_unscored"] == features.training_set(raw01).count()


def _made_up_cohorts(spark, cohorts):
    # Made-up members: every cohort holds the same 120 players with the same ratings.
    rows = [(i, f"P{c}", [float(i * i % 37), float(i * 7 % 23)]) for c in range(cohorts) for i in range(120)]
    return spark.createDataFrame(rows, "player_id bigint, position string, features array<double>")


def _assert_cluster_laws(members, labels):
    merged = members.merge(labels, on=["player_id", "position"])
    assert len(merged) == len(members) == len(labels)
    for pos, grp in merged.groupby("position"):
        n = len(grp)
        k = grp["cluster"].nunique()
        assert k <= max(1, n // 10)
        if n < 20:
            assert set(grp["cluster"]) == {0}
            continue
        x = np.stack(grp["features"].to_numpy())
        ids = sorted(grp["cluster"].unique())
        means = np.stack([x[(grp["cluster"] == c).to_numpy()].mean(0) for c in ids])
        d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(-1)
        own = d[np.arange(n), [ids.index(c) for c in grp["cluster"]]]
        assert np.all(own <= d.min(1) + 1e-6), pos


def test_calibration_covers_every_training_row(raw01):
    cal = forecast_job.forecast_calibration(raw01)
    total = cal.agg(F.sum("n")).first()[0]
    assert total == features.training_set(raw01).count()
    for row in cal.collect():
        assert row["top_level_share"] is None or 0.0 <= row["top_level_share"] <= 1.0


def test_forecast_job_exports_one_csv_and_its_reports(spark, raw01):
    import os
    import tempfile
    base = tempfile.mkdtemp(prefix="run-")
    out, metrics = os.path.join(base, "report"), os.path.join(base, "metrics")
    forecast_job.run_forecast(raw01, output_path=out, metrics_path=metrics)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    assert spark.read.parquet(os.path.join(metrics, "auc")).count() == 1
    assert spark.read.parquet(os.path.join(metrics, "training_summary")).first()["column"] == "prediction"
    with pytest.raises(Exception):
        forecast_job.run_forecast(raw01, output_path=out)
