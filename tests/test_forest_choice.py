"""The choice of a forest on held-out seasons."""

from __future__ import annotations

import math
from collections import defaultdict

from pitchlens import queries
from pitchlens.plans import forest_choice
from pitchlens.sources.tables import player_seasons
from pitchlens.sqltext import LATEST_CTE
from tests.compare import duckdb_rows


def test_the_best_forest_is_chosen_saved_and_used(spark, sf01, tmp_path):
    path = str(tmp_path / "forest")
    rows = {(r["num_trees"], r["max_depth"]): r for r in queries.select_forecast_model(spark, sf01, path).collect()}
    assert set(rows) == {(0, 0), *forest_choice.SETTINGS}
    best = min(forest_choice.SETTINGS, key=lambda s: (rows[s]["validation_rmse"], *s))
    assert [s for s, r in rows.items() if r["chosen"]] == [best]

    # The baseline in plain Python.
    _, pairs = duckdb_rows(f"""WITH {LATEST_CTE} SELECT a.fifa_version, a.league_level, b.league_level FROM latest a JOIN latest b
        ON a.player_id = b.player_id AND b.fifa_version = a.fifa_version + 1 WHERE b.league_level IS NOT NULL""", sf01)
    sets = defaultdict(list)
    for season, level, following in pairs:
        sets[season].append((level, following))
    for fitted, measured, prefix in ((20, 21, "validation"), (21, 22, "test")):
        by_level = defaultdict(list)
        for level, following in sets[fitted]:
            by_level[level].append(following)
        everyone = [f for _, f in sets[fitted]]
        errors = [(following - sum(by_level.get(level, everyone)) / len(by_level.get(level, everyone))) ** 2
                  for level, following in sets[measured]]
        assert math.isclose(rows[0, 0][f"{prefix}_rmse"], math.sqrt(sum(errors) / len(errors)), rel_tol=1e-9)
        assert {r[f"{prefix}_rows"] for r in rows.values()} == {len(errors)}

    raw = player_seasons(spark, sf01)
    scores = forest_choice.score_with_saved(raw, path).collect()
    labels = [f for _, f in sets[22]]
    assert len(scores) == raw.filter("fifa_version = 23").select("player_id").distinct().count()
    assert all(min(labels) <= r["prediction"] <= max(labels) for r in scores)


def test_next_season_forecast_has_one_row_a_player(spark, sf001):
    rows = queries.forecast_next_season(spark, sf001).collect()
    players = player_seasons(spark, sf001).filter("fifa_version = 23").select("player_id").distinct().count()
    assert len({r["player_id"] for r in rows}) == len(rows) == players
    assert all(1 <= r["prediction"] <= 5 and r["flag"] == int(r["prediction"] <= 1.5) for r in rows)
