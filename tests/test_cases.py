"""Hand-made cases for the rules the queries encode, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitchlens.functions import parse_money, parse_player_ref, position_tokens, potential_flag
from pitchlens.operators import current, evaluation, features, players, quality, seasons
from pitchlens.schema import PLAYER_SEASONS_SCHEMA, POSITIONS

# Made-up (player, next level, prediction) rows covering every cell, a NULL level and a NULL prediction.
PAIRS = [(1, 1, 1.0), (2, 1, 1.5), (3, 2, 1.2), (4, 1, 1.6), (5, 1, 3.0), (6, 3, 2.8), (7, 3, 2.8),
         (8, 5, 4.9), (9, None, 1.0), (10, 1, None)]


def test_confusion_cells_metrics_and_flags(spark):
    pairs = spark.createDataFrame(PAIRS, "player_id bigint, league_level int, prediction double")
    row = evaluation.evaluate_predictions(pairs).first()
    assert (row.tp, row.fp, row.fn, row.tn, row.n_unscored) == (2, 1, 2, 3, 1)
    # Player 10 has a level but no prediction: it is scored on neither side of the threshold.
    assert row.accuracy == pytest.approx(5 / 8)
    assert row.precision == pytest.approx(2 / 3)
    assert row.recall == pytest.approx(1 / 2)
    assert row.f1 == pytest.approx(4 / 7)
    flags = {r.player_id: r.flag for r in pairs.select("player_id", potential_flag().alias("flag")).collect()}
    assert flags == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: 1, 10: None}


def test_undefined_ratios_are_null(spark):
    pairs = spark.createDataFrame([(1, 2, 3.0)], "player_id bigint, league_level int, prediction double")
    row = evaluation.evaluate_predictions(pairs).first()
    assert (row.tp, row.tn) == (0, 1)
    assert row.precision is None and row.recall is None and row.f1 is None
    empty = evaluation.evaluate_predictions(pairs.limit(0)).first()
    assert empty.accuracy is None


def test_roc_auc_ties_count_half(spark):
    rows = spark.createDataFrame([(0, 0.1), (0, 2.5), (1, 1.0), (2, 2.0), (5, 4.0), (1, 2.5)],
                                 "level int, prediction double")
    coded = evaluation.roc_auc(rows, F.col("level") > 0.5, F.col("prediction")).first().auc
    top = evaluation.roc_auc(rows, F.col("level") == 1, -F.col("prediction")).first().auc
    assert coded == pytest.approx(0.6875)
    assert top == pytest.approx(0.5625)
    none = evaluation.roc_auc(rows, F.lit(True), F.col("prediction")).first().auc
    assert none is None


def test_splitting_and_matching_positions(spark):
    df = spark.createDataFrame([(1, "LWB,CM, ST"), (2, "CM, ST "), (3, "LW"), (4, "lw, cb")],
                               "player_id bigint, player_positions string")
    toks = {r.player_id: r.positions for r in players.split_positions(df).collect()}
    assert toks == {1: ["LWB", "CM", "ST"], 2: ["CM", "ST "], 3: ["LW"], 4: ["lw", "cb"]}
    assert [r.player_id for r in players.players_at_position(df, "LW").collect()] == [3]
    assert [r.player_id for r in players.players_at_position(df, "ST").collect()] == [1]
    pos = players.player_positions(df).filter("player_id = 1").orderBy("ordinal").collect()
    assert [(r.ordinal, r.position) for r in pos] == [(1, "LWB"), (2, "CM"), (3, "ST")]


def test_money_and_reference_parsing(spark):
    df = spark.createDataFrame([("1000",), ("2.0",), (" 7 ",), ("n/a",), (" ",), (None,), ("1e3",), ("abc",)],
                               "t string")
    parsed = [r[0] for r in df.select(parse_money("t")).collect()]
    assert parsed == [1000.0, 2.0, 7.0, None, None, None, 1000.0, None]
    refs = spark.createDataFrame([(" 150012 ",), ("150012.0",), ("\t42",), ("-1",), ("１２３",), ("12 34",),
                                  ("",), (None,), ("abc",)], "r string")
    got = [r[0] for r in refs.select(parse_player_ref("r")).collect()]
    assert got == [150012, 150012, 42, None, None, None, None, None, None]


def test_imputation_and_typing(spark):
    df = spark.createDataFrame(
        [(1, 22, "CM", None, 80, "n/a", 20, 180, 70, None, None, None)],
        "player_id bigint, fifa_version int, player_positions string, overall int, potential int, "
        "value_eur string, age int, height_cm int, weight_kg int, league_level int, "
        "club_joined_date date, club_contract_valid_until_year int")
    typed = features.forecast_inputs(df)
    train = features.impute_training(typed).first()
    score = features.impute_scoring(typed).first()
    assert (train.overall, train.value_eur, train.league_level, train.potential) == (6.0, 6.0, 0.0, 80.0)
    assert (score.overall, score.value_eur, score.league_level) == (0.0, 0.0, 0.0)
    assert train.club_contract_valid_until_year is None


def test_position_index_orders_by_count_then_text(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "player_positions string")
    got = {r["player_positions"]: r["index"] for r in features.index_positions(df).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}


def _raw(spark, rows):
    """Made-up raw rows: (player, season, update, level, short_name, overall)."""
    full = []
    for pid, season, upd, level, name, overall in rows:
        base = {f.name: None for f in PLAYER_SEASONS_SCHEMA.fields}
        base.update(player_id=pid, fifa_version=season, fifa_update=upd, league_level=level, short_name=name,
                    overall=overall, potential=overall, player_positions="CM", long_name=name, age=20,
                    height_cm=180, weight_kg=70, nationality_id=1, nationality_name="X",
                    fifa_update_date=dt.date(2020, 1, upd), loaded_at=dt.datetime(2020, 2, upd))
        full.append(tuple(base[f.name] for f in PLAYER_SEASONS_SCHEMA.fields))
    return spark.createDataFrame(full, PLAYER_SEASONS_SCHEMA)


def test_skipped_season_gets_no_label_and_latest_update_wins(spark):
    raw = _raw(spark, [(1, 21, 1, 2, "A", 60), (1, 23, 1, 1, "A", 61),
                       (2, 22, 1, 3, "B", 70), (2, 22, 2, 2, "B", 71), (2, 22, 2, 2, "B", 71),
                       (2, 23, 1, None, "Bee", 72)])
    labels = {(r.player_id, r.fifa_version): r.next_league_level for r in seasons.next_season_label(raw).collect()}
    assert labels == {(2, 22): None}
    latest = {(r.player_id, r.fifa_version): r.fifa_update for r in current.latest_rows(raw).collect()}
    assert latest[(2, 22)] == 2
    renamed = quality.renamed_players(raw).collect()
    assert [(r.player_id, r.n_names, r.names) for r in renamed] == [(2, 2, ["B", "Bee"])]
    retained = seasons.retained_players(raw).collect()
    assert [(r.player_id, r.fifa_update) for r in retained] == [(2, 2)]


def test_cohort_sizes_and_clusters_for_small_cohorts(spark):
    rows = [(i, "LW") for i in range(19)] + [(100 + i, "RW") for i in range(20)] + \
           [(200 + i, "ST") for i in range(30)]
    df = spark.createDataFrame(rows, "player_id bigint, player_positions string")
    sizes = {r.position: (r.n, r.k) for r in players.position_cohort_sizes(df).collect()}
    assert sizes["LW"] == (19, 1) and sizes["RW"] == (20, 2) and sizes["ST"] == (30, 3)
    assert sizes["GK"] == (0, 0) and set(sizes) == set(POSITIONS)


def test_style_vector_missing_policies(spark):
    df = spark.createDataFrame([(1, *([50] * 40)), (2, None, *([60] * 39))],
                               "player_id bigint, " + ", ".join(f"r{i} int" for i in range(40)))
    from pitchlens import schema
    renamed = df.toDF("player_id", *schema.STYLE_RATINGS)
    zero = {r.player_id: r.features[0] for r in features.style_vector(renamed, "zero").collect()}
    assert zero == {1: 50.0, 2: 0.0}
    assert [r.player_id for r in features.style_vector(renamed, "drop").collect()] == [1]
    with pytest.raises(Exception):
        features.style_vector(renamed, "error").collect()
    with pytest.raises(ValueError):
        features.style_vector(renamed, "other")


def test_position_tokens_keep_case_and_blanks(spark):
    df = spark.createDataFrame([("CM,  ST",)], "p string")
    assert df.select(position_tokens("p")).first()[0] == ["CM", "ST"]


def test_position_changes_compare_tokens_and_first_position(spark):
    # Made-up position lists: reordered only, a repeated token, odd token forms, a skipped season,
    # an older update that must not count, and an unchanged pair.
    lists = {(1, 21, 1): "CM, ST", (1, 22, 1): "ST, CM",
             (2, 21, 1): "LW", (2, 22, 1): "LW, LW, LWB",
             (3, 21, 1): "ST", (3, 22, 1): "ST ", (3, 23, 1): "lw",
             (4, 20, 1): "CB", (4, 22, 1): "GK",
             (5, 21, 1): "CB", (5, 22, 1): "GK", (5, 22, 2): "CB, RB",
             (6, 21, 1): "CAM", (6, 22, 1): "CAM"}
    raw = _raw(spark, [(p, s, u, 1, "N", 60) for (p, s, u) in lists]).drop("player_positions")
    pos = spark.createDataFrame([(p, s, u, t) for (p, s, u), t in lists.items()],
                                "player_id bigint, fifa_version int, fifa_update int, player_positions string")
    raw = raw.join(pos, ["player_id", "fifa_version", "fifa_update"]).select(*PLAYER_SEASONS_SCHEMA.fieldNames())
    got = {(r.player_id, r.fifa_version): (r.gained, r.lost, r.main_changed)
           for r in seasons.position_changes(raw).collect()}
    assert got == {
        (1, 21): ([], [], True),
        (2, 21): (["LWB"], [], False),
        (3, 21): (["ST "], ["ST"], True),
        (3, 22): (["lw"], ["ST "], True),
        (5, 21): (["RB"], [], False),
    }


def test_number_before_a_line_break_is_other_text(spark):
    from pitchlens.functions.columns import parse_money

    rows = spark.createDataFrame([("12\n",), ("12",)], "value_eur string")
    assert [r[0] for r in rows.select(parse_money("value_eur")).collect()] == [None, 12.0]


def test_goalkeepers_with_a_second_position_count(spark):
    from pyspark.sql import functions as F

    from pitchlens.functions.columns import position_tokens

    rows = spark.createDataFrame([("GK, CB",), ("CB",), ("GK",)], "player_positions string")
    assert rows.select(F.count_if(F.array_contains(position_tokens(), "GK"))).first()[0] == 2
