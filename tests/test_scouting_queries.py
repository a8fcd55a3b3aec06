"""Lookups as of their time, players searched together, the name index, replacements and club records."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import permutations

import pytest

from pitchlens import queries
from pitchlens.operators import clubs, lookups, names, replacements
from pitchlens.sources.tables import player_seasons, scout_requests
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd_dir", "sf01"])
@pytest.mark.parametrize(("query", "sql"), [
    (queries.lookups_as_of, lookups.LOOKUPS_AS_OF_SQL),
    (queries.players_searched_together, lookups.PLAYERS_SEARCHED_TOGETHER_SQL),
    (queries.contract_replacements, replacements.CONTRACT_REPLACEMENTS_SQL),
    (queries.club_development_record, clubs.CLUB_DEVELOPMENT_RECORD_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_query_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(query(spark, data_dir), sql, data_dir) > 0


def test_a_popular_player_is_looked_up_month_by_month(spark):
    load = dt.datetime(2023, 1, 10)
    rows = [(7, load, dt.date(2023, 1, 1), 23, 1, 70, 75, 1, "A"), (7, dt.datetime(2023, 6, 1), dt.date(2023, 2, 1), 23, 2, 71, 75, 1, "A"),
            (7, dt.datetime(2023, 3, 1), dt.date(2022, 9, 1), 22, 9, 60, 75, 1, "B")]
    raw = spark.createDataFrame(rows * 2, "player_id long, loaded_at timestamp, fifa_update_date date, fifa_version int, "
                                          "fifa_update int, overall int, potential int, league_level int, club_name string")
    times = [dt.datetime(2023, 1, 1), load, dt.datetime(2023, 1, 31, 23), dt.datetime(2023, 2, 1, 1), dt.datetime(2023, 2, 2),
             dt.datetime(2023, 3, 2), dt.datetime(2023, 6, 1), dt.datetime(2030, 1, 1), dt.datetime(2022, 9, 2)]
    log = spark.createDataFrame([(i, t, t, "/Data", " 7.0") for i, t in enumerate(times)] + [(99, load, load, "/data", "8"), (98, load, load, "/data", "x")],
                                "request_id long, received_at timestamp, requested_at timestamp, route string, player_ref string")
    found = {r["request_id"]: (r["fifa_update"], r["outdated"]) for r in lookups.lookups_as_of(log, raw).collect()}
    assert found == {0: (None, True), 1: (1, False), 2: (1, False), 3: (1, False), 4: (1, True), 5: (1, True),
                     6: (2, False), 7: (2, False), 8: (None, True), 99: (None, False)}


def test_long_sessions_give_the_same_partners(spark):
    # Made-up log: a crawler's session with every player, two long ones that overlap, and short ones.
    sessions = {"crawler": range(60), "half": range(30), "third": range(20, 45)} | {f"s{i}": (i % 7, i % 11, 3) for i in range(40)}
    seen = [(s, p) for s, players in sessions.items() for p in set(players)]
    now = dt.datetime(2023, 1, 1)
    log = spark.createDataFrame([(i, now, now, "/data", str(p), s) for i, (s, p) in enumerate(seen)] * 2,
                                "request_id long, received_at timestamp, requested_at timestamp, route string, player_ref string, session_id string")
    raw = spark.range(59).withColumnRenamed("id", "player_id")
    n = Counter(p for _, p in seen)
    together = Counter(pair for players in sessions.values() for pair in permutations(sorted(set(players) - {59}), 2))
    expected = set()
    for a in range(59):
        best = sorted((-c / (n[a] + n[b] - c), b, c) for (x, b), c in together.items() if x == a)[:5]
        expected |= {(a, i + 1, b, c, -share) for i, (share, b, c) in enumerate(best)}
    for long_session in (1, 10, 27, 100):
        assert set(map(tuple, lookups.players_searched_together(log, raw, 5, long_session).collect())) == expected


@pytest.mark.parametrize(("name", "words"), [
    ("  João  O'Neill-Smith ", ["joao", "o", "neill", "smith"]), ("SØREN Ødegård", ["søren", "ødegard"]),
    ("İlkay Gündoğan", ["ilkay", "gundogan"]), ("손흥민 7", ["손흥민", "7"]), ("...", []), (None, []), ("ｘ Ⅳ ²", ["ｘ"]), ("Żółć", ["zołc"])])
def test_words_of_names(name, words):
    import unicodedata

    assert [unicodedata.normalize("NFC", w) for w in names.name_words(name)] == words


def test_players_are_found_under_old_and_new_names(spark, sf001, tmp_path):
    raw = player_seasons(spark, sf001)
    index = queries.player_name_index(spark, sf001, str(tmp_path / "index"))
    expected, newest = set(), {}
    for r in raw.select("player_id", "fifa_version", "fifa_update", "short_name", "long_name").collect():
        expected |= {(w, r["player_id"]) for n in (r["short_name"], r["long_name"]) for w in names.name_words(n)}
        newest[r["player_id"]] = max(newest.get(r["player_id"], (0,)), (r["fifa_version"], r["fifa_update"], r["short_name"]))
    assert sorted(map(tuple, index.collect())) == sorted((w, p, newest[p][2], newest[p][0]) for w, p in expected)
    someone = raw.first()
    found = names.find_players(index, someone["long_name"].upper()).collect()
    assert someone["player_id"] in {r["player_id"] for r in found}


def test_lookups_leave_no_request_out(spark, sf001):
    log, raw = scout_requests(spark, sf001), player_seasons(spark, sf001)
    answered = lookups.lookups_as_of(log, raw)
    assert answered.count() == answered.select("request_id").distinct().count()
