"""Approximate quantiles within their rank tolerance; raw CSV reads equal the table."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb

from pitchlens import queries
from pitchlens.sqltext import LATEST_CTE, POSITIONS_SQL, TOKENS_CTE


def test_approx_quantiles_lie_within_one_percent_of_the_exact_rank(spark, sf01):
    got = {(r.fifa_version, r.position): r for r in queries.approx_rating_quantiles(spark, sf01).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW player_seasons AS SELECT * FROM read_parquet('{sf01}/player_seasons.parquet')")
    rows = con.execute(f"""WITH {LATEST_CTE}, {TOKENS_CTE}
        SELECT l.fifa_version, t.position, list_sort(list(l.overall)) AS v
        FROM latest l JOIN tokens t USING (player_id, fifa_version)
        WHERE t.position IN ({POSITIONS_SQL}) GROUP BY 1, 2""").fetchall()
    assert set(got) == {(v, p) for v, p, _ in rows}
    for version, position, values in rows:
        n = len(values)
        row = got[(version, position)]
        assert row.n == n
        tol = max(1, math.floor(0.01 * n))
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            target = math.ceil(q * n)
            value = row[name]
            ranks = [i + 1 for i, x in enumerate(values) if x == value]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (version, position, name)
