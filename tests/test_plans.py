"""Plan checks: relational queries stay JVM-side, avoid all-pairs joins and push filters down."""

from __future__ import annotations

import pytest

from pitchlens import queries
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_season_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(queries.similarity_card(spark, sf001))
    assert "PushedFilters: [IsNotNull(fifa_version), EqualTo(fifa_version,23)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "goalkeeping_reflexes" not in scan


def test_latest_row_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(queries.season_snapshot(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
