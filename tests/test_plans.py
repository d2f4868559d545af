"""Plan checks: pruning, pushdown, join strategy and no Python in the plans."""

import re

import pytest

from sessionlake.jobs import events, lake, warehouse
from tests.test_against_sql import CASES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\]]*?>)(?:\n|$|,)", plan)


def test_distinct_counts_read_only_the_needed_columns(spark, tables):
    schemas = _read_schemas(_plan(warehouse.daily_distinct_counts(spark, tables)))
    assert schemas and all(set(re.findall(r"(\w+):", s)) <= {"session_id", "user_id", "etl_date"} for s in schemas)


def test_warehouse_day_filter_reaches_the_scan(spark, tables):
    plan = _plan(warehouse.scan_warehouse(spark, tables))
    assert "PushedFilters: [IsNotNull(etl_date), EqualTo(etl_date,2025-04-07)]" in plan


def test_lake_day_filter_reaches_the_scan(spark, tables):
    plan = _plan(lake.scan_lake_day(spark, tables))
    assert "EqualTo(date,2025-03-17)" in plan


def test_day_map_is_broadcast_to_the_lake_scan(spark, tables):
    plan = _plan(lake.slice_days_for_runs(spark, tables))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_session_rollup_aggregates_before_its_shuffle(spark, tables):
    plan = _plan(events.session_stats(spark, tables))
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning(file_date")


@pytest.mark.parametrize("name", sorted(set(CASES) - {"rejected_rows", "transform_day", "backfill_days",
                                                      "write_clean_events", "write_session_stats",
                                                      "write_event_lake", "bulk_ingest_lake", "slice_day",
                                                      "drop_rate_check"}))
def test_no_python_in_the_plan(spark, tables, name):
    job, _ = CASES[name]
    plan = _plan(job(spark, tables))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan
