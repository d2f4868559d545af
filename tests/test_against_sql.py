"""Each job against its reference SQL over the shipped tables.

The SQL runs in DuckDB over the same Parquet tables; results are compared
as multisets (as lists where the job promises an order).
"""

import os

import pytest

from sessionlake.jobs import events, lake, runs, warehouse
from sessionlake.jobs import reference_sql as sql
from tests.compare import differences, duckdb_rows

CASES = {
    "rename_session": (events.rename_session, sql.RENAMED_SESSION_ROWS),
    "cast_price": (events.cast_price, sql.PRICE_VALUES),
    "parse_event_time": (events.parse_event_time, sql.STRICT_EVENT_TIMES),
    "derive_event_date": (events.derive_event_date, sql.LENIENT_EVENT_DAYS),
    "filter_required_fields": (events.filter_required_fields, sql.ROWS_WITH_REQUIRED_FIELDS),
    "filter_invalid_purchases": (events.filter_invalid_purchases, sql.ROWS_PASSING_PURCHASE_RULE),
    "filter_future_events": (events.filter_future_events, sql.ROWS_NOT_IN_FUTURE),
    "clean_events": (events.clean_events, sql.CLEAN_EVENT_ROWS),
    "rejected_rows": (events.rejected_rows, sql.REJECTED_EVENT_ROWS),
    "scan_typed_csv": (events.scan_typed_csv, sql.TYPED_EVENT_ROWS),
    "session_event_count": (events.session_event_count, sql.SESSION_EVENT_COUNTS),
    "session_purchase_count": (events.session_purchase_count, sql.SESSION_PURCHASE_COUNTS),
    "session_revenue": (events.session_revenue, sql.SESSION_REVENUES),
    "session_bounds": (events.session_bounds, sql.SESSION_BOUNDS),
    "session_stats": (events.session_stats, sql.SESSION_ROWS),
    "session_audit_columns": (events.session_audit_columns, sql.SESSION_ROWS_OF_DAY),
    "conform_session_schema": (events.conform_session_schema, sql.CONFORMED_SESSION_ROWS),
    "column_constraint_check": (events.column_constraint_check, sql.COLUMN_RULE_VIOLATIONS),
    "primary_key_check": (events.primary_key_check, sql.KEY_VIOLATIONS),
    "daily_summary_from_events": (events.daily_summary_from_events, sql.SUMMARY_FROM_EVENTS),
    "stage_row_counts": (events.stage_row_counts, sql.STAGE_ROW_COUNTS),
    "drop_rate_check": (events.drop_rate_check, sql.DROP_RATES),
    "daily_distinct_counts": (warehouse.daily_distinct_counts, sql.DAILY_DISTINCT_COUNTS),
    "daily_totals": (warehouse.daily_totals, sql.DAILY_TOTALS),
    "daily_conversion_rate": (warehouse.daily_conversion_rate, sql.DAILY_CONVERSION_RATES),
    "daily_summary": (warehouse.daily_summary, sql.DAILY_SUMMARY),
    "series_sessions": (warehouse.series_sessions, sql.SERIES_SESSIONS),
    "series_conversion_rate": (warehouse.series_conversion_rate, sql.SERIES_CONVERSION_RATE),
    "series_revenue": (warehouse.series_revenue, sql.SERIES_REVENUE),
    "series_unique_users": (warehouse.series_unique_users, sql.SERIES_UNIQUE_USERS),
    "recent_days_summary": (warehouse.recent_days_summary, sql.RECENT_DAYS_SUMMARY),
    "summary_preview": (warehouse.summary_preview, sql.SUMMARY_PREVIEW),
    "sessions_for_day": (warehouse.sessions_for_day, sql.SESSIONS_FOR_DAY),
    "scan_warehouse": (warehouse.scan_warehouse, sql.WAREHOUSE_DAY),
    "session_derived_columns": (warehouse.session_derived_columns, sql.DERIVED_SESSION_COLUMNS),
    "load_reconciliation": (warehouse.load_reconciliation, sql.LOAD_RECONCILIATION),
    "validate_run_dates": (warehouse.validate_run_dates, sql.RUN_DATE_CHECKS),
    "lake_profile": (lake.lake_profile, sql.LAKE_PROFILE),
    "list_lake_dates": (lake.list_lake_dates, sql.LAKE_DATES),
    "scan_lake_day": (lake.scan_lake_day, sql.LAKE_DAY),
    "rebase_event_date": (lake.rebase_event_date, sql.REBASED_LAKE_DAY),
    "nearest_lake_date": (lake.nearest_lake_date, sql.NEAREST_LAKE_DAYS),
    "slice_day": (lake.slice_day, sql.DAY_SLICE),
    "slice_days_for_runs": (lake.slice_days_for_runs, sql.SLICES_FOR_RUNS),
    "bulk_ingest_lake": (lake.bulk_ingest_lake, sql.BULK_INGEST_PROFILE),
    "write_event_lake": (lake.write_event_lake, sql.TYPED_LAKE_ROWS),
    "write_clean_events": (runs.write_clean_events, sql.CLEAN_EVENTS_OF_DAY),
    "write_session_stats": (runs.write_session_stats, sql.SESSION_ROWS_OF_DAY),
    "transform_day": (runs.transform_day, sql.SESSION_ROWS_OF_DAY),
    "backfill_days": (runs.backfill_days, sql.SESSION_ROWS),
    "late_arrivals": (events.late_arrivals, sql.LATE_ARRIVALS),
    "repeated_deliveries": (events.repeated_deliveries, sql.REPEATED_DELIVERIES),
    "kpi_restatement": (events.kpi_restatement, sql.KPI_RESTATEMENT),
    "category_funnel": (events.category_funnel, sql.CATEGORY_FUNNEL),
    "bought_together": (events.bought_together, sql.BOUGHT_TOGETHER),
    "inactivity_sessions": (events.inactivity_sessions, sql.INACTIVITY_SESSIONS),
    "linked_users": (events.linked_users, sql.LINKED_USERS),
    "price_history": (events.price_history, sql.PRICE_HISTORY),
    "user_retention": (warehouse.user_retention, sql.USER_RETENTION),
}

ORDERED = {
    "daily_summary",
    "daily_summary_from_events",
    "series_sessions",
    "series_conversion_rate",
    "series_revenue",
    "series_unique_users",
    "recent_days_summary",
    "summary_preview",
    "sessions_for_day",
    "list_lake_dates",
}


def _check(spark, tables_dir, name):
    job, query = CASES[name]
    df = job(spark, tables_dir)
    names, rows = duckdb_rows(tables_dir, query)
    problems = differences(df.collect(), df.columns, rows, names, name in ORDERED)
    assert not problems, problems


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables, name):
    _check(spark, tables, name)


ODD_CASES = sorted(set(CASES) - {"backfill_days", "write_event_lake", "bulk_ingest_lake"})


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    _check(spark, odd, name)


def test_approximate_distinct_counts_within_five_percent(spark, tables):
    exact = {r["etl_date"]: r for r in warehouse.daily_distinct_counts(spark, tables).collect()}
    approx = {r["etl_date"]: r for r in warehouse.approx_daily_distinct_counts(spark, tables).collect()}
    assert set(exact) == set(approx)
    for day, row in exact.items():
        for column in ("total_sessions", "unique_users"):
            assert abs(approx[day][column] - row[column]) <= 0.05 * row[column]


def test_export_day_csv_reads_back_the_lake_day(spark, tables):
    back = {tuple(r) for r in lake.export_day_csv(spark, tables).collect()}
    day = lake.scan_lake_day(spark, tables).collect()
    assert len(lake.export_day_csv(spark, tables).collect()) == len(day)
    for row in day:
        price = None if row["price"] is None else row["price"]
        match = [b for b in back if b[8] == row["user_session"] and b[2] == str(row["product_id"])]
        assert match, row
        assert any((b[6] is None and price is None) or (b[6] is not None and float(b[6]) == price) for b in match)


def test_approximate_counts_on_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    test_approximate_distinct_counts_within_five_percent(spark, odd)


def test_bulk_ingest_rerun_replaces_instead_of_adding(spark, tables, tmp_path):
    root = str(tmp_path / "lake")
    first = sorted((tuple(r) for r in lake.bulk_ingest_lake(spark, tables, lake_root=root).collect()), key=str)
    again = sorted((tuple(r) for r in lake.bulk_ingest_lake(spark, tables, lake_root=root).collect()), key=str)
    assert first == again
