"""Jobs over the raw day-file rows (``shop_events``): cleaning steps, session
measures, conforming, checks and KPIs straight from the raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.jobs import AS_OF
from sessionlake.operators import accounts, cleaning, conform, lake, prices, quality, reports, restatement, sessions, shopping
from sessionlake.schemas import RAW_TABLE_COLUMNS, SESSION_COLUMNS
from sessionlake.sources import day_tables, outputs, workdir
from sessionlake.sources.tables import lake_events, shop_events, stored_sessions

TRANSFORM_DAY = "2025-04-07"


def rename_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with ``user_session`` named ``session_id``."""
    return cleaning.rename_session(shop_events(spark, tables_dir))


def cast_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw price text beside its double value."""
    raw = shop_events(spark, tables_dir)
    return raw.select(F.col("price"), cleaning.typed_price(raw).alias("price_value"))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw event time text beside its strictly parsed UTC instant."""
    raw = shop_events(spark, tables_dir)
    return raw.select(F.col("event_time"), cleaning.typed_event_time(raw).alias("event_ts"))


def filter_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with a session, a user and a parsable time."""
    raw = shop_events(spark, tables_dir)
    parsed = cleaning.rename_session(cleaning.parse_event_time(raw))
    return cleaning.filter_required_fields(parsed)


def filter_invalid_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows passing the purchase rule, price as a double."""
    return cleaning.filter_invalid_purchases(cleaning.cast_price(shop_events(spark, tables_dir)))


def filter_future_events(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Raw rows stamped at or before ``as_of``, time parsed."""
    parsed = cleaning.parse_event_time(shop_events(spark, tables_dir))
    return cleaning.filter_future_events(parsed, as_of)


def clean_events(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The clean events of every file day."""
    return cleaning.clean_events(shop_events(spark, tables_dir), as_of)


def rejected_rows(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, out_root: str | None = None) -> DataFrame:
    """Every raw row cleaning removes, with the first rule it breaks.

    With ``out_root`` they are written there beside the clean events, as by a
    transform; otherwise only they are written. They are read back from this
    run's own rows.
    """
    root = out_root or workdir.fresh_dir(spark, "events")
    classified = outputs.classify_events(shop_events(spark, tables_dir), as_of)
    if out_root is None:
        classified = classified.where(F.col("status") == outputs.REJECTED)
    written = day_tables.read_load(spark, root, outputs.replace_events(classified, root), outputs.EVENTS_SCHEMA)
    return outputs.rejected_rows(written).select(*RAW_TABLE_COLUMNS, "reason")


def derive_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw time text, its lenient UTC instant and UTC day."""
    return lake.derive_event_date(shop_events(spark, tables_dir))


def scan_typed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row typed as the bulk export reader types it."""
    return lake.typed_events(shop_events(spark, tables_dir)).select(*RAW_TABLE_COLUMNS)


def _measures(spark: SparkSession, tables_dir: str, as_of: str, *columns: str) -> DataFrame:
    """Session measures of every file day from one parse per raw row."""
    measures = sessions.raw_session_measures(shop_events(spark, tables_dir), as_of)
    return measures.select("file_date", "session_id", "user_id", *columns)


def session_event_count(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Clean events per (file day, session, user), repeats counted."""
    return _measures(spark, tables_dir, as_of, "event_count")


def session_purchase_count(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Exact ``purchase`` events per (file day, session, user)."""
    return _measures(spark, tables_dir, as_of, "purchase_count")


def session_revenue(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Summed purchase prices per (file day, session, user)."""
    return _measures(spark, tables_dir, as_of, "total_revenue")


def session_bounds(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """First and last clean event time per (file day, session, user)."""
    return _measures(spark, tables_dir, as_of, "session_start", "session_end")


def session_stats(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The twelve-column session table of every file day, one aggregation."""
    return sessions.raw_session_stats(shop_events(spark, tables_dir), as_of)


def session_audit_columns(
    spark: SparkSession, tables_dir: str, day: str = TRANSFORM_DAY, as_of: str = AS_OF
) -> DataFrame:
    """One day's session groups with the batch audit columns added."""
    raw = shop_events(spark, tables_dir).where(F.col("file_date") == F.lit(day))
    measured = sessions.session_derived_columns(sessions.raw_session_measures(raw, as_of, day_key=None))
    return sessions.session_audit_columns(measured, as_of, etl_date=day).select(*SESSION_COLUMNS)


def conform_session_schema(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every file day's session rows in warehouse types."""
    return conform.conform_session_schema(session_stats(spark, tables_dir, as_of), as_of)


def column_constraint_check(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Warehouse column rule violations of every file day's session rows."""
    return quality.column_constraint_violations(session_stats(spark, tables_dir, as_of), as_of)


def primary_key_check(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Keys of the new session rows repeated in the batch or already stored."""
    batch = conform_session_schema(spark, tables_dir, as_of)
    days = shop_events(spark, tables_dir).select("file_date").where("file_date is not null").distinct().collect()
    return quality.primary_key_violations(batch, stored_sessions(spark, tables_dir), [r["file_date"] for r in days])


def daily_summary_from_events(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Daily KPIs per file day, straight from the raw rows."""
    return reports.daily_summary(conform_session_schema(spark, tables_dir, as_of))


def stage_row_counts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Raw, clean and session rows per file day from one read of the rows."""
    return quality.stage_row_counts(shop_events(spark, tables_dir), as_of)


def drop_rate_check(
    spark: SparkSession, tables_dir: str, as_of: str = AS_OF, threshold: float = quality.DROP_RATE_WARN_THRESHOLD
) -> DataFrame:
    """Per file day drop rate, warning (never failing) above ``threshold``.

    The per-day report is computed once and kept as a small local table
    (one row per day) so the warnings and the result agree.
    """
    report = quality.drop_rate_report(stage_row_counts(spark, tables_dir, as_of), threshold)
    rows = report.collect()
    local = spark.createDataFrame(rows, report.schema)
    quality.warn_high_drop_rates(local)
    return local


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered one or more days after their event day, per file day."""
    return quality.late_arrivals(shop_events(spark, tables_dir))


def repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeated within a file or re-sent from the previous day's file."""
    return quality.repeated_deliveries(shop_events(spark, tables_dir))


def kpi_restatement(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Daily figures by true event day, lines sent again counted once, beside those first reported."""
    return restatement.kpi_restatement(shop_events(spark, tables_dir), as_of)


def category_funnel(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per category, how many visits went from viewing to the cart and on to a purchase."""
    return shopping.category_funnel(clean_events(spark, tables_dir, as_of))


def bought_together(spark: SparkSession, tables_dir: str, k: int = 10, as_of: str = AS_OF) -> DataFrame:
    """For each product, the ``k`` others that most of the same users bought."""
    return shopping.bought_together(clean_events(spark, tables_dir, as_of), k)


def inactivity_sessions(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Sessions by pauses of half an hour in each user's activity, over all file days."""
    return accounts.inactivity_sessions(shop_events(spark, tables_dir), as_of)


def linked_users(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every user with the group of accounts that share session ids with theirs."""
    return accounts.linked_users(clean_events(spark, tables_dir, as_of))


def price_history(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every product's prices as periods, from the lake and all day files."""
    columns = [F.col("product_id").cast("string").alias("product_id"), "event_time", "price"]
    delivered = lake.typed_events(shop_events(spark, tables_dir)).select(*columns)
    return prices.price_history(lake_events(spark, tables_dir).select(*columns).union(delivered), as_of)
