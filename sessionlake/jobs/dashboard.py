"""The dashboard's statements, as SQL text over the warehouse's views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One statement for each panel; all of them read the view ``daily_summary``.
STATEMENTS = {
    "sessions": "SELECT etl_date, total_sessions FROM daily_summary ORDER BY etl_date",
    "conversion_rate": "SELECT etl_date, conversion_rate_pct FROM daily_summary ORDER BY etl_date",
    "revenue": "SELECT etl_date, total_revenue FROM daily_summary ORDER BY etl_date",
    "unique_users": "SELECT etl_date, unique_users FROM daily_summary ORDER BY etl_date",
    "recent_days": """
        SELECT etl_date, total_sessions, unique_users, total_purchases, total_revenue, conversion_rate_pct
        FROM daily_summary ORDER BY etl_date DESC LIMIT 7""",
}
COLUMNS = ["total_sessions", "unique_users", "total_purchases", "total_revenue", "conversion_rate_pct"]


def dashboard_sql(spark: SparkSession) -> DataFrame:
    """The answers to all statements under each other, columns a panel doesn't select being NULL.

    Needs the views that ``sources.warehouse.create_views`` makes.
    """
    panels = [spark.sql(statement).withColumn("panel", F.lit(panel)) for panel, statement in STATEMENTS.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), panels)
    return together.select("panel", "etl_date", *COLUMNS)
