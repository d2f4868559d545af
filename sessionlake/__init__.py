"""sessionlake: daily clickstream session analytics on Spark.

Raw online-shop behaviour events (views, carts, purchases) arrive as day
files. The library lands them in a date-partitioned Parquet lake, slices out
any day (falling back to the nearest available one), cleans the events, rolls
them up into sessions, checks data quality and load counts, publishes the
sessions to a warehouse table and answers daily KPI questions.

Everything is a ``DataFrame -> DataFrame`` operator or a Spark job that writes
partitioned Parquet; nothing collects event or session rows to the driver.

Subpackages:

- ``functions``: column expressions (strict and lenient time parsing, price
  reading, exact rounding, time-zone independent conversions).
- ``sources``: readers and writers (day CSV files, the lake, run outputs,
  the warehouse table).
- ``operators``: cleaning, session rollup, conforming, reports and checks.
- ``plans``: composed jobs (day transform, backfill, warehouse loads, the
  daily run).
- ``streaming``: the file-stream version of the backfill.
- ``jobs``: ready-made entry points taking ``(spark, tables_dir)``.
"""

__all__ = ["schemas"]
