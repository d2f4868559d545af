"""Keep per-day session rows current while raw day files keep arriving.

Day files ``events_<day>.csv`` land in an input folder in any order, whole or
in parts. A Structured Streaming file source picks up new files. For the days
a micro-batch holds, the session rows are rolled up again from all their files
in the folder and swapped into the output table, so parts that come later add
to a day and never replace it.

Progress lives in the query's checkpoint: after a stop or crash the query
resumes with the first unfinished batch, and a batch that is run again writes
the same days from the same files. Delivered files must stay in the folder
for as long as parts of their day can still arrive.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionlake.functions.times import as_instant
from sessionlake.operators.cleaning import clean_events
from sessionlake.operators.sessions import session_stats
from sessionlake.sources.csv_files import DAY_FILE_PATTERN, day_file_name, read_raw_csv
from sessionlake.sources.outputs import read_sessions, replace_sessions


# How Spark describes files; their content is only read where it is asked for.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def day_file_stream(spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the day files that arrive under ``input_dir``: their path and ``file_date``.

    Only names are read here, so files can differ in their columns' order.
    """
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv*")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(input_dir).select("path", F.regexp_extract("path", DAY_FILE_PATTERN, 1).alias("file_date"))


def start_file_stream(
    spark: SparkSession,
    input_dir: str,
    checkpoint_dir: str,
    keep: Callable[[DataFrame, list[str]], None],
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Call ``keep`` with all raw rows of the days whose files arrive, and with these days.

    It must replace what it kept of these days before. With ``available_now`` the
    stream stops when idle.
    """

    def keep_days(batch: DataFrame, batch_id: int) -> None:
        days = [row["file_date"] for row in batch.select("file_date").distinct().collect() if row["file_date"]]
        if days:
            keep(read_raw_csv(batch.sparkSession, [f"{input_dir}/{day_file_name(day)}" for day in days]), days)

    writer = (
        day_file_stream(spark, input_dir, max_files_per_trigger)
        .writeStream.foreachBatch(keep_days)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_session_stream(
    spark: SparkSession,
    input_dir: str,
    output_root: str,
    checkpoint_dir: str,
    as_of: str | datetime,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming rollup; with ``available_now`` it stops when idle."""
    as_of = as_instant(as_of)

    def keep(raw: DataFrame, days: list[str]) -> None:
        replace_sessions(session_stats(clean_events(raw, as_of), as_of), output_root, days)

    return start_file_stream(spark, input_dir, checkpoint_dir, keep, available_now, max_files_per_trigger)


def run_until_caught_up(
    spark: SparkSession, input_dir: str, output_root: str, checkpoint_dir: str, as_of: str | datetime
) -> DataFrame:
    """Process every file present now, then return the per-day session rows."""
    query = start_session_stream(spark, input_dir, output_root, checkpoint_dir, as_of, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_sessions(spark, output_root)
