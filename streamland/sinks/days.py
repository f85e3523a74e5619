"""Replacing whole days of a table partitioned by ``date``, safely.

Tables partitioned by another text column work alike: ``by`` names it, and its
values stand where this module speaks of days.

Spark replaces a partition by deleting its files and then moving the new ones
in, so a crash between the two would lose the day.  Here the new rows are
first written to a copy beside the table, and a journal names the days that
the copy stands for.  From then on readers take these days from the copy,
until the table's own partitions are rewritten and the journal closes the
replacement.  A stop at any point leaves every day exactly once: before the
journal's first entry as it was, after it as it is to be.  The next writer
finishes what a stopped one left.

A replacement must not run while other jobs write to the same days.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.sinks.files import input_bytes, path_exists, remove_own

FILE_BYTES = 128 << 20  # size of a day's files, about
JOURNAL_SCHEMA = "replacement string, date string, done boolean"
NO_DAY = ""  # stands for the partition of rows without a date

# Where a replacement can be stopped on purpose, to exercise recovery.
STOP_AFTER_COPY = "copy"
STOP_AFTER_JOURNAL = "journal"
STOP_BEFORE_CLOSING = "table"


def _work(table: str) -> str:
    parent, name = table.rstrip("/").rsplit("/", 1)
    return f"{parent}/_replaced_{name}"


def _day(by: str = "date") -> Column:
    return F.coalesce(by, F.lit(NO_DAY))


def unfinished(spark: SparkSession, table: str) -> dict[str, list[str]]:
    """The days of each replacement that was begun and not closed; at most a row a day reaches the driver."""
    journal = f"{_work(table)}/journal"
    if not path_exists(spark, journal):
        return {}
    entries = spark.read.schema(JOURNAL_SCHEMA).parquet(journal).groupBy("replacement").agg(
        F.bool_or("done").alias("done"), F.collect_set(F.when(~F.col("done"), F.col("date"))).alias("days"))
    return {row.replacement: row.days for row in entries.where("NOT done").collect()}


def read_days(spark: SparkSession, table: str, schema, by: str = "date") -> DataFrame:
    """The table, with the days of unfinished replacements taken from their copies."""
    rows = spark.read.schema(schema).parquet(table)
    for replacement, days in unfinished(spark, table).items():
        copy = spark.read.schema(schema).parquet(f"{_work(table)}/{replacement}")
        rows = rows.where(~_day(by).isin(days)).unionByName(copy)
    return rows


def _journal(spark: SparkSession, table: str, replacement: str, days: list[str], done: bool) -> None:
    entries = spark.createDataFrame([(replacement, day, done) for day in days], JOURNAL_SCHEMA)
    entries.coalesce(1).write.mode("append").parquet(f"{_work(table)}/journal")


def day_files(rows: DataFrame, by: str = "date") -> DataFrame:
    """``date, records, files, bytes`` of a table read from Parquet files."""
    per_file = (rows.select(F.col(by).alias("date"), "_metadata.file_path", "_metadata.file_size")
                .groupBy("date", "file_path").agg(F.count("*").alias("records"), F.first("file_size").alias("size")))
    return per_file.groupBy("date").agg(F.sum("records").alias("records"), F.count("*").alias("files"),
                                        F.sum("size").alias("bytes"))


def places_of_files(sizes: list[tuple[str, int]], cores: int) -> list[tuple[str, int, int]]:
    """``day, first, files`` for each of the ``sizes`` (day and bytes), and so the tasks that write them.

    A large day is written as files of about ``FILE_BYTES``, each by a task of
    its own from number ``first`` on.  Small days share a task as long as they
    come to no more than one file or a core's share.
    """
    share = min(FILE_BYTES, sum(size for _, size in sizes) / cores)
    places, task, filled = [], 0, 0
    for day, size in sizes:
        files = max(-(-size // FILE_BYTES), 1)
        if filled and filled + size > share:
            task, filled = task + 1, 0
        places.append((day, task, files))
        task, filled = task + files - 1, filled + size / files
    return places


def _days_of_copy(copy: DataFrame, by: str) -> list[tuple[str, int]]:
    """Each day of a copy with its share of the bytes; a row a day reaches the driver."""
    records = {row.day: row["count"] for row in copy.groupBy(_day(by).alias("day")).count().collect()}
    each = input_bytes(copy) / max(sum(records.values()), 1)
    return [(day, math.ceil(count * each)) for day, count in sorted(records.items())]


def _in_few_files(rows: DataFrame, sizes: list[tuple[str, int]], by: str) -> DataFrame:
    """``rows`` dealt so that each day is written as one file, or as files of about ``FILE_BYTES``.

    However much there is, no task gets more than one such file's worth of rows.
    """
    spark = rows.sparkSession
    if not sizes:
        return rows
    places = places_of_files(sizes, spark.sparkContext.defaultParallelism)
    _, last, files = places[-1]
    placed = F.broadcast(spark.createDataFrame(places, "_day string, _first int, _files int"))
    part = F.pmod(F.xxhash64(*[c for c in ("topic", "partition", "offset") if c in rows.columns] or rows.columns),
                  F.col("_files")).cast("int")
    return (rows.join(placed, _day(by) == F.col("_day")).withColumn("_task", F.col("_first") + part)
            .repartitionById(last + files, F.col("_task")).select(*rows.columns))


def _finish(spark: SparkSession, table: str, replacement: str, days: list[str], schema,
            stop_after: str | None = None, by: str = "date", sizes: list[tuple[str, int]] | None = None) -> None:
    copy = spark.read.schema(schema).parquet(f"{_work(table)}/{replacement}")
    sizes = _days_of_copy(copy, by) if sizes is None else sizes
    (_in_few_files(copy, sizes, by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(by).parquet(table))
    for day in set(days) - {day for day, _ in sizes}:  # days that lose all their rows
        copy.drop(by).limit(0).write.mode("overwrite").parquet(
            f"{table}/{by}={day or '__HIVE_DEFAULT_PARTITION__'}")
    if stop_after != STOP_BEFORE_CLOSING:
        _journal(spark, table, replacement, days, True)


def finish_replacements(spark: SparkSession, table: str, schema, by: str = "date") -> None:
    """Carry out what stopped jobs began; every job that writes to the table calls this first."""
    for replacement, days in unfinished(spark, table).items():
        _finish(spark, table, replacement, days, schema, by=by)


def replace_days(rows: DataFrame, table: str, schema, days: list[str] | None = None,
                 stop_after: str | None = None, by: str = "date") -> list[str]:
    """Let ``rows`` be all the rows of their days, and return these days.

    ``days`` names days to replace even if ``rows`` has nothing for them.  Other
    days keep their files.  ``rows`` may be computed from the table itself.
    Rows without a date are a day of their own, named ''.
    """
    spark, replacement = rows.sparkSession, uuid.uuid4().hex
    copy = f"{_work(table)}/{replacement}"
    rows.select(*schema.names).write.parquet(copy)  # gathered by day only once, on the way into the table
    if stop_after == STOP_AFTER_COPY:
        return []
    sizes = _days_of_copy(spark.read.schema(schema).parquet(copy), by)
    days = sorted({day for day, _ in sizes} | set(days or []))
    if days:
        _journal(spark, table, replacement, days, False)
        if stop_after == STOP_AFTER_JOURNAL:
            return days
        _finish(spark, table, replacement, days, schema, stop_after, by, sizes)
        if stop_after == STOP_BEFORE_CLOSING:
            return days
    remove_own(spark, copy)
    return days
