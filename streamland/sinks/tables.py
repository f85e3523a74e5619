"""Writers and readers for the tables this library keeps.

* the landed table: Parquet partitioned by event day.  Beside the record's
  fields each row holds its message's topic, partition and offset and the key
  of the batch that wrote it, so the table can be compared with the log,
  repaired and widened.  Batches only ever append to it; what a batch wrote
  counts once the batch is completed in the ledger;
* whole days of it are replaced through ``sinks.days``;
* the offset ledger: append-only Parquet partitioned by app;
* keyed state tables rewritten one partition at a time.

Writers that rewrite partitions they also read first cut the lineage with
``checkpoint()`` into the session's shared checkpoint folder, so the new
files never depend on the ones being replaced.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from streamland.functions.payload import RECORD
from streamland.session import checkpoint_root
from streamland.sinks import days
from streamland.sinks.files import path_exists
from streamland.sources.tables import LEDGER_SCHEMA, LOG_SCHEMA, MESSAGE_ID

RECORDS = "records"
REJECTS = "rejects"
LEDGER = "ledger"
RECORD_TYPE = "record_type"

QUARANTINE_SCHEMA = StructType([LOG_SCHEMA[name] for name in MESSAGE_ID]
                               + [StructField(name, StringType()) for name in ("message", "reason", "batch_key")])

# The place of a record in its message, from 1, where a message held several; null where it is the message.
ITEM = StructField("item", IntegerType())


def stored_schema(record: StructType) -> StructType:
    """The landed table on disk: the message, the place in it, the batch that wrote it, the record and its day."""
    return StructType([LOG_SCHEMA[name] for name in MESSAGE_ID] + [ITEM, StructField("batch_key", StringType())]
                      + record.fields + [StructField("date", StringType())])


def landed_columns(record: StructType) -> list[str]:
    """The landed table as users see it."""
    return [*record.names, "date"]


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df``, replacing exactly the partitions it has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def append_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    df.write.mode("append").partitionBy(*partition_cols).parquet(path)


def record_type(spark: SparkSession, target: str, default: StructType = RECORD) -> StructType:
    """The record type of a landed table: as last widened, or else the one its landing job brings."""
    path = f"{target}/{RECORD_TYPE}"
    if not path_exists(spark, path):
        return default
    versions = spark.read.schema("version int, fields string").parquet(path)
    return StructType.fromJson(json.loads(versions.agg(F.max_by("fields", "version")).first()[0]))


def keep_record_type(spark: SparkSession, target: str, record: StructType) -> None:
    """Record that a table's rows have these fields from now on, for readers and later landings."""
    path = f"{target}/{RECORD_TYPE}"
    version = spark.read.parquet(path).count() + 1 if path_exists(spark, path) else 1
    spark.createDataFrame([(version, record.json())], "version int, fields string").coalesce(1) \
        .write.mode("append").parquet(path)


def write_records(records: DataFrame, target: str, record: StructType = RECORD) -> None:
    """Land typed records with their message and batch key.

    A rebalance on the day key lets AQE size the write tasks: rows of a day
    gather into few files, and a day holding most of the data is split over
    several tasks instead of one.
    """
    if ITEM.name not in records.columns:
        records = records.withColumn(ITEM.name, F.lit(None).cast(ITEM.dataType))
    rows = records.select(*stored_schema(record).names).hint("rebalance", "date")
    append_partitioned(rows, f"{target}/{RECORDS}", ["date"])


def write_rejects(rejects: DataFrame, target: str) -> None:
    """Quarantine messages that cannot become records, with their reason."""
    append_partitioned(rejects.select("topic", "partition", "offset", "message", "reason", "batch_key"),
                       f"{target}/{REJECTS}", ["batch_key"])


def append_ledger(rows: DataFrame, target: str) -> None:
    append_partitioned(rows, f"{target}/{LEDGER}", ["app_name"])


def of_finished_batches(table: DataFrame, target: str) -> DataFrame:
    """``table`` without the rows of batches that were begun and never completed.

    Only the keys of unfinished batches reach Spark's driver, one per crash.
    """
    batches = read_own_ledger(table.sparkSession, target).groupBy("batch_key").agg(
        F.count("completion_time").alias("completions"))
    unfinished = [row.batch_key for row in batches.where("completions = 0").collect()]
    return table.where(~F.col("batch_key").isin(unfinished)) if unfinished else table


def read_records(spark: SparkSession, target: str, record: StructType = RECORD) -> DataFrame:
    """The landed table with its stored columns; empty when nothing has landed.

    What an unfinished batch wrote does not count until the batch completes.
    """
    path, schema = f"{target}/{RECORDS}", stored_schema(record_type(spark, target, record))
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return of_finished_batches(days.read_days(spark, path, schema), target)


def read_stored(spark: SparkSession, target: str, record: StructType = RECORD) -> DataFrame:
    """All rows in the landed table's files, those of unfinished batches included, for jobs that rewrite them."""
    path, schema = f"{target}/{RECORDS}", stored_schema(record)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_landed(spark: SparkSession, target: str, record: StructType = RECORD) -> DataFrame:
    """The landed table as users see it: the record's fields and ``date``."""
    return read_records(spark, target, record).select(*landed_columns(record_type(spark, target, record)))


def read_rejects(spark: SparkSession, target: str) -> DataFrame:
    path = f"{target}/{REJECTS}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return of_finished_batches(days.read_days(spark, path, QUARANTINE_SCHEMA, "batch_key"), target)


def read_own_ledger(spark: SparkSession, target: str) -> DataFrame:
    """Ledger rows this library wrote under ``target``; empty when there are none."""
    path = f"{target}/{LEDGER}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def replace_app_rows(state: DataFrame, path: str) -> None:
    """Replace the rows of the apps present in ``state`` in a table partitioned by app.

    Other apps' partitions are not touched.  An app is replaced only when
    ``state`` has at least one row for it.
    """
    overwrite_partitions(state, path, ["app_name"])


def stable(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut by a reliable checkpoint in the shared folder.

    The rows are persisted while the checkpoint is written, so they are
    computed once, not once for the count and again for the checkpoint files.
    """
    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
