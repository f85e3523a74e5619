"""Readers for the service's tables.

Every table is Parquet under a data folder, one ``<name>.parquet`` per table.
The readers only declare the scan; Catalyst pushes filters and the column
list down into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from streamland.sinks.files import input_bytes

# The topic log as exported, one row per message (Kafka's column names).
LOG_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])

# Columns that identify one message of the log.
MESSAGE_ID = ["topic", "partition", "offset"]

# Bytes of Parquet files whose messages one task looks through for copies: a few hundred thousand short messages.
DEALT_BYTES = 8 << 20

# The consumer's offset ledger: one row per partition per begin or completion.
LEDGER_SCHEMA = StructType([
    StructField("app_name", StringType()),
    StructField("topic_name", StringType()),
    StructField("partition", IntegerType()),
    StructField("checkpoint_time", TimestampType()),
    StructField("start_offset", LongType()),
    StructField("end_offset", LongType()),
    StructField("completion_time", TimestampType()),
    StructField("seq", LongType()),
    StructField("batch_key", StringType()),
])
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# The batch lifecycle events of the streaming engine.
BATCH_EVENT_SCHEMA = StructType([
    StructField("app_name", StringType()),
    StructField("application_id", StringType()),
    StructField("master", StringType()),
    StructField("seq", LongType()),
    StructField("event_time", TimestampType()),
    StructField("batch_time", TimestampType()),
    StructField("status", StringType()),
    StructField("record_count", LongType()),
    StructField("sched_delay", LongType()),
    StructField("prcsg_delay", LongType()),
])
BATCH_EVENT_COLUMNS = [f.name for f in BATCH_EVENT_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the cluster's default parallelism.

    A table exported as one large file with few row groups scans in as many
    tasks as it has row groups, which would leave the decoding stage on one
    or two cores.  Such a scan is redistributed round-robin; a table already
    split into enough input partitions -- any table at scale -- is returned
    unchanged, with no extra shuffle.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.schema(LOG_SCHEMA).parquet(table_path(data_dir, "message_log")))


def read_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of device status messages, with the columns and types of the topic log."""
    log = read_table(spark, data_dir, "status_log")
    return log.select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields])


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(table_path(data_dir, "offset_ledger"))


def read_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "partition_bounds")


def read_batch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(BATCH_EVENT_SCHEMA).parquet(table_path(data_dir, "batch_events"))


def read_job_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_events")


def read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_routes")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "table_catalog")


def deal_messages(log: DataFrame) -> DataFrame:
    """``log`` dealt by message id, to more tasks the more there is to read.

    With a fixed number of tasks, each would need memory in proportion to the log.
    """
    tasks = -(-input_bytes(log) // DEALT_BYTES)
    if tasks > int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return log.repartition(tasks, *MESSAGE_ID)
    return log.repartition(*MESSAGE_ID)


def deal_by_size(rows: DataFrame, by: list[str], source: DataFrame | None = None) -> DataFrame:
    """``rows`` dealt by some columns, to more tasks the more there is to read, and to one a core at least.

    ``source`` is what the rows were found in, if they are no longer read from files themselves.
    """
    tasks = max(-(-input_bytes(source or rows) // DEALT_BYTES), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *by)


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message (topic, partition, offset) of any projection of the log.

    The export can hold the same log position more than once, and such rows
    are identical copies (the log guarantees it), so distinct rows of a
    projection that includes the message id are distinct messages.
    ``distinct`` plans a hash aggregate -- where keeping the first row per id
    would sort everything -- and the id is near-unique, so no task gets a hot
    group.  Copies are rare, so looking for them before the shuffle would only
    hold every row that a task reads in memory; they are dropped after it.
    """
    return deal_messages(log).distinct()
