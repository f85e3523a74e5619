"""Jobs that keep stored tables: metric tables, sparse merges, state replacement,
quarantine, catalog scans and route counts.

Every job that writes takes the folder to write under; the ``*_job``
functions pick a fresh folder under the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from streamland.functions.columns import day_key, utf8_text
from streamland.functions.payload import is_json_object
from streamland.operators import batch_metrics as BM
from streamland.operators import job_metrics as JM
from streamland.operators import records as RC
from streamland.operators.routes import route_records as _route_records
from streamland.operators.sparse import as_sparse, merge_sparse
from streamland.session import run_folder
from streamland.sinks import tables as S
from streamland.sinks.days import NO_DAY
from streamland.sinks.files import path_exists
from streamland.sources import tables as T


# A landed table that keeps each record's message identity.
LANDED_MESSAGE_SCHEMA = ("topic string, partition int, offset bigint, string string, time timestamp, int int, "
                         "bool boolean, date string")


class CatalogError(LookupError):
    """A logical table name, table or field the catalog cannot resolve."""


# ------------------------------------------------------------------ catalog


def table_scan(spark: SparkSession, data_dir: str, logical_name: str = "checkpoint") -> DataFrame:
    """Read a table by its logical name with exactly the catalog's columns, in order.

    Unknown names, missing tables and missing fields raise ``CatalogError``
    instead of returning an empty result.
    """
    entry = T.read_catalog(spark, data_dir).where(F.col("logical_name") == logical_name).limit(2).collect()
    if not entry:
        raise CatalogError(f"no catalog entry named {logical_name!r}")
    table, fields = entry[0]["table_name"], [f.strip() for f in entry[0]["fields"].split(",")]
    path = T.table_path(data_dir, table)
    if not path_exists(spark, path):
        raise CatalogError(f"catalog entry {logical_name!r} names missing table {table!r}")
    df = spark.read.parquet(path)
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise CatalogError(f"table {table!r} has no column(s) {missing}")
    return df.select(*[F.col(f"`{f}`") for f in fields])


# ------------------------------------------------------------ metric tables

BATCH_METRICS = "batch_metrics"
JOB_METRICS = "job_metrics"


def store_by_application(rows: DataFrame, path: str, columns: list[str]) -> None:
    """Write metric rows partitioned by application run, replacing only the runs present."""
    S.overwrite_partitions(rows.select(*columns), path, ["application_id"])


def read_stored(spark: SparkSession, path: str, columns: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*columns)


BATCH_METRICS_SCHEMA = ("batch_date string, app_name string, batch_time timestamp, status string, master string, "
                        "sched_delay bigint, prcsg_delay bigint, total_delay bigint, record_count bigint, "
                        "throughput bigint, tot_sched_delay_dly bigint, tot_prcsg_delay_dly bigint, "
                        "total_delay_dly bigint, tot_recs_prcsd_dly bigint, avg_throughput_dly bigint, "
                        "application_id string")
JOB_METRICS_SCHEMA = ("batch_date string, app_name string, job_id int, batch_time timestamp, master string, "
                      "job_info string, job_start_time timestamp, job_end_time timestamp, prcsg_time bigint, "
                      "application_id string")


def build_batch_metrics(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Fold lifecycle events into the stored batch metrics table and read it back.

    Running it again over more events recomputes the runs those events
    belong to and replaces just their partitions, updating rows in place.
    """
    path = f"{target}/{BATCH_METRICS}"
    store_by_application(BM.build_batch_metrics(T.read_batch_events(spark, data_dir)), path, BM.METRIC_COLUMNS)
    return read_stored(spark, path, BM.METRIC_COLUMNS, BATCH_METRICS_SCHEMA)


def build_job_metrics(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Pair job events into the stored job metrics table (snake-case columns) and read it back."""
    path = f"{target}/{JOB_METRICS}"
    rows = JM.build_job_metrics(T.read_job_events(spark, data_dir), T.read_batch_events(spark, data_dir))
    store_by_application(rows, path, JM.JOB_METRIC_COLUMNS)
    return read_stored(spark, path, JM.JOB_METRIC_COLUMNS, JOB_METRICS_SCHEMA)


# ------------------------------------------------------------- sparse store

SPARSE_KEY = ["app_name", "batch_time"]
SPARSE_VALUES = ["application_id", "master", "status", "record_count", "sched_delay", "prcsg_delay"]
SPARSE_PARTITIONS = ["app_name", "batch_date"]


def read_with_text_keys(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """A partitioned table whose partition values stay text, also where they look like numbers ('007')."""
    stored = spark.read.parquet(path).schema
    schema = StructType([StructField(f.name, StringType()) if f.name in keys else f for f in stored.fields])
    return spark.read.schema(schema).parquet(path)


def merge_into_store(spark: SparkSession, writes: DataFrame, store: str) -> None:
    """Apply partial batch-event writes to the stored table, keyed by (app_name, batch_time).

    Writes apply in (event_time, seq, application_id) order; -1 and null are
    omitted values that never erase an earlier one.  Only the (app, day)
    partitions the writes touch are read and rewritten; the merged rows are
    checkpointed first so the rewrite does not read what it replaces.
    """
    stamp = F.struct("event_time", "seq", "application_id")
    new = as_sparse(BM.clean_events(writes), SPARSE_KEY, SPARSE_VALUES, stamp)
    rows = new
    if path_exists(spark, store):
        touched = new.select("app_name", day_key("batch_time").alias("batch_date")).distinct()
        old = read_with_text_keys(spark, store, SPARSE_PARTITIONS).join(touched, SPARSE_PARTITIONS, "left_semi").drop("batch_date")
        rows = old.unionByName(new)
    merged = merge_sparse(rows, SPARSE_KEY, SPARSE_VALUES).withColumn("batch_date", day_key("batch_time"))
    S.overwrite_partitions(S.stable(merged), store, SPARSE_PARTITIONS)


def read_sparse_store(spark: SparkSession, store: str) -> DataFrame:
    return read_with_text_keys(spark, store, SPARSE_PARTITIONS).select(*SPARSE_KEY, *SPARSE_VALUES)


def sparse_upsert(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Merge every batch event as a sparse write into a stored table and read it back."""
    store = f"{target}/batch_state"
    merge_into_store(spark, T.read_batch_events(spark, data_dir), store)
    return read_sparse_store(spark, store)


# ------------------------------------------------------- state replacement


def replace_app_state(spark: SparkSession, state_path: str, new_rows: DataFrame) -> DataFrame:
    """Replace the rows of the apps in ``new_rows`` in a state table partitioned by app.

    Other apps' rows stay exactly as they were; running it twice gives the same
    table.  Returns the state table read back.
    """
    S.replace_app_rows(new_rows.select(*T.LEDGER_COLUMNS), state_path)
    return spark.read.schema(T.LEDGER_SCHEMA).parquet(state_path).select(*T.LEDGER_COLUMNS)


# ------------------------------------------------------------- quarantine


def reject_report(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Quarantine every message that cannot become a record, then count them.

    The quarantine table holds topic, partition, offset, message and reason,
    partitioned by reason; the result counts it per topic, partition and reason.
    """
    path = f"{target}/quarantine"
    rejects = RC.rejected_messages(T.read_log(spark, data_dir))
    rejects.write.mode("overwrite").partitionBy("reason").parquet(path)
    stored = spark.read.schema("topic string, partition int, offset bigint, message string, reason string") \
        .parquet(path)
    return RC.summarize_rejects(stored)


# ------------------------------------------------------------------ routes


def topic_counts(log: DataFrame) -> DataFrame:
    """Per topic: distinct messages and those whose value decodes to a record."""
    messages = T.distinct_messages(log.select(*T.MESSAGE_ID, is_json_object(utf8_text("value")).alias("kept")))
    return messages.groupBy("topic").agg(F.count("*").alias("messages"), F.count_if("kept").alias("landed"))


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each configured app would land from the log."""
    return _route_records(T.read_routes(spark, data_dir), topic_counts(T.read_log(spark, data_dir)))


# --------------------------------------------------------------- landed


def dedup_landed(spark: SparkSession, path: str) -> DataFrame:
    """Keep one row per landed message (topic, partition, offset) in a table partitioned by date.

    Copies of a message share its event day, so only days that hold copies
    are rewritten; the rows of those days are checkpointed before their
    partitions are replaced.  Returns the table read back.
    """
    table = spark.read.schema(LANDED_MESSAGE_SCHEMA).parquet(path)
    ident = ["topic", "partition", "offset"]
    day = F.coalesce("date", F.lit(NO_DAY))
    # A row a day.  A join on the day would gather each day's rows in one task.
    dup_days = [row.day for row in table.groupBy(day.alias("day"), *ident).count().where(F.col("count") > 1)
                .select("day").distinct().collect()]
    fixed = table.where(day.isin(dup_days)).dropDuplicates(ident)
    S.overwrite_partitions(S.stable(fixed).hint("rebalance", "date"), path, ["date"])
    return spark.read.schema(LANDED_MESSAGE_SCHEMA).parquet(path)


# ---------------------------------------------------- entry points with their own folder


def build_batch_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_batch_metrics(spark, data_dir, run_folder(spark, "build_batch_metrics"))


def build_job_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_job_metrics(spark, data_dir, run_folder(spark, "build_job_metrics"))


def sparse_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sparse_upsert(spark, data_dir, run_folder(spark, "sparse_upsert"))


def reject_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reject_report(spark, data_dir, run_folder(spark, "reject_report"))



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views by name), used by
# the tests to check the jobs above on the same data.

TABLE_SCAN_SQL = """
SELECT app_name, topic_name, "partition", checkpoint_time, start_offset, end_offset, completion_time
FROM offset_ledger
"""

SPARSE_UPSERT_SQL = """
WITH w AS (SELECT DISTINCT app_name, application_id, master, seq, event_time, batch_time, status,
                  nullif(record_count, -1) AS record_count, nullif(sched_delay, -1) AS sched_delay,
                  nullif(prcsg_delay, -1) AS prcsg_delay
           FROM batch_events)
SELECT app_name, batch_time,
       arg_max(application_id, (event_time, seq, application_id)) FILTER (WHERE application_id IS NOT NULL)
         AS application_id,
       arg_max(master, (event_time, seq, application_id)) FILTER (WHERE master IS NOT NULL) AS master,
       arg_max(status, (event_time, seq, application_id)) FILTER (WHERE status IS NOT NULL) AS status,
       arg_max(record_count, (event_time, seq, application_id)) FILTER (WHERE record_count IS NOT NULL)
         AS record_count,
       arg_max(sched_delay, (event_time, seq, application_id)) FILTER (WHERE sched_delay IS NOT NULL)
         AS sched_delay,
       arg_max(prcsg_delay, (event_time, seq, application_id)) FILTER (WHERE prcsg_delay IS NOT NULL)
         AS prcsg_delay
FROM w GROUP BY app_name, batch_time
"""
