"""The landing pipeline and the metric folds, one stage at a time.

The bigger jobs compose these stages; here each stage runs on its own over
the stored tables, so its result can be inspected and tested alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.functions.columns import day_key, utf8_text
from streamland.functions.payload import RECORD, is_json_object, of_fields
from streamland.operators import batch_metrics as BM
from streamland.operators import job_metrics as JM
from streamland.operators import offsets as OF
from streamland.operators import records as RC
from streamland.plans import landing as L
from streamland.session import run_folder
from streamland.sinks import tables as S
from streamland.sources import log as LG
from streamland.sources import tables as T

# ----------------------------------------------------------------- ingest


def payload_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message body of every log row, one output row per input row."""
    return LG.message_envelope(T.read_log(spark, data_dir)).select("message")


def drop_undecodable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes of the distinct messages whose body can become a record; the rest are rejects."""
    envelopes = T.read_log(spark, data_dir).select(*T.MESSAGE_ID, utf8_text("value").alias("message"))
    return T.distinct_messages(envelopes.where(is_json_object("message")))


def date_partition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded record's event time and its UTC day key 'yyyyMMdd' (null without a time)."""
    records = RC.decode_records(T.read_log(spark, data_dir), record=of_fields(RECORD, "time"))
    return records.select(*T.MESSAGE_ID, "time", day_key("time").alias("date"))


def partitioned_append(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append decoded records to a table partitioned by ``date``, keeping existing rows.

    Plain append, with no de-duplication across runs: the ledger-driven
    landing jobs are what make repeated runs idempotent.
    """
    target = target or run_folder(spark, "partitioned_append")
    route = L.load_route(spark, data_dir, "lander_a")
    records = RC.decode_records(L.app_messages(spark, data_dir, route))
    rows = records.withColumn("date", day_key("time")).select("string", "time", "int", "bool", "date")
    rows.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(f"{target}/records")
    return spark.read.schema("string string, time timestamp, int int, bool boolean, date string") \
        .parquet(f"{target}/records")


# ------------------------------------------------------------------ ledger


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, topic and partition in the ledger: end offset if its last batch completed, else start."""
    return OF.resume_offsets(T.read_ledger(spark, data_dir))


def _landing_ledger(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    target = run_folder(spark, job)
    L.land_topic_batch(spark, data_dir, "lander_a", target)
    return S.read_own_ledger(spark, target)


def checkpoint_begin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The begin rows a landing run writes before its data: one per partition, no completion time."""
    return _landing_ledger(spark, data_dir, "checkpoint_begin").where(F.col("completion_time").isNull())


def checkpoint_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The completion rows a landing run writes after its data, with a later seq."""
    return _landing_ledger(spark, data_dir, "checkpoint_complete").where(F.col("completion_time").isNotNull())


def resume_ingest(spark: SparkSession, data_dir: str, app: str = "lander_c") -> DataFrame:
    """Restart after a crash between the data write and the completion row.

    The first run stops after writing its data.  What it wrote does not count;
    the restart reads the unfinished batch's messages again and continues.
    Every message lands once.
    """
    target = run_folder(spark, "resume_ingest")
    L.restart_landing(spark, data_dir, app, True, target, stop_after=L.STOP_AFTER_DATA)
    return L.restart_landing(spark, data_dir, app, True, target)


# ------------------------------------------------------------ batch metrics


def batch_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per batch folded from its SUBMITTED, STARTED and COMPLETED events."""
    folded = BM.fold_batches(BM.clean_events(T.read_batch_events(spark, data_dir)))
    return folded.select("application_id", "batch_time", "batch_date", "app_name", "master", "status",
                         "record_count", "sched_delay", "prcsg_delay")


def batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total delay and records per millisecond of each completed batch."""
    folded = BM.fold_batches(BM.clean_events(T.read_batch_events(spark, data_dir)))
    return (folded.where(F.col("status") == BM.COMPLETED)
            .select("application_id", "batch_time", "record_count", "total_delay", "throughput"))


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the four running totals of its application run."""
    totals = BM.batch_totals(BM.clean_events(T.read_batch_events(spark, data_dir)), ["application_id"])
    return totals.select("application_id", "batch_time", "tot_sched_delay_dly", "tot_prcsg_delay_dly",
                         "total_delay_dly", "tot_recs_prcsd_dly")


def running_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, cumulative records over cumulative total delay (a ratio of sums)."""
    totals = BM.batch_totals(BM.clean_events(T.read_batch_events(spark, data_dir)), ["application_id"])
    return totals.select("application_id", "batch_time", "tot_recs_prcsd_dly", "total_delay_dly",
                         "avg_throughput_dly")


# -------------------------------------------------------------- job metrics


def _job_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return JM.job_starts(JM.clean_job_events(T.read_job_events(spark, data_dir)))


def job_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job starts paired with their ends; a running job has no end and no duration."""
    jobs = JM.clean_job_events(T.read_job_events(spark, data_dir))
    paired = JM.job_starts(jobs).join(JM.job_ends(jobs), JM.JOB_KEY, "left")
    return paired.select(*JM.JOB_KEY, "job_start_time", "job_end_time",
                         (F.unix_millis("job_end_time") - F.unix_millis("job_start_time")).alias("prcsg_time"))


def job_batch_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job with the batch that most recently started at or before it."""
    placed = JM.batch_for_jobs(_job_starts(spark, data_dir), T.read_batch_events(spark, data_dir))
    return placed.select(*JM.JOB_KEY, "job_start_time", "batch_time", day_key("batch_time").alias("batch_date"))


def job_info_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's label: its first stage name, or the previous job's label when it has none."""
    labelled = JM.inherit_labels(_job_starts(spark, data_dir))
    return labelled.select(*JM.JOB_KEY, "job_start_time", "job_info")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views by name), used by
# the tests to check the stages above on the same data.

RESUME_OFFSETS_SQL = """
WITH d AS (SELECT DISTINCT * FROM offset_ledger),
l AS (SELECT *, row_number() OVER (PARTITION BY app_name, topic_name, "partition" ORDER BY seq DESC) AS rn FROM d)
SELECT app_name, topic_name AS topic, "partition",
       CASE WHEN completion_time IS NULL THEN start_offset ELSE end_offset END AS resume_offset
FROM l WHERE rn = 1
"""

JOB_DURATIONS_SQL = """
WITH j AS (SELECT DISTINCT ON (applicationId, jobID, kind) * FROM job_events)
SELECT s.applicationId AS application_id, s.jobID AS job_id, s.eventTime AS job_start_time,
       e.eventTime AS job_end_time, epoch_us(e.eventTime) // 1000 - epoch_us(s.eventTime) // 1000 AS prcsg_time
FROM j s LEFT JOIN j e ON e.applicationId = s.applicationId AND e.jobID = s.jobID AND e.kind = 'JobEnd'
WHERE s.kind = 'JobStart'
"""
