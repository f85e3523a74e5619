"""Read-only jobs over the service's tables.

Each job takes a session and the folder holding the tables and returns the
result DataFrame; nothing is written.  The functions here only wire readers
to operators -- the work is in ``streamland.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.functions.payload import RECORD, of_fields
from streamland.operators import batch_metrics as BM
from streamland.operators import job_metrics as JM
from streamland.operators import log_profile as LP
from streamland.operators import offsets as OF
from streamland.operators import records as RC
from streamland.operators import routes as RT
from streamland.sources import log as LG
from streamland.sources import tables as T

# ---------------------------------------------------------------- the log


def message_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows as envelopes with text key and message."""
    return LG.message_envelope(T.read_log(spark, data_dir))


def topic_scan(spark: SparkSession, data_dir: str, topics: str = "readings_a,readings_b") -> DataFrame:
    """Messages of a comma-separated topic list from each partition's earliest retained offset."""
    return LG.topic_scan(T.read_log(spark, data_dir), T.read_bounds(spark, data_dir), LG.split_topics(topics))


def offset_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return LP.offset_bounds(T.read_log(spark, data_dir))


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return LP.batch_offset_ranges(T.read_log(spark, data_dir))


def partition_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return LP.partition_hourly_activity(T.read_log(spark, data_dir))


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return LP.log_offset_gaps(T.read_log(spark, data_dir))


def key_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return LP.key_activity(T.read_log(spark, data_dir))


def message_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return LP.message_size_profile(T.read_log(spark, data_dir))


def invalid_utf8_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return LP.invalid_utf8_messages(T.read_log(spark, data_dir))


def hot_keys_topk(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return LP.hot_keys_topk(T.read_log(spark, data_dir), k)


def producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    return LP.producer_retries(T.read_log(spark, data_dir))


def log_row_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return LP.log_row_duplicates(T.read_log(spark, data_dir))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return LP.partition_skew(T.read_log(spark, data_dir))


def key_partition_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return LP.key_partition_moves(T.read_log(spark, data_dir))


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return LP.distinct_keys_approx(T.read_log(spark, data_dir))


# --------------------------------------------------------- decoded records


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payload records of every distinct message whose value is a JSON object."""
    return RC.decode_records(T.read_log(spark, data_dir))


def _times(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    """Records with their event time alone: the other fields are never parsed."""
    return RC.decode_records(T.read_log(spark, data_dir), keep, of_fields(RECORD, "time"))


def daily_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.daily_record_counts(_times(spark, data_dir, []))


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.day_completeness(_times(spark, data_dir, ["timestamp"]))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.late_records(_times(spark, data_dir, ["timestamp"]))


def lateness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.lateness_histogram(_times(spark, data_dir, ["timestamp"]))


def payload_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.payload_value_stats(RC.decode_records(T.read_log(spark, data_dir), record=of_fields(RECORD, "time", "int", "bool")))


def field_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.field_null_profile(decode_records(spark, data_dir))


def quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.quarantine_trend(T.read_log(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.schema_drift(T.read_log(spark, data_dir))


# ------------------------------------------------------------- the ledger


def checkpoint_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return OF.checkpoint_latest(T.read_ledger(spark, data_dir))


def startup_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return OF.startup_offsets(T.read_ledger(spark, data_dir), T.read_bounds(spark, data_dir),
                              T.read_routes(spark, data_dir))


def expired_resume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return OF.expired_resume_report(startup_offsets(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return OF.consumer_lag(T.read_ledger(spark, data_dir), T.read_bounds(spark, data_dir),
                           T.read_routes(spark, data_dir), T.read_log(spark, data_dir))


def ledger_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    return OF.ledger_continuity(T.read_ledger(spark, data_dir))


def unfinished_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return OF.unfinished_batches(T.read_ledger(spark, data_dir))


def replayed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return OF.replayed_ranges(T.read_ledger(spark, data_dir))


def ledger_vs_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return OF.ledger_vs_log_counts(T.read_ledger(spark, data_dir), T.read_log(spark, data_dir))


def ledger_commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return OF.ledger_commit_latency(T.read_ledger(spark, data_dir))


def ledger_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return OF.ledger_daily_volume(T.read_ledger(spark, data_dir), T.read_log(spark, data_dir))


def idle_partition_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return OF.idle_partition_share(T.read_ledger(spark, data_dir))


# ------------------------------------------------------- batch metrics


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch metrics rows computed from the lifecycle events (not stored)."""
    return BM.build_batch_metrics(T.read_batch_events(spark, data_dir))


def suppress_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return BM.suppress_defaults(T.read_batch_events(spark, data_dir))


def daily_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return BM.daily_running_totals(T.read_batch_events(spark, data_dir))


def daily_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return BM.daily_batch_summary(batch_metrics(spark, data_dir))


def sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return BM.sla_breaches(batch_metrics(spark, data_dir), T.read_routes(spark, data_dir))


def backlog_episodes(spark: SparkSession, data_dir: str, threshold_ms: int = 1000) -> DataFrame:
    return BM.backlog_episodes(batch_metrics(spark, data_dir), threshold_ms)


def stale_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return BM.stale_batches(T.read_batch_events(spark, data_dir))


def hourly_app_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return BM.hourly_app_throughput(batch_metrics(spark, data_dir))


def delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return BM.delay_quantiles_approx(batch_metrics(spark, data_dir))


def processing_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return BM.processing_delay_model(batch_metrics(spark, data_dir))


def delay_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return BM.delay_anomaly_flags(batch_metrics(spark, data_dir))


def backlog_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog-clearing forecast for applications whose last batch is unfinished (still running)."""
    metrics = batch_metrics(spark, data_dir)
    last = metrics.groupBy("application_id").agg(F.max_by("status", "batch_time").alias("_last_status"))
    running = last.where(F.col("_last_status") != BM.COMPLETED).select("application_id")
    return BM.backlog_forecast(metrics.join(running, "application_id", "left_semi"))


# --------------------------------------------------------- job metrics


def job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job metrics rows computed from job and batch events (not stored)."""
    return JM.build_job_metrics(T.read_job_events(spark, data_dir), T.read_batch_events(spark, data_dir))


def snake_case_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return JM.snake_case_columns(T.read_job_events(spark, data_dir))


def job_slowest_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    return JM.job_slowest_topk(job_metrics(spark, data_dir))


def jobs_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return JM.jobs_per_batch(job_metrics(spark, data_dir))


def orphan_job_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    return JM.orphan_job_ends(T.read_job_events(spark, data_dir))


def failed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return JM.failed_jobs(T.read_table(spark, data_dir, "job_results"), job_metrics(spark, data_dir),
                          T.read_batch_events(spark, data_dir))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return JM.failure_causes(failed_jobs(spark, data_dir))


def running_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return JM.running_jobs(job_metrics(spark, data_dir), T.read_job_events(spark, data_dir))


def app_run_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return JM.app_run_inventory(T.read_batch_events(spark, data_dir), T.read_job_events(spark, data_dir))


def run_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return JM.run_downtime(app_run_inventory(spark, data_dir))


# ------------------------------------------------------------- routes


def route_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.route_validation(T.read_routes(spark, data_dir))


def propose_record_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """A record type for every topic, of readings and of device statuses alike."""
    return RC.propose_record_schema(T.read_log(spark, data_dir).unionByName(T.read_status_log(spark, data_dir)))
