"""Reference SQL of the report jobs, by job name.

Each statement states in plain SQL (DuckDB dialect, tables registered as
views under their own names) what the job of the same name in
``streamland.plans.reports`` returns.  The tests run both and compare rows.
"""

from streamland.operators import batch_metrics as BM
from streamland.operators import job_metrics as JM
from streamland.operators import log_profile as LP
from streamland.operators import offsets as OF
from streamland.operators import routes as RT
from streamland.plans import tables as TB
from streamland.sources import log as LG

REFERENCE_SQL = {
    "offset_bounds": LP.OFFSET_BOUNDS_SQL,
    "batch_offset_ranges": LP.BATCH_OFFSET_RANGES_SQL,
    "partition_hourly_activity": LP.PARTITION_HOURLY_ACTIVITY_SQL,
    "log_offset_gaps": LP.LOG_OFFSET_GAPS_SQL,
    "message_size_profile": LP.MESSAGE_SIZE_PROFILE_SQL,
    "log_row_duplicates": LP.LOG_ROW_DUPLICATES_SQL,
    "partition_skew": LP.PARTITION_SKEW_SQL,
    "invalid_utf8_messages": LP.INVALID_UTF8_MESSAGES_SQL,
    "topic_scan": LG.TOPIC_SCAN_SQL,
    "checkpoint_latest": OF.CHECKPOINT_LATEST_SQL,
    "startup_offsets": OF.STARTUP_OFFSETS_SQL,
    "expired_resume_report": OF.EXPIRED_RESUME_REPORT_SQL,
    "consumer_lag": OF.CONSUMER_LAG_SQL,
    "ledger_continuity": OF.LEDGER_CONTINUITY_SQL,
    "unfinished_batches": OF.UNFINISHED_BATCHES_SQL,
    "replayed_ranges": OF.REPLAYED_RANGES_SQL,
    "ledger_vs_log_counts": OF.LEDGER_VS_LOG_COUNTS_SQL,
    "ledger_commit_latency": OF.LEDGER_COMMIT_LATENCY_SQL,
    "idle_partition_share": OF.IDLE_PARTITION_SHARE_SQL,
    "ledger_daily_volume": OF.LEDGER_DAILY_VOLUME_SQL,
    "batch_metrics": BM.BATCH_METRICS_SQL,
    "daily_running_totals": BM.DAILY_RUNNING_TOTALS_SQL,
    "daily_batch_summary": BM.DAILY_BATCH_SUMMARY_SQL,
    "sla_breaches": BM.SLA_BREACHES_SQL,
    "backlog_episodes": BM.BACKLOG_EPISODES_SQL,
    "stale_batches": BM.STALE_BATCHES_SQL,
    "hourly_app_throughput": BM.HOURLY_APP_THROUGHPUT_SQL,
    "processing_delay_model": BM.PROCESSING_DELAY_MODEL_SQL,
    "delay_anomaly_flags": BM.DELAY_ANOMALY_FLAGS_SQL,
    "suppress_defaults": BM.SUPPRESS_DEFAULTS_SQL,
    "job_metrics": JM.JOB_METRICS_SQL,
    "job_slowest_topk": JM.JOB_SLOWEST_TOPK_SQL,
    "jobs_per_batch": JM.JOBS_PER_BATCH_SQL,
    "orphan_job_ends": JM.ORPHAN_JOB_ENDS_SQL,
    "failed_jobs": JM.FAILED_JOBS_SQL,
    "failure_causes": JM.FAILURE_CAUSES_SQL,
    "running_jobs": JM.RUNNING_JOBS_SQL,
    "app_run_inventory": JM.APP_RUN_INVENTORY_SQL,
    "run_downtime": JM.RUN_DOWNTIME_SQL,
    "snake_case_columns": JM.SNAKE_CASE_COLUMNS_SQL,
    "route_validation": RT.ROUTE_VALIDATION_SQL,
}

# SQL of the jobs that write a table and read it back.
STORED_TABLE_SQL = {
    "table_scan": TB.TABLE_SCAN_SQL,
    "sparse_upsert": TB.SPARSE_UPSERT_SQL,
}
