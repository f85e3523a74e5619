"""Job metrics: pairing job start and end events, placing jobs in batches.

Job events arrive with the engine listener's camel-case field names; they
are conformed to stored snake-case names first (``snake_case_columns``).
A job is labelled with the batch that most recently started in its
application at or before the job's start -- a backward as-of join, done as a
forward fill over the union of batch starts and job starts -- and with its
first stage name, inherited from the previous job when it has none.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamland.functions.columns import day_key, millis_between
from streamland.operators.batch_metrics import BATCH_METRICS_SQL, STARTED, clean_events, fold_batches
from streamland.operators.windows import fill_forward, top_k_per_group

JOB_START, JOB_END = "JobStart", "JobEnd"
JOB_KEY = ["application_id", "job_id"]
JOB_METRIC_COLUMNS = ["batch_date", "app_name", "job_id", "batch_time", "application_id", "master",
                      "job_info", "job_start_time", "job_end_time", "prcsg_time"]

# One character followed by a capital letter; matches never overlap.
_CAMEL_BOUNDARY = re.compile(r"(.)([A-Z])")


def snake_case(name: str) -> str:
    """Stored column name of a listener field: '_' before each capital that
    follows a character (left to right, non-overlapping), lower-cased and trimmed.

    applicationId -> application_id, jobID -> job_id, HTTPCode -> h_tt_pcode.
    """
    return _CAMEL_BOUNDARY.sub(r"\1_\2", name).lower().strip()


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Every column renamed by ``snake_case``, values and order unchanged."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def clean_job_events(job_events: DataFrame) -> DataFrame:
    """Snake-case job events with identical repeated rows removed."""
    return snake_case_columns(job_events).dropDuplicates(["application_id", "job_id", "kind"])


def job_starts(jobs: DataFrame) -> DataFrame:
    return (jobs.where(F.col("kind") == JOB_START)
            .select(*JOB_KEY, "app_name", "master", F.col("event_time").alias("job_start_time"),
                    F.try_element_at("stage_names", F.lit(1)).alias("_label"),
                    F.coalesce(F.size("stage_names") > 0, F.lit(False)).alias("_has_stages")))


def job_ends(jobs: DataFrame) -> DataFrame:
    return (jobs.where(F.col("kind") == JOB_END).groupBy(*JOB_KEY)
            .agg(F.min("event_time").alias("job_end_time")))


def batch_for_jobs(starts: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Adds ``batch_time``: the batch whose STARTED event is the latest at or before the job start.

    Batch starts and job starts are merged into one stream per application,
    ordered by time with batch starts first on ties, and the last batch time
    is carried forward onto each job.
    """
    batches = (clean_events(batch_events).where(F.col("status") == STARTED)
               .select("application_id", F.col("event_time").alias("_t"), F.lit(0).alias("_kind"),
                       F.lit(None).cast("int").alias("job_id"), F.col("batch_time").alias("_bt")))
    jobs = starts.select("application_id", F.col("job_start_time").alias("_t"), F.lit(1).alias("_kind"),
                         "job_id", F.lit(None).cast("timestamp").alias("_bt"))
    merged = batches.unionByName(jobs)
    filled = fill_forward(merged, ["application_id"], "_t", ["_kind", "_bt"], "_bt", "batch_time")
    placed = filled.where(F.col("_kind") == 1).select("application_id", "job_id", "batch_time")
    return starts.join(placed, JOB_KEY, "left")


def inherit_labels(starts: DataFrame) -> DataFrame:
    """Adds ``job_info``: the first stage name of a job that lists stages; a job
    with no stages takes the label of the previous labelled job (by start, job id)."""
    filled = fill_forward(starts, ["application_id"], "job_start_time", ["job_id"], "_label", "_filled")
    return (filled.withColumn("job_info", F.when(F.col("_has_stages"), F.col("_label")).otherwise(F.col("_filled")))
            .drop("_filled"))


def build_job_metrics(job_events: DataFrame, batch_events: DataFrame) -> DataFrame:
    """The job metrics table: one row per job that has a start event."""
    jobs = clean_job_events(job_events)
    starts = inherit_labels(batch_for_jobs(job_starts(jobs), batch_events))
    rows = starts.join(job_ends(jobs), JOB_KEY, "left")
    return rows.select(
        day_key("batch_time").alias("batch_date"), "app_name", "job_id", "batch_time", "application_id",
        "master", "job_info", "job_start_time", "job_end_time",
        millis_between("job_end_time", "job_start_time").alias("prcsg_time"))


def refresh_job_metrics(job_events: DataFrame, batch_events: DataFrame, new_jobs: DataFrame,
                        new_batches: DataFrame) -> DataFrame:
    """Job metric rows that newly arrived events can change, from all stored events.

    Per run, new job starts, new batch starts and the starts of jobs with a
    new end give the earliest time T from which rows can change.  Jobs
    starting at or after T are recomputed over the events from T on; the
    batch and the label carried in from before T are single aggregates (the
    last batch start and the last labelled job before T).
    """
    jobs = clean_job_events(job_events)
    starts = job_starts(jobs)
    new_j = snake_case_columns(new_jobs)
    new_starts = new_j.where(F.col("kind") == JOB_START).groupBy("application_id") \
        .agg(F.min("event_time").alias("_t"))
    ended = new_j.where(F.col("kind") == JOB_END).select(*JOB_KEY).distinct()
    ended_starts = starts.join(ended, JOB_KEY, "left_semi").groupBy("application_id") \
        .agg(F.min("job_start_time").alias("_t"))
    new_b = (clean_events(new_batches).where(F.col("status") == STARTED).groupBy("application_id")
             .agg(F.min("event_time").alias("_t")))
    since = (new_starts.unionByName(ended_starts).unionByName(new_b)
             .groupBy("application_id").agg(F.min("_t").alias("_since")))
    batch_starts = (clean_events(batch_events).where(F.col("status") == STARTED)
                    .join(since, "application_id"))
    carry_batch = (batch_starts.where(F.col("event_time") < F.col("_since")).groupBy("application_id")
                   .agg(F.max_by("batch_time", F.struct("event_time", "batch_time")).alias("_carry_batch")))
    scoped = starts.join(since, "application_id")
    carry_label = (scoped.where((F.col("job_start_time") < F.col("_since")) & F.col("_label").isNotNull())
                   .groupBy("application_id")
                   .agg(F.max_by("_label", F.struct("job_start_time", "job_id")).alias("_carry_label")))
    tail_jobs = scoped.where(F.col("job_start_time") >= F.col("_since")).drop("_since")
    tail_batches = batch_starts.where(F.col("event_time") >= F.col("_since")).drop("_since")
    placed = inherit_labels(batch_for_jobs(tail_jobs, tail_batches))
    rows = (placed.join(carry_batch, "application_id", "left").join(carry_label, "application_id", "left")
            .withColumn("batch_time", F.coalesce("batch_time", "_carry_batch"))
            .withColumn("job_info", F.when(F.col("_has_stages"), F.col("job_info"))
                        .otherwise(F.coalesce("job_info", "_carry_label")))
            .join(job_ends(jobs), JOB_KEY, "left"))
    return rows.select(
        day_key("batch_time").alias("batch_date"), "app_name", "job_id", "batch_time", "application_id",
        "master", "job_info", "job_start_time", "job_end_time",
        millis_between("job_end_time", "job_start_time").alias("prcsg_time"))


def job_slowest_topk(metrics: DataFrame, k: int = 10) -> DataFrame:
    """Each app's ``k`` slowest finished jobs."""
    done = metrics.where(F.col("prcsg_time").isNotNull())
    order = [F.col("prcsg_time").desc(), F.col("application_id").asc(), F.col("job_id").asc()]
    ranked = top_k_per_group(done, ["app_name"], order, k, spread_col=F.struct("application_id", "job_id"))
    return ranked.select("app_name", F.col("rank").cast("int"), "application_id", "job_id", "job_info",
                         "batch_time", "prcsg_time")


def jobs_per_batch(metrics: DataFrame) -> DataFrame:
    """Jobs each batch ran, how many finished, their time and labels."""
    placed = metrics.where(F.col("batch_time").isNotNull())
    finished = F.col("job_end_time").isNotNull()
    return placed.groupBy("application_id", "batch_time").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(finished).alias("finished"),
        F.coalesce(F.sum(F.when(finished, F.col("prcsg_time"))), F.lit(0)).cast("long").alias("job_time"),
        F.max("prcsg_time").alias("longest"),
        F.array_sort(F.collect_set("job_info")).alias("labels"))


def orphan_job_ends(job_events: DataFrame) -> DataFrame:
    """Job end events whose start event is missing."""
    jobs = clean_job_events(job_events)
    started = jobs.where(F.col("kind") == JOB_START).select(*JOB_KEY)
    return (job_ends(jobs).join(started, JOB_KEY, "left_anti")
            .select(*JOB_KEY, F.col("job_end_time").alias("end_time")))


def failed_jobs(results: DataFrame, metrics: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Jobs reported as failed, with their error, their job metrics and the status of their batch.

    A failed job without a start event is kept, with nulls for what is unknown.
    """
    failed = (snake_case_columns(results).where(F.col("result") == "JobFailed")
              .select(*JOB_KEY, "error").distinct())
    known = metrics.select(*JOB_KEY, "app_name", "batch_time", "job_info", "job_end_time", "prcsg_time")
    batches = fold_batches(clean_events(batch_events)).select(
        "application_id", "batch_time", F.col("status").alias("batch_status"))
    return (failed.join(known, JOB_KEY, "left").join(batches, ["application_id", "batch_time"], "left")
            .select("application_id", F.col("job_id").cast("long").alias("job_id"), "app_name", "batch_time",
                    "batch_status", "job_info", "job_end_time", "prcsg_time", "error"))


def failure_causes(failed: DataFrame) -> DataFrame:
    """Failed jobs grouped by the first line of their error, in which every number reads '#'.

    An outage so shows as a few causes.  Jobs without an error have the null
    cause, and those of an unknown application the null name.
    """
    first_line = F.regexp_extract("error", r"^[^\n\r]*", 0)
    return (failed.withColumn("cause", F.regexp_replace(first_line, "[0-9]+", "#")).groupBy("app_name", "cause")
            .agg(F.count("*").alias("jobs"), F.count_distinct("application_id").alias("applications"),
                 F.count_distinct("application_id", "batch_time").alias("batches"),
                 F.min("job_end_time").alias("first_failure"), F.max("job_end_time").alias("last_failure")))


def running_jobs(metrics: DataFrame, job_events: DataFrame) -> DataFrame:
    """Jobs that started but never ended, with the application's last sign of life."""
    last_seen = (snake_case_columns(job_events).groupBy("application_id")
                 .agg(F.max("event_time").alias("last_seen")))
    return (metrics.where(F.col("job_end_time").isNull()).join(last_seen, "application_id", "left")
            .select(*JOB_KEY, "app_name", "job_start_time", "job_info", "batch_time", "last_seen"))


def app_run_inventory(batch_events: DataFrame, job_events: DataFrame) -> DataFrame:
    """One row per application run, from both event tables."""
    ev = clean_events(batch_events)
    per_batch = ev.groupBy("application_id", "batch_time").agg(
        F.bool_or(F.col("status") == "COMPLETED").alias("_done"))
    batch_side = ev.groupBy("application_id").agg(
        F.max_by(F.struct("app_name", "master"), "seq").alias("_who"),
        F.min("event_time").alias("_b_first"), F.max("event_time").alias("_b_last"))
    batch_counts = per_batch.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("batches"), F.count_if(~F.col("_done")).alias("unfinished"))
    jobs = clean_job_events(job_events)
    per_job = jobs.groupBy("application_id", "job_id").agg(
        F.bool_or(F.col("kind") == JOB_START).alias("_started"),
        F.bool_or(F.col("kind") == JOB_END).alias("_ended"))
    job_counts = per_job.groupBy("application_id").agg(
        F.count_if("_started").alias("jobs"), F.count_if(F.col("_started") & ~F.col("_ended")).alias("open_jobs"))
    job_side = jobs.groupBy("application_id").agg(
        F.max_by(F.when(F.col("kind") == JOB_START, F.struct("app_name", "master")),
                 F.when(F.col("kind") == JOB_START, F.col("event_time"))).alias("_jwho"),
        F.min("event_time").alias("_j_first"), F.max("event_time").alias("_j_last"))
    runs = (batch_side.join(batch_counts, "application_id", "full")
            .join(job_side, "application_id", "full").join(job_counts, "application_id", "full"))
    return runs.select(
        "application_id",
        F.coalesce("_who.app_name", "_jwho.app_name").alias("app_name"),
        F.coalesce("_who.master", "_jwho.master").alias("master"),
        F.least("_b_first", "_j_first").alias("first_event"),
        F.greatest("_b_last", "_j_last").alias("last_event"),
        F.coalesce("batches", F.lit(0)).cast("long").alias("batches"),
        F.coalesce("unfinished", F.lit(0)).cast("long").alias("unfinished"),
        F.coalesce("jobs", F.lit(0)).cast("long").alias("jobs"),
        F.coalesce("open_jobs", F.lit(0)).cast("long").alias("open_jobs"))


def run_downtime(inventory: DataFrame) -> DataFrame:
    """Time between one run's last event and the next run's first, per app."""
    w = Window.partitionBy("app_name").orderBy("first_event", "application_id")
    prev = inventory.withColumn("_prev", F.lag(F.struct("application_id", "last_event")).over(w))
    return (prev.where(F.col("_prev").isNotNull())
            .select("application_id", "app_name", F.col("_prev.application_id").alias("previous_application_id"),
                    millis_between("first_event", "_prev.last_event").alias("gap_ms")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views by name), used by
# the tests to check the jobs above on the same data.

JOB_METRICS_SQL = """
WITH j AS (SELECT DISTINCT ON (applicationId, jobID, kind) * FROM job_events),
s AS (SELECT applicationId AS application_id, jobID AS job_id, appName AS app_name, master,
             eventTime AS job_start_time, stageNames[1] AS label, stageNames AS stages
      FROM j WHERE kind = 'JobStart'),
en AS (SELECT applicationId AS application_id, jobID AS job_id, min(eventTime) AS job_end_time
       FROM j WHERE kind = 'JobEnd' GROUP BY 1, 2),
bs AS (SELECT DISTINCT application_id, event_time, batch_time FROM batch_events WHERE status = 'STARTED'),
placed AS (SELECT s.*, (SELECT batch_time FROM bs
                        WHERE bs.application_id = s.application_id AND bs.event_time <= s.job_start_time
                        ORDER BY bs.event_time DESC, bs.batch_time DESC LIMIT 1) AS batch_time
           FROM s),
lab AS (SELECT *, CASE WHEN len(stages) > 0 THEN label
                      ELSE last_value(label IGNORE NULLS) OVER (PARTITION BY application_id
                                                                ORDER BY job_start_time, job_id
                                                                ROWS UNBOUNDED PRECEDING) END AS job_info
        FROM placed)
SELECT strftime(batch_time AT TIME ZONE 'UTC', '%Y%m%d') AS batch_date, app_name, lab.job_id, batch_time,
       lab.application_id, master, job_info, job_start_time, job_end_time,
       epoch_us(job_end_time) // 1000 - epoch_us(job_start_time) // 1000 AS prcsg_time
FROM lab LEFT JOIN en ON en.application_id = lab.application_id AND en.job_id = lab.job_id
"""

JOB_SLOWEST_TOPK_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY app_name ORDER BY prcsg_time DESC, application_id, job_id)
                     AS rank
           FROM ({JOB_METRICS_SQL}) m WHERE prcsg_time IS NOT NULL)
SELECT app_name, rank::INTEGER AS rank, application_id, job_id, job_info, batch_time, prcsg_time FROM r WHERE rank <= 10
"""

JOBS_PER_BATCH_SQL = f"""
SELECT application_id, batch_time, count(*) AS jobs, count(job_end_time) AS finished,
       coalesce(sum(prcsg_time) FILTER (WHERE job_end_time IS NOT NULL), 0)::BIGINT AS job_time,
       max(prcsg_time) AS longest,
       coalesce(list_sort(list(DISTINCT job_info) FILTER (WHERE job_info IS NOT NULL)), []) AS labels
FROM ({JOB_METRICS_SQL}) m WHERE batch_time IS NOT NULL GROUP BY 1, 2
"""

ORPHAN_JOB_ENDS_SQL = """
WITH j AS (SELECT DISTINCT applicationId, jobID, kind, eventTime FROM job_events)
SELECT applicationId AS application_id, jobID AS job_id, min(eventTime) AS end_time
FROM j e WHERE kind = 'JobEnd'
  AND NOT EXISTS (SELECT 1 FROM j s WHERE s.kind = 'JobStart' AND s.applicationId = e.applicationId
                  AND s.jobID = e.jobID)
GROUP BY 1, 2
"""

FAILED_JOBS_SQL = f"""
SELECT f.application_id, f.job_id, m.app_name, m.batch_time, b.status AS batch_status, m.job_info,
       m.job_end_time, m.prcsg_time, f.error
FROM (SELECT DISTINCT "applicationId" AS application_id, "jobID" AS job_id, error
      FROM job_results WHERE result = 'JobFailed') f
LEFT JOIN ({JOB_METRICS_SQL}) m USING (application_id, job_id)
LEFT JOIN ({BATCH_METRICS_SQL}) b ON b.application_id = m.application_id AND b.batch_time = m.batch_time
"""

FAILURE_CAUSES_SQL = f"""
SELECT app_name, regexp_replace(regexp_extract(error, '^[^\\n\\r]*'), '[0-9]+', '#', 'g') AS cause, count(*) AS jobs,
       count(DISTINCT application_id) AS applications,
       count(DISTINCT (application_id, batch_time)) FILTER (batch_time IS NOT NULL) AS batches,
       min(job_end_time) AS first_failure, max(job_end_time) AS last_failure
FROM ({FAILED_JOBS_SQL}) GROUP BY ALL
"""

RUNNING_JOBS_SQL = f"""
SELECT m.application_id, m.job_id, m.app_name, m.job_start_time, m.job_info, m.batch_time,
       (SELECT max(eventTime) FROM job_events e WHERE e.applicationId = m.application_id) AS last_seen
FROM ({JOB_METRICS_SQL}) m WHERE m.job_end_time IS NULL
"""

APP_RUN_INVENTORY_SQL = """
WITH b AS (SELECT DISTINCT * FROM batch_events),
j AS (SELECT DISTINCT ON (applicationId, jobID, kind) * FROM job_events),
ids AS (SELECT application_id FROM b UNION SELECT applicationId FROM j),
bw AS (SELECT application_id, arg_max(app_name, seq) AS app_name, arg_max(master, seq) AS master,
              min(event_time) AS f, max(event_time) AS l, count(DISTINCT batch_time) AS batches
       FROM b GROUP BY 1),
bu AS (SELECT application_id, count(*) AS unfinished FROM
         (SELECT application_id, batch_time FROM b GROUP BY 1, 2 HAVING NOT bool_or(status = 'COMPLETED'))
       GROUP BY 1),
jw AS (SELECT applicationId AS application_id,
              arg_max(appName, eventTime) FILTER (WHERE kind = 'JobStart') AS app_name,
              arg_max(master, eventTime) FILTER (WHERE kind = 'JobStart') AS master,
              min(eventTime) AS f, max(eventTime) AS l,
              count(DISTINCT jobID) FILTER (WHERE kind = 'JobStart') AS jobs
       FROM j GROUP BY 1),
jo AS (SELECT applicationId AS application_id, count(*) AS open_jobs FROM
         (SELECT applicationId, jobID FROM j GROUP BY 1, 2
          HAVING bool_or(kind = 'JobStart') AND NOT bool_or(kind = 'JobEnd'))
       GROUP BY 1)
SELECT ids.application_id, coalesce(bw.app_name, jw.app_name) AS app_name, coalesce(bw.master, jw.master) AS master,
       CASE WHEN bw.f IS NULL THEN jw.f WHEN jw.f IS NULL THEN bw.f ELSE least(bw.f, jw.f) END AS first_event,
       CASE WHEN bw.l IS NULL THEN jw.l WHEN jw.l IS NULL THEN bw.l ELSE greatest(bw.l, jw.l) END AS last_event,
       coalesce(bw.batches, 0) AS batches, coalesce(bu.unfinished, 0) AS unfinished,
       coalesce(jw.jobs, 0) AS jobs, coalesce(jo.open_jobs, 0) AS open_jobs
FROM ids LEFT JOIN bw ON bw.application_id = ids.application_id
LEFT JOIN bu ON bu.application_id = ids.application_id
LEFT JOIN jw ON jw.application_id = ids.application_id
LEFT JOIN jo ON jo.application_id = ids.application_id
"""

RUN_DOWNTIME_SQL = f"""
WITH inv AS ({APP_RUN_INVENTORY_SQL}),
o AS (SELECT application_id, app_name, first_event,
             lag(application_id) OVER w AS previous_application_id, lag(last_event) OVER w AS prev_last
      FROM inv WINDOW w AS (PARTITION BY app_name ORDER BY first_event, application_id))
SELECT application_id, app_name, previous_application_id,
       epoch_us(first_event) // 1000 - epoch_us(prev_last) // 1000 AS gap_ms
FROM o WHERE previous_application_id IS NOT NULL
"""

SNAKE_CASE_COLUMNS_SQL = """
SELECT applicationId AS application_id, jobID AS job_id, kind, eventTime AS event_time, appName AS app_name,
       master, stageNames AS stage_names
FROM job_events
"""
