"""Batch metrics: folding streaming batch lifecycle events into one row per batch.

Each event (SUBMITTED, STARTED, COMPLETED) carries what is known so far:
``record_count`` from submission, ``sched_delay`` from start and
``prcsg_delay`` at completion, with -1 or null for "not known yet".  A batch
is (application_id, batch_time); ``seq`` orders an application's events.

The running totals are sums over an application's events in ``seq`` order.
They are computed with bucketed running sums (``windows.running_sum``), so a
long-running application does not sort all its events in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamland.functions.columns import MICROS_PER_DAY, day_key, div_or_one, hour_start, unset_to_null
from streamland.operators.broadcast import join_small
from streamland.operators.windows import running_agg, running_sum, top_k_per_group
from streamland.sources.tables import BATCH_EVENT_COLUMNS

MEASURES = ["record_count", "sched_delay", "prcsg_delay"]
BATCH_KEY = ["application_id", "batch_time"]
SUBMITTED, STARTED, COMPLETED = "SUBMITTED", "STARTED", "COMPLETED"

METRIC_COLUMNS = ["batch_date", "app_name", "batch_time", "status", "application_id", "master",
                  "sched_delay", "prcsg_delay", "total_delay", "record_count", "throughput",
                  "tot_sched_delay_dly", "tot_prcsg_delay_dly", "total_delay_dly", "tot_recs_prcsd_dly",
                  "avg_throughput_dly"]
TOTAL_COLUMNS = ["tot_sched_delay_dly", "tot_prcsg_delay_dly", "total_delay_dly", "tot_recs_prcsd_dly",
                 "avg_throughput_dly"]


def suppress_defaults(events: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """The 'not known yet' sentinel -1 becomes null in the measure columns."""
    return events.select(*[unset_to_null(c).alias(c) if c in columns else F.col(c) for c in events.columns])


def clean_events(events: DataFrame) -> DataFrame:
    """Identical repeated events removed and sentinels nulled."""
    return suppress_defaults(events.select(*BATCH_EVENT_COLUMNS).dropDuplicates())


def _latest_known(c: str):
    """The value of ``c`` on the highest-seq event where it is not null."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq")))


def event_totals(events: DataFrame, scope: list[str]) -> DataFrame:
    """Events with the four running totals, per ``scope`` in seq order (nulls as 0).

    Scheduling delay is added when a batch starts; processing delay, total
    delay and records when it completes.
    """
    started = F.col("status") == STARTED
    done = F.col("status") == COMPLETED
    sums = {
        "_cum_sched": F.when(started, F.col("sched_delay")),
        "_cum_prcsg": F.when(done, F.col("prcsg_delay")),
        "_cum_total": F.when(done, F.coalesce("sched_delay", F.lit(0)) + F.coalesce("prcsg_delay", F.lit(0))),
        "_cum_recs": F.when(done, F.col("record_count")),
    }
    return running_sum(events, scope, "seq", sums)


def batch_totals(events: DataFrame, scope: list[str]) -> DataFrame:
    """Per batch, the running totals as of its last relevant event.

    The scheduling total is read at the batch's last non-COMPLETED event (s1),
    the other three at its last non-STARTED event (s2); a missing s1 or s2
    leaves those totals null.
    """
    cum = event_totals(events, scope)
    at_s1 = F.when(F.col("status") != COMPLETED, F.col("seq"))
    at_s2 = F.when(F.col("status") != STARTED, F.col("seq"))
    per_batch = cum.groupBy(*BATCH_KEY).agg(
        F.max_by("_cum_sched", at_s1).alias("tot_sched_delay_dly"),
        F.max_by("_cum_prcsg", at_s2).alias("tot_prcsg_delay_dly"),
        F.max_by("_cum_total", at_s2).alias("total_delay_dly"),
        F.max_by("_cum_recs", at_s2).alias("tot_recs_prcsd_dly"))
    return per_batch.withColumn("avg_throughput_dly", div_or_one("tot_recs_prcsd_dly", "total_delay_dly"))


def fold_batches(events: DataFrame) -> DataFrame:
    """One row per batch: identity, status of its last event and its latest known measures."""
    last = F.struct("status", "app_name", "master")
    per = events.groupBy(*BATCH_KEY).agg(
        F.max_by(last, F.col("seq")).alias("_last"),
        *[_latest_known(c).alias(c) for c in MEASURES])
    done = F.col("status") == COMPLETED
    total = F.when(done, F.col("sched_delay") + F.col("prcsg_delay"))
    return (per.select(*BATCH_KEY, F.col("_last.status").alias("status"), F.col("_last.app_name").alias("app_name"),
                       F.col("_last.master").alias("master"), *MEASURES)
            .withColumn("total_delay", total)
            .withColumn("throughput", F.when(done, div_or_one("record_count", "total_delay")))
            .withColumn("batch_date", day_key("batch_time")))


def build_batch_metrics(events: DataFrame) -> DataFrame:
    """The batch metrics table: one row per (application_id, batch_time), 16 columns."""
    ev = clean_events(events)
    rows = fold_batches(ev).join(batch_totals(ev, ["application_id"]), BATCH_KEY)
    return rows.select(*METRIC_COLUMNS)


def refresh_batch_metrics(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Metric rows of the batches that new events can change, from all stored events.

    ``stored`` holds every event of the runs (the new ones included), ``new``
    the events just arrived.  A batch changes only if it has an event at or
    after the first new seq of its run; its totals need the running sums from
    the earliest event of any such batch on, so everything earlier enters as
    one aggregate per run instead of being sorted again.
    """
    ev = clean_events(stored)
    first_new = clean_events(new).groupBy("application_id").agg(F.min("seq").alias("_m"))
    ev = ev.join(first_new, "application_id")
    affected = ev.where(F.col("seq") >= F.col("_m")).select(*BATCH_KEY).distinct()
    aff_events = ev.join(affected, BATCH_KEY, "left_semi")
    start = aff_events.groupBy("application_id").agg(F.min("seq").alias("_from"))
    ev = ev.join(start, "application_id")
    started, done = F.col("status") == STARTED, F.col("status") == COMPLETED
    base = ev.where(F.col("seq") < F.col("_from")).groupBy("application_id").agg(
        F.sum(F.when(started, F.col("sched_delay"))).alias("_b_sched"),
        F.sum(F.when(done, F.col("prcsg_delay"))).alias("_b_prcsg"),
        F.sum(F.when(done, F.coalesce("sched_delay", F.lit(0)) + F.coalesce("prcsg_delay", F.lit(0))))
        .alias("_b_total"),
        F.sum(F.when(done, F.col("record_count"))).alias("_b_recs"))
    tail = ev.where(F.col("seq") >= F.col("_from")).select(*BATCH_EVENT_COLUMNS)
    cum = event_totals(tail, ["application_id"]).join(base, "application_id", "left")
    for name in ["sched", "prcsg", "total", "recs"]:
        cum = cum.withColumn(f"_cum_{name}", F.col(f"_cum_{name}") + F.coalesce(f"_b_{name}", F.lit(0)))
    at_s1 = F.when(F.col("status") != COMPLETED, F.col("seq"))
    at_s2 = F.when(F.col("status") != STARTED, F.col("seq"))
    totals = (cum.join(affected, BATCH_KEY, "left_semi").groupBy(*BATCH_KEY).agg(
        F.max_by("_cum_sched", at_s1).alias("tot_sched_delay_dly"),
        F.max_by("_cum_prcsg", at_s2).alias("tot_prcsg_delay_dly"),
        F.max_by("_cum_total", at_s2).alias("total_delay_dly"),
        F.max_by("_cum_recs", at_s2).alias("tot_recs_prcsd_dly"))
        .withColumn("avg_throughput_dly", div_or_one("tot_recs_prcsd_dly", "total_delay_dly")))
    folded = fold_batches(aff_events.select(*BATCH_EVENT_COLUMNS))
    return folded.join(totals, BATCH_KEY).select(*METRIC_COLUMNS)


def daily_running_totals(events: DataFrame) -> DataFrame:
    """The five total columns, restarted at each UTC day of the batch time."""
    ev = clean_events(events).withColumn("batch_date", day_key("batch_time"))
    totals = batch_totals(ev, ["application_id", "batch_date"])
    return totals.withColumn("batch_date", day_key("batch_time")).select(*BATCH_KEY, "batch_date", *TOTAL_COLUMNS)


def completed_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.where(F.col("status") == COMPLETED)


def daily_batch_summary(metrics: DataFrame) -> DataFrame:
    """Per app and UTC day: batches run and completed, records and delay figures."""
    done = F.col("status") == COMPLETED
    return metrics.groupBy("app_name", "batch_date").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(done).alias("completed"),
        F.sum(F.when(done, F.col("record_count"))).alias("records"),
        F.avg(F.when(done, F.col("total_delay"))).cast("double").alias("avg_total_delay"),
        F.max("total_delay").alias("max_total_delay"),
        F.max("sched_delay").alias("max_sched_delay"),
        F.count_if(done & (F.col("record_count") == 0)).alias("zero_record_batches"))


def interval_ms(routes: DataFrame) -> DataFrame:
    """Each app's batch interval in milliseconds; other units give no row."""
    unit_ms = (F.when(F.col("interval_unit") == "Seconds", F.lit(1000))
               .when(F.col("interval_unit") == "Minutes", F.lit(60000)))
    return (routes.select("app_name", (F.col("batch_interval").cast("long") * unit_ms).alias("interval_ms"))
            .where(F.col("interval_ms").isNotNull()))


def sla_breaches(metrics: DataFrame, routes: DataFrame) -> DataFrame:
    """Completed batches whose total delay exceeded the app's batch interval."""
    done = join_small(completed_metrics(metrics), interval_ms(routes), "app_name")
    return (done.where(F.col("total_delay") > F.col("interval_ms"))
            .select(*BATCH_KEY, "app_name", "total_delay", "interval_ms",
                    (F.col("total_delay") - F.col("interval_ms")).alias("over_ms")))


def backlog_episodes(metrics: DataFrame, threshold_ms: int = 1000) -> DataFrame:
    """Maximal runs of consecutive batches whose scheduling delay exceeds the threshold.

    Gaps and islands: a batch's position minus the number of backlogged
    batches up to it is constant along an episode.  Positions come from
    bounded running sums, so no application is sorted in one task.
    """
    flagged = F.coalesce(F.col("sched_delay") > threshold_ms, F.lit(False))
    ordered = metrics.select("application_id", "batch_time", "sched_delay", "record_count",
                             F.unix_micros("batch_time").alias("_t"), flagged.alias("_hot"))
    pos = running_sum(ordered, ["application_id"], "_t",
                      {"_pos": F.lit(1), "_hot_pos": F.col("_hot").cast("long")}, bucket_size=MICROS_PER_DAY)
    return (pos.where("_hot").withColumn("_island", F.col("_pos") - F.col("_hot_pos"))
            .groupBy("application_id", "_island")
            .agg(F.min("batch_time").alias("first_batch"), F.max("batch_time").alias("last_batch"),
                 F.count(F.lit(1)).alias("batches"), F.max("sched_delay").alias("max_sched_delay"),
                 F.sum(F.coalesce("record_count", F.lit(0))).alias("records"))
            .drop("_island"))


def stale_batches(events: DataFrame) -> DataFrame:
    """Started batches still unfinished when a later batch of the same run started."""
    ev = clean_events(events)
    per = ev.groupBy(*BATCH_KEY).agg(
        F.min(F.when(F.col("status") == STARTED, F.col("seq"))).alias("started_seq"),
        F.min(F.when(F.col("status") == COMPLETED, F.col("seq"))).alias("_first_done"),
        F.max_by("app_name", "seq").alias("app_name"))
    keyed = per.withColumn("_t", F.unix_micros("batch_time"))
    nxt = running_agg(keyed, ["application_id"], "_t", {"next_started_seq": F.col("started_seq")}, "min",
                      descending=True, inclusive=False, bucket_size=MICROS_PER_DAY)
    stale = (F.col("started_seq").isNotNull() & F.col("next_started_seq").isNotNull()
             & (F.col("_first_done").isNull() | (F.col("_first_done") >= F.col("next_started_seq"))))
    return nxt.where(stale).select(*BATCH_KEY, "app_name", "started_seq", "next_started_seq",
                                   F.col("_first_done").isNotNull().alias("completed_later"))


def hourly_app_throughput(metrics: DataFrame) -> DataFrame:
    """Records per app and UTC hour, with the hour's records-per-second rate."""
    per = completed_metrics(metrics).groupBy("app_name", hour_start("batch_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("batches"), F.sum("record_count").alias("records"),
        F.sum("total_delay").alias("delay_ms"))
    rate = F.when(F.col("delay_ms") != 0, F.col("records") / (F.col("delay_ms") / F.lit(1000.0)))
    return per.withColumn("records_per_second", rate.cast("double"))


def delay_quantiles_approx(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p95 and p99 of total delay per app and day (partial aggregate)."""
    done = completed_metrics(metrics).where(F.col("total_delay").isNotNull())
    q = F.percentile_approx("total_delay", [0.5, 0.95, 0.99], accuracy)
    return (done.groupBy("app_name", "batch_date").agg(F.count(F.lit(1)).alias("batches"), q.alias("_q"))
            .select("app_name", "batch_date", "batches", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def training_rows(metrics: DataFrame) -> DataFrame:
    return completed_metrics(metrics).where(F.col("record_count").isNotNull() & F.col("prcsg_delay").isNotNull())


def processing_delay_model(metrics: DataFrame) -> DataFrame:
    """Per app, the least-squares line prcsg_delay = intercept + slope * record_count.

    Sufficient statistics (count, means, population variances and covariance)
    are partial aggregates, so the fit is one pass with no sort.
    """
    x, y = F.col("record_count").cast("double"), F.col("prcsg_delay").cast("double")
    stats = training_rows(metrics).groupBy("app_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"), F.covar_pop(x, y).alias("_cxy"))
    fit = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(fit, F.col("_cxy") / F.col("_vx"))
    intercept = F.when(fit, F.col("_my") - F.col("_cxy") / F.col("_vx") * F.col("_mx")).otherwise(F.col("_my"))
    r2 = F.when(fit & (F.col("_vy") > 0), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return stats.select("app_name", "n", intercept.cast("double").alias("intercept"),
                        slope.cast("double").alias("slope"), r2.cast("double").alias("r2"))


def delay_anomaly_flags(metrics: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Completed batches whose processing delay is far above the app's fitted line."""
    rows = training_rows(metrics)
    model = processing_delay_model(metrics).select("app_name", "intercept", "slope")
    predicted = F.col("intercept") + F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("record_count")
    scored = (rows.join(model, "app_name")
              .withColumn("predicted", predicted.cast("double"))
              .withColumn("residual", (F.col("prcsg_delay") - F.col("predicted")).cast("double")))
    sigma = scored.groupBy("app_name").agg(F.stddev_pop("residual").alias("_sigma"))
    return (scored.join(sigma, "app_name")
            .where((F.col("_sigma") > 0) & (F.col("residual") > sigmas * F.col("_sigma")))
            .select(*BATCH_KEY, "app_name", "record_count", "prcsg_delay", "predicted", "residual"))


def backlog_forecast(metrics: DataFrame, recent: int = 30) -> DataFrame:
    """When each application's scheduling backlog will clear, from its recent batches.

    Over an application's last ``recent`` batches (by batch time) with a known
    scheduling delay, the delay's trend per batch is the least-squares slope
    against batch position.  A falling trend clears after
    ``last_sched_delay / -slope`` more batches, placed on the calendar with the
    application's median batch spacing; a flat or rising trend never clears
    (null).  Applications whose last batch has no backlog are already clear.
    """
    known = metrics.where(F.col("sched_delay").isNotNull())
    tail = (top_k_per_group(known, ["application_id"], [F.col("batch_time").desc()], recent,
                            rank_col="_back", spread_col=F.col("batch_time"))
            .withColumn("_t", F.unix_millis("batch_time")))
    x = (-F.col("_back")).cast("double")
    y = F.col("sched_delay").cast("double")
    step = F.col("_t") - F.lag("_t").over(Window.partitionBy("application_id").orderBy("_t"))
    per = (tail.withColumn("_step", step).groupBy("application_id").agg(
        F.max_by("app_name", "_t").alias("app_name"),
        F.max("batch_time").alias("last_batch"),
        F.max_by("sched_delay", "_t").alias("last_sched_delay"),
        F.count(F.lit(1)).alias("batches_used"),
        (F.covar_pop(x, y) / F.var_pop(x)).alias("trend_ms_per_batch"),
        F.percentile_approx("_step", 0.5).alias("_spacing")))
    clears = F.col("trend_ms_per_batch") < 0
    batches_left = F.when(F.col("last_sched_delay") <= 0, F.lit(0.0)) \
        .when(clears, F.col("last_sched_delay") / -F.col("trend_ms_per_batch"))
    clear_at = F.timestamp_millis((F.unix_millis("last_batch")
                                   + F.ceil(F.col("batches_left")) * F.col("_spacing")).cast("long"))
    return (per.withColumn("batches_left", batches_left)
            .withColumn("clear_at", F.when(F.col("batches_left").isNotNull() & F.col("_spacing").isNotNull(),
                                           clear_at))
            .select("application_id", "app_name", "last_batch", "last_sched_delay", "batches_used",
                    F.col("trend_ms_per_batch").cast("double"), F.col("batches_left").cast("double"), "clear_at"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views by name), used by
# the tests to check the jobs above on the same data.

_CLEAN_EVENTS_SQL = """
e AS (SELECT DISTINCT app_name, application_id, master, seq, event_time, batch_time, status,
             nullif(record_count, -1) AS record_count, nullif(sched_delay, -1) AS sched_delay,
             nullif(prcsg_delay, -1) AS prcsg_delay,
             strftime(batch_time AT TIME ZONE 'UTC', '%Y%m%d') AS batch_date
      FROM batch_events)
"""


def _totals_sql(scope: str) -> str:
    return f"""
c AS (SELECT *,
        sum(CASE WHEN status = 'STARTED' THEN coalesce(sched_delay, 0) ELSE 0 END) OVER w AS cs,
        sum(CASE WHEN status = 'COMPLETED' THEN coalesce(prcsg_delay, 0) ELSE 0 END) OVER w AS cp,
        sum(CASE WHEN status = 'COMPLETED' THEN coalesce(sched_delay, 0) + coalesce(prcsg_delay, 0) ELSE 0 END)
          OVER w AS ct,
        sum(CASE WHEN status = 'COMPLETED' THEN coalesce(record_count, 0) ELSE 0 END) OVER w AS cr
      FROM e WINDOW w AS (PARTITION BY {scope} ORDER BY seq ROWS UNBOUNDED PRECEDING)),
t AS (SELECT application_id, batch_time,
        arg_max(cs, seq) FILTER (WHERE status <> 'COMPLETED')::BIGINT AS tot_sched_delay_dly,
        arg_max(cp, seq) FILTER (WHERE status <> 'STARTED')::BIGINT AS tot_prcsg_delay_dly,
        arg_max(ct, seq) FILTER (WHERE status <> 'STARTED')::BIGINT AS total_delay_dly,
        arg_max(cr, seq) FILTER (WHERE status <> 'STARTED')::BIGINT AS tot_recs_prcsd_dly
      FROM c GROUP BY 1, 2)
"""


BATCH_METRICS_SQL = f"""
WITH {_CLEAN_EVENTS_SQL},
{_totals_sql("application_id")},
b AS (SELECT application_id, batch_time, any_value(batch_date) AS batch_date,
             arg_max(status, seq) AS status, arg_max(app_name, seq) AS app_name, arg_max(master, seq) AS master,
             arg_max(record_count, seq) FILTER (WHERE record_count IS NOT NULL) AS record_count,
             arg_max(sched_delay, seq) FILTER (WHERE sched_delay IS NOT NULL) AS sched_delay,
             arg_max(prcsg_delay, seq) FILTER (WHERE prcsg_delay IS NOT NULL) AS prcsg_delay
      FROM e GROUP BY 1, 2),
m AS (SELECT b.*, CASE WHEN status = 'COMPLETED' THEN sched_delay + prcsg_delay END AS total_delay FROM b)
SELECT batch_date, app_name, m.batch_time, status, m.application_id, master, sched_delay, prcsg_delay, total_delay,
       record_count,
       CASE WHEN status = 'COMPLETED'
            THEN record_count // (CASE WHEN total_delay = 0 THEN 1 ELSE total_delay END) END AS throughput,
       tot_sched_delay_dly, tot_prcsg_delay_dly, total_delay_dly, tot_recs_prcsd_dly,
       tot_recs_prcsd_dly // (CASE WHEN total_delay_dly = 0 THEN 1 ELSE total_delay_dly END) AS avg_throughput_dly
FROM m JOIN t ON t.application_id = m.application_id AND t.batch_time = m.batch_time
"""

DAILY_RUNNING_TOTALS_SQL = f"""
WITH {_CLEAN_EVENTS_SQL},
{_totals_sql("application_id, batch_date")}
SELECT application_id, batch_time, strftime(batch_time AT TIME ZONE 'UTC', '%Y%m%d') AS batch_date,
       tot_sched_delay_dly, tot_prcsg_delay_dly, total_delay_dly, tot_recs_prcsd_dly,
       tot_recs_prcsd_dly // (CASE WHEN total_delay_dly = 0 THEN 1 ELSE total_delay_dly END) AS avg_throughput_dly
FROM t
"""

DAILY_BATCH_SUMMARY_SQL = f"""
SELECT app_name, batch_date, count(*) AS batches,
       count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
       sum(record_count) FILTER (WHERE status = 'COMPLETED')::BIGINT AS records,
       avg(total_delay) FILTER (WHERE status = 'COMPLETED')::DOUBLE AS avg_total_delay,
       max(total_delay) AS max_total_delay, max(sched_delay) AS max_sched_delay,
       count(*) FILTER (WHERE status = 'COMPLETED' AND record_count = 0) AS zero_record_batches
FROM ({BATCH_METRICS_SQL}) m GROUP BY 1, 2
"""

SLA_BREACHES_SQL = f"""
WITH r AS (SELECT app_name, batch_interval::BIGINT * (CASE interval_unit WHEN 'Seconds' THEN 1000
                                                    WHEN 'Minutes' THEN 60000 END) AS interval_ms
           FROM app_routes)
SELECT m.application_id, m.batch_time, m.app_name, m.total_delay, r.interval_ms,
       m.total_delay - r.interval_ms AS over_ms
FROM ({BATCH_METRICS_SQL}) m JOIN r ON r.app_name = m.app_name
WHERE m.status = 'COMPLETED' AND r.interval_ms IS NOT NULL AND m.total_delay > r.interval_ms
"""

BACKLOG_EPISODES_SQL = f"""
WITH m AS ({BATCH_METRICS_SQL}),
f AS (SELECT application_id, batch_time, sched_delay, record_count,
             coalesce(sched_delay > 1000, false) AS hot,
             row_number() OVER (PARTITION BY application_id ORDER BY batch_time) AS pos
      FROM m),
i AS (SELECT *, pos - row_number() OVER (PARTITION BY application_id ORDER BY batch_time) AS island
      FROM f WHERE hot)
SELECT application_id, min(batch_time) AS first_batch, max(batch_time) AS last_batch, count(*) AS batches,
       max(sched_delay) AS max_sched_delay, sum(coalesce(record_count, 0))::BIGINT AS records
FROM i GROUP BY application_id, island
"""

STALE_BATCHES_SQL = f"""
WITH {_CLEAN_EVENTS_SQL},
b AS (SELECT application_id, batch_time, arg_max(app_name, seq) AS app_name,
             min(seq) FILTER (WHERE status = 'STARTED') AS started_seq,
             min(seq) FILTER (WHERE status = 'COMPLETED') AS first_done
      FROM e GROUP BY 1, 2),
n AS (SELECT b.*, (SELECT min(l.started_seq) FROM b l
                   WHERE l.application_id = b.application_id AND l.batch_time > b.batch_time) AS next_started_seq
      FROM b)
SELECT application_id, batch_time, app_name, started_seq, next_started_seq, first_done IS NOT NULL AS completed_later
FROM n
WHERE started_seq IS NOT NULL AND next_started_seq IS NOT NULL
  AND (first_done IS NULL OR first_done >= next_started_seq)
"""

HOURLY_APP_THROUGHPUT_SQL = f"""
WITH g AS (SELECT app_name, to_timestamp((epoch_us(batch_time) // 3600000000) * 3600) AS hour,
                  count(*) AS batches,
                  sum(record_count)::BIGINT AS records, sum(total_delay)::BIGINT AS delay_ms
           FROM ({BATCH_METRICS_SQL}) m WHERE status = 'COMPLETED' GROUP BY 1, 2)
SELECT app_name, hour, batches, records, delay_ms,
       CASE WHEN delay_ms <> 0 THEN records / (delay_ms / 1000.0) END::DOUBLE AS records_per_second
FROM g
"""

_TRAINING_SQL = f"""
tr AS (SELECT * FROM ({BATCH_METRICS_SQL}) m
       WHERE status = 'COMPLETED' AND record_count IS NOT NULL AND prcsg_delay IS NOT NULL),
st AS (SELECT app_name, count(*) AS n, avg(record_count::DOUBLE) AS mx, avg(prcsg_delay::DOUBLE) AS my,
              var_pop(record_count::DOUBLE) AS vx, var_pop(prcsg_delay::DOUBLE) AS vy,
              covar_pop(record_count::DOUBLE, prcsg_delay::DOUBLE) AS cxy
       FROM tr GROUP BY app_name),
model AS (SELECT app_name, n,
                 CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx ELSE my END AS intercept,
                 CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
                 CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
          FROM st)
"""

PROCESSING_DELAY_MODEL_SQL = f"""
WITH {_TRAINING_SQL}
SELECT app_name, n, intercept::DOUBLE AS intercept, slope::DOUBLE AS slope, r2::DOUBLE AS r2 FROM model
"""

DELAY_ANOMALY_FLAGS_SQL = f"""
WITH {_TRAINING_SQL},
sc AS (SELECT tr.application_id, tr.batch_time, tr.app_name, tr.record_count, tr.prcsg_delay,
              model.intercept + coalesce(model.slope, 0) * tr.record_count AS predicted
       FROM tr JOIN model ON model.app_name = tr.app_name),
rs AS (SELECT *, prcsg_delay - predicted AS residual FROM sc),
sg AS (SELECT app_name, stddev_pop(residual) AS sigma FROM rs GROUP BY app_name)
SELECT application_id, batch_time, rs.app_name, record_count, prcsg_delay, predicted::DOUBLE AS predicted,
       residual::DOUBLE AS residual
FROM rs JOIN sg ON sg.app_name = rs.app_name
WHERE sg.sigma > 0 AND rs.residual > 3 * sg.sigma
"""

SUPPRESS_DEFAULTS_SQL = """
SELECT app_name, application_id, master, seq, event_time, batch_time, status,
       nullif(record_count, -1) AS record_count, nullif(sched_delay, -1) AS sched_delay,
       nullif(prcsg_delay, -1) AS prcsg_delay
FROM batch_events
"""
