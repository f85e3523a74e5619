"""Structured Streaming jobs: landing, windowed counts, live metric tables, alerts.

Sources are Parquet folders read as streams (in production the same plans
read ``format("kafka")``; the log keeps Kafka's column names).  Every query
keeps a progress checkpoint next to the table it maintains, and every sink
is idempotent per micro-batch, so a batch replayed after a failure replaces
its own output instead of adding to it.

Each ``*_job`` function runs its stream until everything available is
consumed, stops it, and returns the maintained table read back.
"""

from __future__ import annotations

import threading

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.functions.columns import day_key, hour_start, utf8_text
from streamland.functions.payload import RECORD, decode_values, of_fields
from streamland.operators import batch_metrics as BM
from streamland.operators import job_metrics as JM
from streamland.operators.broadcast import join_small
from streamland.operators.offsets import resume_offsets
from streamland.operators.records import classify_messages
from streamland.plans.landing import FATAL_FOR_STREAM, commit_batch, load_route
from streamland.plans.tables import BATCH_METRICS_SCHEMA, JOB_METRICS_SCHEMA, read_stored
from streamland.session import run_folder
from streamland.sinks import tables as S
from streamland.sinks.files import is_dir, path_exists
from streamland.sources import tables as T
from streamland.streaming.positions import PositionsRead, staged

# Trigger units a route may name, as Spark interval words.
TRIGGER_UNITS = {"Seconds": "seconds", "Minutes": "minutes"}
WINDOW = "5 minutes"
HOT_KEY_SHARE = 0.05


def trigger_interval(route) -> str:
    """The route's micro-batch interval as a processing-time trigger."""
    return f"{int(route.batch_interval)} {TRIGGER_UNITS[route.interval_unit]}"


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A table under ``data_dir`` as a stream; new files arrive as new micro-batches.

    The table is ``<name>.parquet``: either a folder of Parquet files or a
    single file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = T.table_path(data_dir, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_to_end(query) -> None:
    """Let a started query consume everything available, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def distinct_stream_messages(log: DataFrame) -> DataFrame:
    """Each log position once across all micro-batches.

    The export can repeat rows in any later file, so de-duplication keeps the
    seen positions in the state store (use the RocksDB provider for large
    state).  A Kafka source never repeats a position and can skip this.
    """
    return log.dropDuplicates(T.MESSAGE_ID)


# ------------------------------------------------------------------ landing


def land_topic_stream(spark: SparkSession, data_dir: str, app: str, target: str,
                      max_files_per_trigger: int | None = None, trigger: str | None = None,
                      log_stream: DataFrame | None = None) -> DataFrame:
    """Land an app's topics continuously, one landing batch per micro-batch.

    Each micro-batch writes ledger begin rows, records and rejects, and
    completion rows, under a batch key made of the query's id, the batch id and
    the run.  A batch replayed after a crash is left alone if its completion
    stands in the ledger; otherwise what its first run wrote does not count.  A
    stream that starts over without its checkpoint leaves out what the table's
    ledger records as landed.  Ledger ranges follow each other without
    gaps and list idle partitions.  Records of any lateness land under their
    own day; nothing is dropped.

    ``log_stream`` replaces the Parquet log with another stream of the same
    columns, such as ``sources.kafka.kafka_log_stream``; a Kafka source never
    repeats a position, so none are remembered for it.
    """
    query = start_landing_stream(spark, data_dir, app, target, max_files_per_trigger, trigger, log_stream)
    run_to_end(query)
    return S.read_landed(spark, target)


def start_landing_stream(spark: SparkSession, data_dir: str, app: str, target: str,
                         max_files_per_trigger: int | None = None, trigger: str | None = None,
                         log_stream: DataFrame | None = None, checkpoint: str | None = None):
    """Start :func:`land_topic_stream`'s query and return it running; it ends when it is stopped.

    While nothing arrives it waits.  ``checkpoint`` names the folder of the
    stream's progress, by default one beside the table.  With a new one, the
    stream starts each partition where the table's ledger ends.
    """
    route = load_route(spark, data_dir, app, FATAL_FOR_STREAM)
    topics = list(dict.fromkeys(route.topics))
    record = S.record_type(spark, target)
    log = log_stream
    if log is None:
        log = read_table_stream(spark, data_dir, "message_log", T.LOG_SCHEMA, max_files_per_trigger)
    ledger = S.read_own_ledger(spark, target).where(F.col("app_name") == app)
    checkpoint = checkpoint or f"{target}/_checkpoints/landing"
    # Where this stream began, kept with its checkpoint: earlier messages were landed by others.
    begun = f"{checkpoint}/landed_before"
    if not path_exists(spark, begun):
        resume_offsets(ledger).select("topic", "partition", "resume_offset").write.parquet(begun)
    due = (join_small(log.where(F.col("topic").isin(topics)), spark.read.parquet(begun), ["topic", "partition"], "left")
           .where(F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))))
    messages = classify_messages(due, record)

    # The next ledger seq, each partition's end and the batches completed: read once per query start,
    # then advanced in memory, so micro-batches never rescan the ledger.
    next_seq = (ledger.agg(F.max("seq")).first()[0] or 0) + 1
    ends = {(r.topic, r.partition): r.resume_offset for r in resume_offsets(ledger).collect()}
    finished = {r.batch_key.rsplit("-run-", 1)[0] for r in ledger.where("completion_time IS NOT NULL").groupBy(
        "app_name").agg(F.max_by("batch_key", "seq").alias("batch_key")).collect()}
    started, running = threading.Event(), {}

    def land(new: DataFrame, batch_id: int) -> None:
        nonlocal next_seq
        started.wait()
        key = f"stream-{running['query'].id}-{batch_id}"
        if key in finished:  # completed just before a crash, which kept the stream from noting it
            return
        seen = {(r.topic, r.partition): (r.first, r.end) for r in new.groupBy("topic", "partition").agg(
            F.min("offset").alias("first"), (F.max("offset") + 1).alias("end")).collect()}  # a row a partition
        if not seen:
            return
        begins = {place: ends.get(place, seen.get(place, (0, 0))[0]) for place in {*ends, *seen}}
        ends.update({place: max(begin, seen.get(place, (0, 0))[1]) for place, begin in begins.items()})
        ranges = spark.createDataFrame(
            [(*place, begin, ends[place]) for place, begin in begins.items()],
            "topic string, partition int, start_offset long, end_offset long")
        rejected = F.col("reason").isNotNull()
        commit_batch(new.where(~rejected).select(*T.MESSAGE_ID, *record.names),
                     new.where(rejected).select(*T.MESSAGE_ID, "message", "reason"), ranges, app, target,
                     f"{key}-run-{running['query'].runId}", next_seq, record)
        next_seq += 2

    use = staged(spark, f"{checkpoint}/batches", land) if log_stream is not None \
        else PositionsRead(spark, checkpoint).each_once(land)
    running["query"] = (messages.writeStream.foreachBatch(use).option("checkpointLocation", checkpoint)
                        .trigger(processingTime=trigger or trigger_interval(route)).start())
    started.set()
    return running["query"]


# ------------------------------------------------------------ window counts


def window_counts_stream(log: DataFrame) -> DataFrame:
    """Valid records per topic and five-minute event-time window, without a watermark.

    With no watermark no record is ever too late: a late record updates its
    own (old) window.  State holds one row per topic and window.
    """
    times = decode_values(log, of_fields(RECORD, "time"), T.MESSAGE_ID).where(F.col("time").isNotNull())
    records = distinct_stream_messages(times)
    return records.groupBy("topic", F.window("time", WINDOW).alias("w")).agg(F.count(F.lit(1)).alias("records"))


def latest_versions(changes: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """The newest version of each key in an append-only table of updated rows."""
    row = F.struct(*[F.col(v) for v in values])
    return (changes.groupBy(*key).agg(F.max_by(row, F.col("batch_id")).alias("_r"))
            .select(*key, *[F.col("_r")[v].alias(v) for v in values]))


def append_changes(path: str):
    """A foreachBatch sink appending updated rows with their batch id.

    The batch id is a partition, written with dynamic overwrite, so a
    replayed batch replaces its own rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        S.overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])
    return write


def stream_window_counts(spark: SparkSession, data_dir: str, target: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    log = read_table_stream(spark, data_dir, "message_log", T.LOG_SCHEMA, max_files_per_trigger)
    counts = window_counts_stream(log).select("topic", F.col("w.start").alias("window_start"),
                                              F.col("w.end").alias("window_end"), "records")
    path = f"{target}/window_counts"
    query = (counts.writeStream.outputMode("update").foreachBatch(append_changes(path))
             .option("checkpointLocation", f"{target}/_checkpoints/window_counts").start())
    run_to_end(query)
    changes = spark.read.schema("topic string, window_start timestamp, window_end timestamp, records bigint, "
                                "batch_id bigint").parquet(path)
    return latest_versions(changes, ["topic", "window_start"], ["window_end", "records"]) \
        .select("topic", "window_start", "window_end", "records")


# ----------------------------------------------------------- hot-key alerts


def stream_hot_key_alerts(spark: SparkSession, data_dir: str, target: str,
                          max_files_per_trigger: int | None = None, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Keys carrying more than ``share`` of a topic's messages in a log hour.

    The stream maintains message counts per (topic, hour, key), null keys
    included (a partial aggregate, so a hot key costs no more than any other);
    alerts are read from the latest counts.
    """
    log = read_table_stream(spark, data_dir, "message_log", T.LOG_SCHEMA, max_files_per_trigger)
    counts = (distinct_stream_messages(log)
              .select("topic", hour_start("timestamp").alias("hour_start"), utf8_text("key").alias("key"))
              .groupBy("topic", "hour_start", "key").agg(F.count(F.lit(1)).alias("messages")))
    path = f"{target}/key_counts"
    query = (counts.writeStream.outputMode("update").foreachBatch(append_changes(path))
             .option("checkpointLocation", f"{target}/_checkpoints/key_counts").start())
    run_to_end(query)
    changes = spark.read.schema("topic string, hour_start timestamp, key string, messages bigint, batch_id bigint") \
        .parquet(path)
    return hot_key_alerts(latest_versions(changes, ["topic", "hour_start", "key"], ["messages"]), share)


def hot_key_alerts(counts: DataFrame, share: float = HOT_KEY_SHARE) -> DataFrame:
    totals = counts.groupBy("topic", "hour_start").agg(F.sum("messages").alias("_total"))
    return (counts.where(F.col("key").isNotNull()).join(totals, ["topic", "hour_start"])
            .where(F.col("messages") > F.col("_total") * F.lit(share))
            .select("topic", "hour_start", "key", "messages",
                    (F.col("messages") / F.col("_total")).cast("double").alias("share")))


# ------------------------------------------------------- live metric tables


def _store_events(batch: DataFrame, path: str, batch_id: int) -> None:
    S.overwrite_partitions(batch.withColumn("_batch", F.lit(batch_id)), path, ["application_id", "_batch"])


METRIC_PARTITIONS = ["application_id", "batch_date"]


def upsert_metric_rows(spark: SparkSession, changed: DataFrame, table: str) -> None:
    """Replace the changed rows of the stored batch metrics table.

    The table is partitioned by (application_id, batch_date); only the
    partitions holding a changed batch are rewritten, with their unchanged
    rows carried over.  The rows are checkpointed first, so the rewrite never
    reads the files it replaces.  The first write needs no merge.
    """
    if path_exists(spark, table):
        changed = S.stable(changed)
        parts = changed.select(*METRIC_PARTITIONS).distinct()
        kept = (spark.read.schema(BATCH_METRICS_SCHEMA).parquet(table)
                .join(parts, METRIC_PARTITIONS, "left_semi")
                .join(changed.select(*BM.BATCH_KEY), BM.BATCH_KEY, "left_anti")
                .select(*BM.METRIC_COLUMNS))
        changed = S.stable(kept.unionByName(changed))
    S.overwrite_partitions(changed.select(*BM.METRIC_COLUMNS), table, METRIC_PARTITIONS)


def stream_batch_metrics(spark: SparkSession, data_dir: str, target: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the batch metrics table current as lifecycle events arrive in any order.

    Each micro-batch stores its events, recomputes only the batches those
    events can change (``batch_metrics.refresh_batch_metrics``) and rewrites
    just the (run, day) partitions holding them.  The table never depends on
    how events were split or ordered.
    """
    events_path, table = f"{target}/batch_events", f"{target}/batch_metrics"
    events = read_table_stream(spark, data_dir, "batch_events", T.BATCH_EVENT_SCHEMA, max_files_per_trigger)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.limit(1).count() == 0:
                return
            _store_events(batch, events_path, batch_id)
            touched = batch.select("application_id").distinct()
            stored = spark.read.schema(T.BATCH_EVENT_SCHEMA).parquet(events_path) \
                .join(touched, "application_id", "left_semi")
            if path_exists(spark, table):
                changed = BM.refresh_batch_metrics(stored, batch)
            else:
                changed = BM.build_batch_metrics(stored)
            upsert_metric_rows(spark, changed, table)
        finally:
            batch.unpersist()

    query = (events.writeStream.foreachBatch(update)
             .option("checkpointLocation", f"{target}/_checkpoints/batch_metrics").start())
    run_to_end(query)
    return read_stored(spark, table, BM.METRIC_COLUMNS, BATCH_METRICS_SCHEMA)


JOB_EVENT_SCHEMA = ("applicationId string, jobID int, kind string, eventTime timestamp, appName string, "
                    "master string, stageNames array<string>")


JOB_METRIC_PARTITIONS = ["application_id", "start_day"]


def upsert_job_rows(spark: SparkSession, changed: DataFrame, table: str) -> None:
    """Replace the changed rows of the stored job metrics table.

    The table is partitioned by (application_id, UTC day of the job's start),
    which never changes for a job, so a recomputed row always replaces its
    old version in place; unchanged rows of the rewritten partitions are
    carried over after a checkpoint.  The first write needs no merge.
    """
    changed = changed.withColumn("start_day", day_key("job_start_time"))
    if path_exists(spark, table):
        changed = S.stable(changed)
        parts = changed.select(*JOB_METRIC_PARTITIONS).distinct()
        kept = (spark.read.schema(JOB_METRICS_SCHEMA + ", start_day string").parquet(table)
                .join(parts, JOB_METRIC_PARTITIONS, "left_semi")
                .join(changed.select(*JM.JOB_KEY), JM.JOB_KEY, "left_anti"))
        changed = S.stable(kept.unionByName(changed))
    S.overwrite_partitions(changed.select(*JM.JOB_METRIC_COLUMNS, "start_day"), table, JOB_METRIC_PARTITIONS)


def stream_job_metrics(spark: SparkSession, data_dir: str, target: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the job metrics table current as job and batch events arrive.

    Both event streams are merged into one query (so updates of a run never
    race) and stored; each micro-batch recomputes only the jobs its events
    can change (``job_metrics.refresh_job_metrics``).  An end arriving before
    its start waits in the store until the start comes.
    """
    jobs_path, batches_path, table = f"{target}/job_events", f"{target}/batch_events", f"{target}/job_metrics"
    jobs = read_table_stream(spark, data_dir, "job_events", JOB_EVENT_SCHEMA, max_files_per_trigger) \
        .withColumn("_source", F.lit("job")).withColumn("application_id", F.col("applicationId"))
    batches = read_table_stream(spark, data_dir, "batch_events", T.BATCH_EVENT_SCHEMA, max_files_per_trigger) \
        .withColumn("_source", F.lit("batch"))
    merged = jobs.unionByName(batches, allowMissingColumns=True)
    job_cols = [c.split()[0] for c in JOB_EVENT_SCHEMA.split(", ")]

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.limit(1).count() == 0:
                return
            new_jobs = batch.where(F.col("_source") == "job").select(*job_cols, "application_id")
            new_batches = batch.where(F.col("_source") == "batch").select(*T.BATCH_EVENT_COLUMNS)
            _store_events(new_jobs, jobs_path, batch_id)
            _store_events(new_batches, batches_path, batch_id)
            touched = batch.select("application_id").distinct()
            stored_jobs = _read_store(spark, jobs_path, JOB_EVENT_SCHEMA + ", application_id string") \
                .join(touched, "application_id", "left_semi").select(*job_cols)
            stored_batches = _read_store(spark, batches_path, T.BATCH_EVENT_SCHEMA) \
                .join(touched, "application_id", "left_semi")
            if path_exists(spark, table):
                changed = JM.refresh_job_metrics(stored_jobs, stored_batches, new_jobs.select(*job_cols),
                                                 new_batches)
            else:
                changed = JM.build_job_metrics(stored_jobs, stored_batches)
            upsert_job_rows(spark, changed, table)
        finally:
            batch.unpersist()

    query = (merged.writeStream.foreachBatch(update)
             .option("checkpointLocation", f"{target}/_checkpoints/job_metrics").start())
    run_to_end(query)
    return read_stored(spark, table, JM.JOB_METRIC_COLUMNS, JOB_METRICS_SCHEMA + ", start_day string")


def _read_store(spark: SparkSession, path: str, schema) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# ------------------------------------------------------- job events of an engine

JOB_EVENT_LOG_SCHEMA = ("Event string, `Job ID` int, `Submission Time` bigint, `Completion Time` bigint, "
                        "`Stage Infos` array<struct<`Stage Name`: string>>")


def job_events_from_event_log(spark: SparkSession, application_id: str, app_name: str) -> DataFrame | None:
    """Job start and end events of an application from Spark's JSON event log.

    PySpark has no SparkListener, but an application run with
    ``spark.eventLog.enabled`` writes every ``SparkListenerJobStart`` and
    ``SparkListenerJobEnd`` to ``spark.eventLog.dir``; they are read here as a
    table with the listener's field names.  None when no event log is kept.
    """
    conf = spark.sparkContext.getConf()
    if conf.get("spark.eventLog.enabled", "false").lower() != "true":
        return None
    log_dir = conf.get("spark.eventLog.dir", None)
    if not log_dir:
        return None
    return job_events_from_log_files(spark, f"{log_dir.rstrip('/')}/{application_id}*", application_id,
                                     app_name, spark.sparkContext.master)


def job_events_from_log_files(spark: SparkSession, path: str, application_id: str, app_name: str,
                              master: str) -> DataFrame:
    raw = spark.read.schema(JOB_EVENT_LOG_SCHEMA).json(path)
    starts = raw.where(F.col("Event") == "SparkListenerJobStart").select(
        F.lit(application_id).alias("applicationId"), F.col("`Job ID`").alias("jobID"), F.lit("JobStart").alias("kind"),
        F.timestamp_millis(F.col("`Submission Time`")).alias("eventTime"), F.lit(app_name).alias("appName"),
        F.lit(master).alias("master"), F.col("`Stage Infos`.`Stage Name`").alias("stageNames"))
    ends = raw.where(F.col("Event") == "SparkListenerJobEnd").select(
        F.lit(application_id).alias("applicationId"), F.col("`Job ID`").alias("jobID"), F.lit("JobEnd").alias("kind"),
        F.timestamp_millis(F.col("`Completion Time`")).alias("eventTime"), F.lit(None).cast("string").alias("appName"),
        F.lit(None).cast("string").alias("master"), F.lit(None).cast("array<string>").alias("stageNames"))
    return starts.unionByName(ends)


# ---------------------------------------------------- entry points with their own folder


def land_topic_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_topic_stream(spark, data_dir, "lander_a", run_folder(spark, "land_topic_stream"))


def stream_window_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_window_counts(spark, data_dir, run_folder(spark, "stream_window_counts"))


def stream_batch_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_batch_metrics(spark, data_dir, run_folder(spark, "stream_batch_metrics"))


def stream_job_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_job_metrics(spark, data_dir, run_folder(spark, "stream_job_metrics"))


def stream_hot_key_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_hot_key_alerts(spark, data_dir, run_folder(spark, "stream_hot_key_alerts"))
