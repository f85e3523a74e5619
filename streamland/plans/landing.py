"""Landing jobs: from the topic log to the landed record table, with a ledger.

A landing batch

1. appends a *begin* row per partition to the app's offset ledger,
2. reads the messages of its offset ranges and writes kept records (partitioned
   by event day) and rejects (quarantine, with the reason), and
3. appends a *completion* row per partition.

A batch that is begun but not completed -- a crash between 1 and 3 -- never
counts: readers leave out what it wrote.  A restart reads its messages again
under a new batch key, so each message lands once wherever the restart begins.
Where a batch starts comes from the ledger, reconciled with the broker's
bounds (``operators.offsets.startup_offsets``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from streamland.functions.payload import DEVICE_STATUS, RECORD, event_day
from streamland.operators import offsets as OF
from streamland.operators.broadcast import join_small
from streamland.operators.records import decode_records, rejected_messages
from streamland.operators.routes import route_validation
from streamland.session import run_folder
from streamland.sinks import days
from streamland.sinks import tables as S
from streamland.sinks.files import path_exists, remove_own
from streamland.sources import tables as T

# Route problems that stop a job before it writes anything.  An app with no
# topics is not an error: it simply has nothing to land.
FATAL_FOR_BATCH = {"unknown_record_type"}
FATAL_FOR_STREAM = FATAL_FOR_BATCH | {"bad_interval_unit", "bad_interval"}
# Only where the route's own folder is written to.
FATAL_FOR_FOLDER = {"bad_target"}

# What a landing does with messages that cannot become records.
ON_ERROR_QUARANTINE = "quarantine"
ON_ERROR_DROP = "drop"
ON_ERROR_FAIL = "fail"

# Where a landing can be stopped on purpose, to exercise recovery.
STOP_AFTER_BEGIN = "begin"
STOP_AFTER_DATA = "data"


class LandingError(RuntimeError):
    """A landing job refused to start or to continue."""


def load_route(spark: SparkSession, data_dir: str, app: str, fatal: set[str] = FATAL_FOR_BATCH):
    """The app's route row, checked; raises before anything is written."""
    routes = T.read_routes(spark, data_dir).where(F.col("app_name") == app)
    checked = routes.join(route_validation(routes).groupBy("app_name")
                          .agg(F.collect_set("problem").alias("_problems")), "app_name", "left")
    rows = checked.limit(2).collect()
    if not rows:
        raise LandingError(f"no route configured for app {app!r}")
    problems = set(rows[0]["_problems"] or [])
    if problems & fatal:
        raise LandingError(f"route of app {app!r} cannot run: {sorted(problems & fatal)}")
    return rows[0]


def route_and_folder(spark: SparkSession, data_dir: str, app: str, target: str | None,
                     fatal: set[str] = FATAL_FOR_BATCH):
    """The app's checked route and the folder to land under: ``target``, or else the route's own."""
    route = load_route(spark, data_dir, app, fatal if target else fatal | FATAL_FOR_FOLDER)
    return route, target or route.target_dir


def app_messages(spark: SparkSession, data_dir: str, route) -> DataFrame:
    """The log rows of the route's topics (exact names); the filter reaches the scan."""
    return T.read_log(spark, data_dir).where(F.col("topic").isin(list(dict.fromkeys(route.topics))))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def commit_batch(records: DataFrame, rejects: DataFrame, ranges: DataFrame, app: str, target: str, batch_key: str,
                 seq: int, record: StructType = RECORD, clock=_now, stop_after: str | None = None) -> None:
    """Write one batch between its begin and completion rows.

    ``records`` has the message id and the record's fields, ``rejects`` the
    message id, text and reason, and ``ranges`` topic, partition, start_offset
    and end_offset for every partition of the batch, idle ones included.
    """
    spark, key = records.sparkSession, F.lit(batch_key).alias("batch_key")
    S.append_ledger(OF.ledger_rows(ranges, app, batch_key, seq, clock(), completed=False), target)
    if stop_after == STOP_AFTER_BEGIN:
        return
    days.finish_replacements(spark, f"{target}/{S.RECORDS}", S.stored_schema(record))
    S.write_records(records.select("*", key, event_day(record).alias("date")), target, record)
    S.write_rejects(rejects.select("*", key), target)
    if stop_after == STOP_AFTER_DATA:
        return
    S.append_ledger(OF.ledger_rows(ranges, app, batch_key, seq + 1, clock(), completed=True), target)


def land_batch(spark: SparkSession, messages: DataFrame, ranges: DataFrame, app: str, target: str,
               batch_key: str, seq: int, clock=_now, stop_after: str | None = None, in_range: bool = False,
               record: StructType = RECORD, on_error: str = ON_ERROR_QUARANTINE) -> None:
    """Decode the messages of a batch's ranges and land them.

    ``ranges`` has one row per partition, so it is joined by broadcast when
    small.  ``in_range`` says the messages are already exactly the batch's, and
    skips that join.

    ``on_error`` decides what happens to messages that cannot become records:
    'quarantine' keeps them apart with their reason, 'drop' discards them and
    'fail' stops the batch before anything is written.
    """
    if in_range:
        scoped = messages
    else:
        live = ranges.where(F.col("start_offset") < F.col("end_offset")) \
            .select("topic", "partition", F.col("start_offset").alias("_s"), F.col("end_offset").alias("_e"))
        scoped = (join_small(messages, live, ["topic", "partition"])
                  .where((F.col("offset") >= F.col("_s")) & (F.col("offset") < F.col("_e"))))
    # Rejects are found in a pass of their own, so the text of kept messages is neither shuffled nor stored.
    rejects = rejected_messages(scoped)
    if on_error == ON_ERROR_FAIL and not rejects.isEmpty():
        raise LandingError(f"app {app!r}: batch {batch_key} holds messages that are not records")
    if on_error == ON_ERROR_DROP:
        rejects = rejects.limit(0)
    commit_batch(decode_records(scoped, record=record), rejects, ranges, app, target, batch_key, seq, record, clock,
                 stop_after)


def _next_seq(ledger: DataFrame, app: str) -> int:
    return (ledger.where(F.col("app_name") == app).agg(F.max("seq")).first()[0] or 0) + 1


def resume_and_land(spark: SparkSession, messages: DataFrame, ledger: DataFrame, bounds: DataFrame,
                    routes: DataFrame, app: str, target: str, allow_loss: bool = True, clock=_now,
                    stop_after: str | None = None) -> DataFrame:
    """Land everything from each partition's start offset to its latest, as one batch.

    Returns the per-partition start plan.  Fails on offsets lost to
    retention unless ``allow_loss``.
    """
    plan = S.stable(OF.startup_offsets(ledger, bounds, routes.where(F.col("app_name") == app)))
    if not allow_loss and plan.where(F.col("reason") == OF.REASON_EXPIRED).limit(1).count():
        raise LandingError(f"app {app!r} would skip offsets removed by retention; allow_loss is off")
    ranges = plan.select("topic", "partition", "start_offset", F.col("latest").alias("end_offset"))
    if ranges.where(F.col("start_offset") < F.col("end_offset")).limit(1).count() == 0:
        return plan
    seq = _next_seq(ledger, app)
    land_batch(spark, messages, ranges, app, target, f"{new_run_id()}-{seq}", seq, clock, stop_after,
               record=S.record_type(spark, target))
    return plan


def land_new_messages(spark: SparkSession, messages: DataFrame, app: str, target: str, record: StructType = RECORD,
                      clock=_now, stop_after: str | None = None, on_error: str = ON_ERROR_QUARANTINE) -> bool:
    """Land every message that the app's ledger under ``target`` does not cover yet, as one batch.

    A partition resumes after its last completed batch, at the start of an
    unfinished one, or at its first message if it was never read.  Partitions
    with nothing new get an empty range.  The ranges come from a scan of the
    offsets alone.  Returns False, writing nothing, when nothing is new.
    """
    ledger = S.read_own_ledger(spark, target)
    resume = (OF.resume_offsets(ledger.where(F.col("app_name") == app))
              .select("topic", "partition", "resume_offset"))
    seen = messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("_first"), (F.max("offset") + 1).alias("_end"))
    start = F.coalesce("resume_offset", "_first")
    ranges = S.stable(seen.join(resume, ["topic", "partition"], "full").select(
        "topic", "partition", start.alias("start_offset"), F.greatest("_end", start).alias("end_offset")))
    if ranges.where(F.col("start_offset") < F.col("end_offset")).isEmpty():
        return False
    seq = _next_seq(ledger, app)
    land_batch(spark, messages, ranges, app, target, f"{new_run_id()}-{seq}", seq, clock, stop_after,
               record=S.record_type(spark, target, record), on_error=on_error)
    return True


def land_topic_batch(spark: SparkSession, data_dir: str, app: str = "lander_a", target: str | None = None,
                     clock=_now, stop_after: str | None = None, on_error: str = ON_ERROR_QUARANTINE) -> DataFrame:
    """Land every message of one app's topics and return the landed table.

    Positions come from the app's own ledger under ``target``, so a second run
    over the same log finds nothing new and adds no rows.
    """
    route, target = route_and_folder(spark, data_dir, app, target)
    land_new_messages(spark, app_messages(spark, data_dir, route), app, target, RECORD, clock, stop_after, on_error)
    return S.read_landed(spark, target)


def land_record_type(spark: SparkSession, log: DataFrame, topic: str, record: StructType, target: str,
                     clock=_now, stop_after: str | None = None, on_error: str = ON_ERROR_QUARANTINE) -> DataFrame:
    """Land one topic's messages as records of any declared type, and return the landed table.

    ``target`` is the record type's own folder: its table, quarantine and
    ledger lie apart from those of other types.  The record's first timestamp
    field gives the event day.  Running it again adds only new messages.
    """
    land_new_messages(spark, log.where(F.col("topic") == topic), topic, target, record, clock, stop_after, on_error)
    return S.read_landed(spark, target, record)


def restart_landing(spark: SparkSession, data_dir: str, app: str = "lander_c", allow_loss: bool = True,
                    target: str | None = None, clock=_now, stop_after: str | None = None) -> DataFrame:
    """Resume an app from its ledger, reconciled with broker bounds, and return what landed.

    The ledger is the stored one plus the rows this job appended under
    ``target``; new rows continue the app's seq.
    """
    route, target = route_and_folder(spark, data_dir, app, target)
    ledger = T.read_ledger(spark, data_dir).unionByName(S.read_own_ledger(spark, target))
    resume_and_land(spark, app_messages(spark, data_dir, route), ledger, T.read_bounds(spark, data_dir),
                    T.read_routes(spark, data_dir), app, target, allow_loss, clock, stop_after)
    return S.read_landed(spark, target)


def replay_rounds(plan: DataFrame, span: int) -> DataFrame:
    """Bounded rounds per partition: [s, min(s + span, latest)) from the start offset on."""
    todo = plan.where(F.col("latest") > F.col("start_offset"))
    n = F.ceil((F.col("latest") - F.col("start_offset")) / F.lit(span)).cast("int")
    rounds = todo.withColumn("round", F.explode(F.sequence(F.lit(1), n)))
    start = F.col("start_offset") + (F.col("round") - 1) * span
    return rounds.select("app_name", "topic", "partition", F.col("round").cast("int"),
                         start.alias("start_offset"), F.least(start + span, F.col("latest")).alias("end_offset"))


def catch_up_replay(spark: SparkSession, data_dir: str, app: str = "lander_c", span: int = 1000,
                    target: str | None = None, clock=_now) -> DataFrame:
    """Catch an app up to the end of the log in rounds of at most ``span`` offsets per partition.

    Each round is one landing batch with its own ledger rows, so the work of a
    batch stays bounded however far behind the app is.  The log is scanned
    once: the messages of the catch-up window are staged, tagged with their
    round, into a table partitioned by round under ``target``, and each round
    reads only its own partition.  An unfinished batch before the window stays
    unfinished, so nothing it wrote counts; the rounds land its messages anew
    under keys of their own.  Returns one row per partition and round
    with the distinct messages the round covers.
    """
    route, target = route_and_folder(spark, data_dir, app, target)
    ledger = T.read_ledger(spark, data_dir).unionByName(S.read_own_ledger(spark, target))
    routes = T.read_routes(spark, data_dir).where(F.col("app_name") == app)
    plan = OF.startup_offsets(ledger, T.read_bounds(spark, data_dir), routes)
    rounds = S.stable(replay_rounds(plan, span))
    window = plan.where(F.col("latest") > F.col("start_offset")) \
        .select("topic", "partition", F.col("start_offset").alias("_s0"), F.col("latest").alias("_e"))
    run_id = new_run_id()
    staging = f"{target}/_staging/{run_id}"
    staged = (join_small(app_messages(spark, data_dir, route), window, ["topic", "partition"])
              .where((F.col("offset") >= F.col("_s0")) & (F.col("offset") < F.col("_e")))
              .withColumn("round", (F.call_function("div", F.col("offset") - F.col("_s0"), F.lit(span)) + 1)
                          .cast("int"))
              .drop("_s0", "_e"))
    staged.write.mode("overwrite").partitionBy("round").parquet(staging)
    stored = spark.read.schema(StructType(T.LOG_SCHEMA.fields + [StructField("round", IntegerType())])) \
        .parquet(staging)
    found = stored.groupBy("topic", "partition", "round").agg(F.countDistinct("offset").alias("messages"))
    counted = S.stable(rounds.join(found, ["topic", "partition", "round"], "left")
                       .withColumn("messages", F.coalesce("messages", F.lit(0)).cast("long")))
    last_round = rounds.agg(F.max("round")).first()[0] or 0
    seq = _next_seq(ledger, app)
    for r in range(1, last_round + 1):
        batch = rounds.where(F.col("round") == r).select("topic", "partition", "start_offset", "end_offset")
        land_batch(spark, stored.where(F.col("round") == r).drop("round"), batch, app, target, f"{run_id}-{r}", seq,
                   clock, in_range=True)
        seq += 2
    remove_own(spark, staging)
    return counted.select("app_name", "topic", "partition", "round", "start_offset", "end_offset", "messages")


def reland_event_day(spark: SparkSession, data_dir: str, app: str = "lander_a", day: str = "20260309",
                     target: str | None = None) -> DataFrame:
    """Rebuild one event day of the app's landed table from the log.

    Only the ``date=day`` partition is replaced; other days' files are not
    touched.  Messages that the app has not landed yet are left to its next
    landing.  Returns the day's rows read back.
    """
    route, target = route_and_folder(spark, data_dir, app, target)
    if not path_exists(spark, f"{target}/{S.RECORDS}"):
        land_topic_batch(spark, data_dir, app, target)
    landed = S.stable(OF.resume_offsets(S.read_own_ledger(spark, target).where(F.col("app_name") == app))
                      .select("topic", "partition", "resume_offset"))
    reached = (join_small(app_messages(spark, data_dir, route), landed, ["topic", "partition"])
               .where(F.col("offset") < F.col("resume_offset")))
    record = S.record_type(spark, target)
    rows = (decode_records(reached, record=record).withColumn("date", event_day(record)).where(F.col("date") == day)
            .withColumn("batch_key", F.lit(f"reland-{new_run_id()}")))
    recovered = S.read_records(spark, target).where((F.col("date") == day) & F.col("item").isNotNull())
    days.replace_days(recovered.unionByName(rows, allowMissingColumns=True), f"{target}/{S.RECORDS}",
                      S.stored_schema(record), [day])
    return S.read_landed(spark, target).where(F.col("date") == day)


def landed_day_range(spark: SparkSession, data_dir: str, start_day: str = "20260305", end_day: str = "20260307",
                     app: str = "lander_a", target: str | None = None) -> DataFrame:
    """Landed records of event days start_day..end_day (inclusive), reading only those partitions."""
    route, target = route_and_folder(spark, data_dir, app, target)
    if not path_exists(spark, f"{target}/{S.RECORDS}"):
        land_topic_batch(spark, data_dir, app, target)
    return S.read_landed(spark, target).where(F.col("date").between(start_day, end_day))


# ---------------------------------------------------------------- entry points that pick their own folder


def land_topic_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``land_topic_batch`` for 'lander_a' into a fresh folder under the shared checkpoint root."""
    return land_topic_batch(spark, data_dir, "lander_a", run_folder(spark, "land_topic_batch"))


def land_record_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device status messages landed as a record type of their own."""
    return land_record_type(spark, T.read_status_log(spark, data_dir), "device_status", DEVICE_STATUS,
                            run_folder(spark, "land_record_type"))


def restart_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restart_landing(spark, data_dir, "lander_c", True, run_folder(spark, "restart_landing"))


def catch_up_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catch_up_replay(spark, data_dir, "lander_c", 1000, run_folder(spark, "catch_up_replay"))


def reland_event_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reland_event_day(spark, data_dir, "lander_a", "20260309", run_folder(spark, "reland_event_day"))


def landed_day_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_day_range(spark, data_dir, "20260305", "20260307", "lander_a",
                            run_folder(spark, "landed_day_range"))

