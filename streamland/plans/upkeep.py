"""Upkeep of a landed table: audit and repair, compaction, new fields, recovery of rejects, and erasure.

Every job here rewrites only the event days that need it, through
``sinks.days``, so a crash neither loses nor doubles rows.  None of them may run
while a landing writes to the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from streamland.functions.payload import (RECORD, decode_values, event_day, holds_records, may_hold, parse_wire, record_texts,
                                          typed_fields)
from streamland.operators.broadcast import join_small
from streamland.operators.marks import marked, message_set
from streamland.operators.offsets import resume_offsets
from streamland.operators.records import decode_records
from streamland.plans.landing import app_messages, load_route, new_run_id
from streamland.sinks import days
from streamland.sinks import tables as S
from streamland.sinks.files import path_exists
from streamland.sources.tables import MESSAGE_ID, deal_by_size, distinct_messages

MISSING = "missing"
REPEATED = "repeated"


def _of_days(chosen: list[str]) -> Column:
    return F.coalesce("date", F.lit(days.NO_DAY)).isin(chosen)


def _day_names(rows: DataFrame) -> list[str]:
    """The days that rows belong to, one name a day."""
    return [row[0] for row in rows.select(F.coalesce("date", F.lit(days.NO_DAY))).distinct().collect()]


def _evenly(rows: DataFrame) -> DataFrame:
    """Rows of a landed table dealt to equal tasks; a scan puts its few large files together, and its many small ones."""
    return deal_by_size(rows, MESSAGE_ID)


def messages_landed(spark: SparkSession, messages: DataFrame, app: str, target: str) -> DataFrame:
    """The messages that the app's ledger under ``target`` covers; all of them if it has no ledger there."""
    if not path_exists(spark, f"{target}/{S.LEDGER}"):
        return messages
    reached = resume_offsets(S.read_own_ledger(spark, target).where(F.col("app_name") == app)) \
        .select("topic", "partition", "resume_offset")
    return (join_small(messages, reached, ["topic", "partition"]).where(F.col("offset") < F.col("resume_offset"))
            .drop("resume_offset"))


# ------------------------------------------------------------------- repair


def audit_landed(spark: SparkSession, messages: DataFrame, target: str, record: StructType = RECORD) -> DataFrame:
    """Messages that the landed table lacks or holds more than once: id, ``date``, ``fault`` and ``copies``.

    Only message ids, days and one field of the log are compared.  Rows whose
    message has left the log are not at fault unless they are repeated, and
    records recovered from a message that held several are never at fault.
    """
    times = StructType([f for f in record.fields if isinstance(f.dataType, TimestampType)][:1])
    # Days as numbers, since text would make Spark sort all ids to group them.
    day = lambda name, date: date.cast("int").alias(name)
    none = F.lit(None).cast("int")
    due = decode_values(messages, times, MESSAGE_ID).select(
        *MESSAGE_ID, F.lit(0).alias("rows"), day("due", event_day(times)), day("held", none))
    held = S.read_records(spark, target, record).where(F.col("item").isNull()).select(
        *MESSAGE_ID, F.lit(1).alias("rows"), day("due", none), day("held", F.col("date")))
    found = deal_by_size(due.unionByName(held), MESSAGE_ID).groupBy(*MESSAGE_ID).agg(
        F.sum("rows").alias("copies"), F.max("due").alias("due"), F.max("held").alias("held"))
    missing = F.col("copies") == 0
    return found.where("copies <> 1").select(
        *MESSAGE_ID, F.lpad(F.when(missing, F.col("due")).otherwise(F.col("held")).cast("string"), 8, "0").alias("date"),
        F.when(missing, MISSING).otherwise(REPEATED).alias("fault"), "copies")


def repair_landed(spark: SparkSession, messages: DataFrame, target: str, record: StructType = RECORD,
                  stop_after: str | None = None) -> DataFrame:
    """Land missing messages from the log, remove surplus copies, and return what was at fault.

    Days without a fault keep their files.
    """
    record = S.record_type(spark, target, record)
    table, schema = f"{target}/{S.RECORDS}", S.stored_schema(record)
    if path_exists(spark, table):
        days.finish_replacements(spark, table, schema)
    faults = S.stable(audit_landed(spark, messages, target, record))
    faulty = _day_names(faults)
    if not faulty:
        return faults
    at_fault = lambda fault: S.stable(message_set(faults.where(F.col("fault") == fault), messages))
    held = marked(_evenly(S.read_records(spark, target, record).where(_of_days(faulty))), at_fault(REPEATED), "_again")
    again = F.col("_again") | F.col("item").isNotNull()
    held = held.where(~again).unionByName(held.where(again).dropDuplicates([*MESSAGE_ID, "item"]))
    missing = marked(messages, at_fault(MISSING), "_lost").where("_lost")
    added = decode_records(missing, record=record).select(
        "*", event_day(record).alias("date"), F.lit(f"repair-{new_run_id()}").alias("batch_key"))
    days.replace_days(held.unionByName(added, allowMissingColumns=True), table, schema, stop_after=stop_after)
    return faults


def landing_repair(spark: SparkSession, data_dir: str, target: str, app: str = "lander_a") -> DataFrame:
    """Audit an app's landed table under ``target`` against the log, repair it, and return the faults found."""
    messages = app_messages(spark, data_dir, load_route(spark, data_dir, app))
    return repair_landed(spark, messages_landed(spark, messages, app, target), target)


# --------------------------------------------------------------- compaction


def compact_landed_days(spark: SparkSession, target: str, before: str, record: StructType = RECORD,
                        stop_after: str | None = None) -> DataFrame:
    """Gather the files of each day before ``before`` ('yyyyMMdd') into one, or into files of about 128 MB.

    Returns ``date, records, files_before, files_after`` for every such day
    with landed rows.  Days that are compact already, open days and rows
    without a date keep their files.  Rows of batches still under way are kept
    as they are, but not counted.
    """
    table, schema = f"{target}/{S.RECORDS}", S.stored_schema(S.record_type(spark, target, record))
    days.finish_replacements(spark, table, schema)
    closed = lambda: spark.read.schema(schema).parquet(table).where(F.col("date") < before)
    found = S.stable(days.day_files(closed()))
    loose = [row.date for row in found.where(F.col("files") > F.ceil(F.col("bytes") / days.FILE_BYTES)).collect()]
    if loose:
        days.replace_days(closed().where(F.col("date").isin(loose)), table, schema, stop_after=stop_after)
    counted = S.of_finished_batches(closed(), target).groupBy("date").agg(F.count("*").alias("records"))
    after = days.day_files(closed()).select("date", F.col("files").alias("files_after"))
    return (counted.join(found.select("date", F.col("files").alias("files_before")), "date").join(after, "date")
            .select("date", "records", "files_before", "files_after"))


# --------------------------------------------------------------- new fields


def widen_landed(spark: SparkSession, messages: DataFrame, target: str, field: StructField,
                 record: StructType = RECORD, stop_after: str | None = None) -> DataFrame:
    """Add a payload field to a landed table, fill it from each row's own message, and return the table.

    Records recovered from a message that held several have no value for it.
    Only days with a value for the field are rewritten; elsewhere the missing
    column reads as null.  Later landings fill the field too.  A table that has
    the field already stays as it is.
    """
    record = S.record_type(spark, target, record)
    if field.name not in record.names:
        wider = StructType([*record.fields, field])
        table, schema = f"{target}/{S.RECORDS}", S.stored_schema(wider)
        days.finish_replacements(spark, table, S.stored_schema(record))
        times = [f for f in record.fields if isinstance(f.dataType, TimestampType)][:1]
        sent = decode_values(messages.where(may_hold("value", field.name)), StructType([*times, field]), MESSAGE_ID)
        # Exploded instead of filtered: Spark would compute the field once for the filter and again for the result.
        value = F.explode(F.when(F.col(field.name).isNotNull(), F.array(field.name))).alias(field.name)
        values = S.stable(distinct_messages(sent.select(*MESSAGE_ID, value, event_day(StructType(times)).alias("date"))))
        rows = spark.read.schema(S.stored_schema(record)).parquet(table).where(_of_days(_day_names(values)))
        filled = _evenly(rows).join(values.drop("date"), MESSAGE_ID, "left")
        days.replace_days(filled, table, schema, stop_after=stop_after)
        if not stop_after:
            S.keep_record_type(spark, target, wider)
    return S.read_landed(spark, target)


def widen_landed_table(spark: SparkSession, data_dir: str, target: str, field: StructField,
                       app: str = "lander_a") -> DataFrame:
    """Add a field that producers began to send to an app's landed table."""
    return widen_landed(spark, app_messages(spark, data_dir, load_route(spark, data_dir, app)), target, field)


# ------------------------------------------------------- recovery of rejects


def recover_rejects(spark: SparkSession, target: str, record: StructType = RECORD,
                    stop_after: str | None = None) -> DataFrame:
    """Land the records of quarantined messages that are JSON arrays of objects, and return what this run landed.

    Every object becomes a row with its place in the array as ``item``, equal
    ones included, and its message leaves the quarantine.  Messages with an
    empty array or any other element stay there.  Only days that gain rows are
    rewritten.  All rows land in one step, so after a crash the next run either
    starts anew or only clears the quarantine of what has landed.
    """
    record = S.record_type(spark, target, record)
    table, schema = f"{target}/{S.RECORDS}", S.stored_schema(record)
    quarantine = f"{target}/{S.REJECTS}"
    if path_exists(spark, table):
        days.finish_replacements(spark, table, schema)
    if path_exists(spark, quarantine):
        days.finish_replacements(spark, quarantine, S.QUARANTINE_SCHEMA, "batch_key")
    found = S.stable(S.read_rejects(spark, target).where(holds_records("message"))
                     .select(*MESSAGE_ID, "message", "batch_key"))
    recovered = S.read_records(spark, target, record).where(F.col("item").isNotNull()).select(*MESSAGE_ID).distinct()
    new = found.drop("batch_key").dropDuplicates(MESSAGE_ID).join(recovered, MESSAGE_ID, "left_anti")
    items = new.select(*MESSAGE_ID, F.posexplode(record_texts("message")).alias("_at", "_text"))
    rows = S.stable(items.select(*MESSAGE_ID, (F.col("_at") + 1).alias("item"), "_text",
                                 parse_wire("_text", record).alias("_wire"))
                    .select(*MESSAGE_ID, "item", *typed_fields("_wire", "_text", record))
                    .withColumns({"date": event_day(record), "batch_key": F.lit(f"recover-{new_run_id()}")}))
    gaining = _day_names(rows)
    if gaining:
        held = S.read_stored(spark, target, record).where(_of_days(gaining))
        days.replace_days(held.unionByName(rows), table, schema, stop_after=stop_after)
    if not stop_after:
        _remove_rejects(spark, target, found.select(*MESSAGE_ID, "batch_key"))
    return rows.drop("batch_key")


def _remove_rejects(spark: SparkSession, target: str, leaving: DataFrame) -> None:
    """Take messages out of the quarantine, rewriting only the batches that held any of them."""
    batches = [row.batch_key for row in leaving.select("batch_key").distinct().collect()]  # a row a landing batch
    if batches:
        quarantine = f"{target}/{S.REJECTS}"
        held = spark.read.schema(S.QUARANTINE_SCHEMA).parquet(quarantine).where(F.col("batch_key").isin(batches))
        days.replace_days(held.join(leaving.select(*MESSAGE_ID).distinct(), MESSAGE_ID, "left_anti"), quarantine,
                          S.QUARANTINE_SCHEMA, batches, by="batch_key")


# ------------------------------------------------------------------ erasure


def messages_before_deletion(messages: DataFrame) -> DataFrame:
    """The set of the messages that came before the last null value sent for their key, as bitmaps.

    Keys are compared byte for byte, and the order is that of the log: time,
    partition, offset.  Messages without a key are never among them.
    """
    sent = F.struct("timestamp", "partition", "offset")
    keyed = messages.where(F.col("key").isNotNull())
    deleted = (keyed.where(F.col("value").isNull()).groupBy("topic", "key").agg(F.max(sent).alias("_deleted")))
    return message_set(join_small(keyed.select(*MESSAGE_ID, "timestamp", "key"), deleted, ["topic", "key"])
                       .where(sent < F.col("_deleted")))


def erase_deleted(spark: SparkSession, messages: DataFrame, target: str, record: StructType = RECORD,
                  stop_after: str | None = None) -> DataFrame:
    """Erase what was sent for a key before its deletion from a landed table and its quarantine; return the table.

    Files are rewritten, so none of the table holds an erased row, not even
    those of unfinished batches.  Days without erased rows keep their files.
    A later ``repair_landed`` from a log that still holds the messages would
    land them again, so the log's own retention must have removed them by then.
    """
    record = S.record_type(spark, target, record)
    table, schema = f"{target}/{S.RECORDS}", S.stored_schema(record)
    erased = S.stable(messages_before_deletion(messages))
    if path_exists(spark, table):
        days.finish_replacements(spark, table, schema)
        held = marked(_evenly(S.read_stored(spark, target, record)), erased, "_erased")
        changed = _day_names(held.where("_erased"))
        if changed:
            days.replace_days(held.where(_of_days(changed) & ~F.col("_erased")), table, schema, changed, stop_after)
    quarantine = f"{target}/{S.REJECTS}"
    if path_exists(spark, quarantine) and not stop_after:
        days.finish_replacements(spark, quarantine, S.QUARANTINE_SCHEMA, "batch_key")
        rejects = spark.read.schema(S.QUARANTINE_SCHEMA).parquet(quarantine)
        _remove_rejects(spark, target, S.stable(marked(rejects, erased, "_erased").where("_erased").select(*MESSAGE_ID, "batch_key")))
    return S.read_records(spark, target, record).select(*MESSAGE_ID, *S.landed_columns(record))


def erase_deleted_devices(spark: SparkSession, data_dir: str, target: str, app: str = "lander_a") -> DataFrame:
    """Erase from an app's landed table what devices had sent before a null message deleted their key."""
    return erase_deleted(spark, app_messages(spark, data_dir, load_route(spark, data_dir, app)), target)
