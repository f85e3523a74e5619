"""Replacing, repairing, compacting and widening days of a landed table, also when a job stops midway."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamland.functions.payload import RECORD, may_hold, text_only
from streamland.operators import marks
from streamland.plans import landing as L
from streamland.plans import upkeep as U
from streamland.plans.tables import dedup_landed
from streamland.sinks import days
from streamland.sinks import tables as S
from streamland.sinks.files import input_bytes
from streamland.sources import tables

STOPS = [None, days.STOP_AFTER_COPY, days.STOP_AFTER_JOURNAL, days.STOP_BEFORE_CLOSING]


def messages(spark, numbers):
    """Made-up messages, three a day, some without a time and every fifth with a text field ``fw``."""
    value = F.concat(F.lit('{"int":'), F.col("id").cast("string"),
                     F.when(F.col("id") % 7 != 0, F.concat(F.lit(',"time":'), (F.expr("id div 3") * 86_400_000).cast("string"))).otherwise(""),
                     F.when(F.col("id") % 5 == 0, F.concat(F.lit(',"fw":"v'), F.col("id").cast("string"), F.lit('"'))).otherwise(',"fw":1.5'),
                     F.lit("}"))
    return numbers.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                          F.current_timestamp().alias("timestamp"), F.lit(None).cast("binary").alias("key"),
                          F.encode(value, "UTF-8").alias("value"))


def table_rows(spark, target):
    return Counter((r.offset, r.int, r.date) for r in S.read_records(spark, target).collect())


def files_of(target):
    return {os.path.join(folder, name) for folder, _, names in os.walk(f"{target}/records") for name in names
            if name.endswith(".parquet")}


@pytest.fixture()
def log(spark):
    return messages(spark, spark.range(30))


@pytest.mark.parametrize("stop", STOPS)
def test_repair_finds_and_mends_faults_wherever_it_stopped(spark, scratch, log, stop):
    L.land_new_messages(spark, log, "a", f"{scratch}/sound")
    sound = S.read_records(spark, f"{scratch}/sound")
    want, target = table_rows(spark, f"{scratch}/sound"), f"{scratch}/damaged"
    kept = sound.where(~F.col("offset").isin(4, 7, 29))
    S.write_records(kept.unionByName(kept.where("offset in (10, 14)")).unionByName(kept.where("offset = 10")), target)
    faults = {(r.offset, r.fault, r.copies, r.date) for r in U.audit_landed(spark, log, target).collect()}
    assert faults == {(4, "missing", 0, "19700102"), (7, "missing", 0, None), (29, "missing", 0, "19700110"),
                      (10, "repeated", 3, "19700104"), (14, "repeated", 2, None)}
    before = files_of(target)
    U.repair_landed(spark, log, target, stop_after=stop)
    if stop:
        assert table_rows(spark, target) in ([want] if stop != days.STOP_AFTER_COPY else [table_rows(spark, target)])
        U.repair_landed(spark, log, target)
    assert table_rows(spark, target) == want
    assert U.audit_landed(spark, log, target).isEmpty()
    assert {path for path in before if "19700103" in path} <= files_of(target)
    assert U.repair_landed(spark, log, target).isEmpty()


@pytest.mark.parametrize("stop", STOPS)
def test_compaction_keeps_rows_and_open_days_wherever_it_stopped(spark, scratch, log, stop):
    target = f"{scratch}/landed"
    for upto in (8, 13, 30):
        L.land_new_messages(spark, log.where(F.col("offset") < upto), "a", target)
    S.write_records(S.read_records(spark, target).where("offset = 1"), target)  # an equal row
    want, before = table_rows(spark, target), files_of(target)
    if stop:
        U.compact_landed_days(spark, target, "19700105", stop_after=stop)
        assert table_rows(spark, target) == want
    found = {r.date: (r.records, r.files_before, r.files_after) for r in U.compact_landed_days(spark, target, "19700105").collect()}
    assert table_rows(spark, target) == want
    assert {day: (n, after) for day, (n, _, after) in found.items()} == {
        "19700101": (3, 1), "19700102": (3, 1), "19700103": (2, 1), "19700104": (3, 1)}
    after = files_of(target)
    assert {path for path in before if "date=1970010" not in path or path.split("date=")[1][:8] >= "19700105"} <= after
    again = U.compact_landed_days(spark, target, "19700105").collect()
    assert all(r.files_before == r.files_after for r in again) and files_of(target) == after


@pytest.mark.parametrize("stop", STOPS)
def test_a_new_field_is_filled_for_old_and_later_rows(spark, scratch, log, stop):
    target = f"{scratch}/landed"
    L.land_new_messages(spark, log.where("offset < 20"), "a", target)
    if stop:
        U.widen_landed(spark, log, target, text_only("fw"), stop_after=stop)
    U.widen_landed(spark, log.where("offset < 20"), target, text_only("fw"))
    L.land_new_messages(spark, log, "a", target)
    files = files_of(target)
    landed = U.widen_landed(spark, log, target, text_only("fw"))
    assert landed.columns == [*RECORD.names, "fw", "date"] and files_of(target) == files
    assert {r.int: r.fw for r in landed.collect()} == {i: f"v{i}" if i % 5 == 0 else None for i in range(30)}
    assert landed.count() == 30


@pytest.mark.parametrize("sizes", [[("", 3), ("a", 4), ("b", 50), ("c", 1)], [("a", 950), ("b", 10), ("c", 10), ("d", 201)],
                                   [(str(day), 60) for day in range(300)]])
def test_no_task_writes_more_than_a_file(sizes, monkeypatch):
    monkeypatch.setattr(days, "FILE_BYTES", 100)
    tasks = Counter()
    for (day, size), (named, first, files) in zip(sizes, days.places_of_files(sizes, 4), strict=True):
        assert named == day and files == -(-size // 100)
        tasks.update({first + part: size / files for part in range(files)})
    assert max(tasks.values()) <= 100 and set(tasks) == set(range(len(tasks)))


def test_copies_are_removed_without_gathering_days(spark, scratch):
    copies = spark.range(200).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), (F.col("id") % 150).alias("offset"), F.lit("x").alias("string"),
        F.lit(None).cast("timestamp").alias("time"), F.lit(1).alias("int"), F.lit(True).alias("bool"),
        F.when(F.col("id") % 150 % 3 > 0, F.concat(F.lit("2026030"), F.col("id") % 150 % 3)).alias("date"))
    copies.write.partitionBy("date").parquet(f"{scratch}/landed")
    joined = []
    stable, S.stable = S.stable, lambda rows: joined.append(rows._jdf.queryExecution().analyzed().toString()) or stable(rows)
    try:
        left = dedup_landed(spark, f"{scratch}/landed").collect()
    finally:
        S.stable = stable
    assert sorted(r.offset for r in left) == list(range(150)) and "Join" not in joined[0]


def test_a_day_can_lose_all_its_rows(spark, scratch, log):
    target = f"{scratch}/landed"
    L.land_new_messages(spark, log, "a", target)
    rows = S.read_records(spark, target)
    days.replace_days(rows.limit(0), f"{target}/records", S.stored_schema(RECORD), ["19700102", days.NO_DAY])
    assert {r.date for r in S.read_records(spark, target).collect()} == {f"197001{d:02}" for d in range(1, 11) if d != 2}


# Made-up array messages and the records they hold; those with None are not to be recovered.
ARRAYS = [(' [{"int":1,"time":86400000},{"string":12.50},{"int":1,"time":86400000}] rest', [(1, None), (None, "12.50"), (1, None)]),
          ('[{"string":"\\u00015 [\\"1,2\\"]","x":{"int":9}}]', [(None, '\x015 ["1,2"]')]), ('[{}]', [(None, None)]),
          ('[{"string":1e400,"int":-0}]', [(0, "1e400")]), ("[]", None), ("[1]", None), ('[{"int":1},null]', None),
          ('["{}"]', None), ('[{"int":1}', None), ('[{"int":1},[]]', None), ('[[{"int":1}]]', None), ("", None), ("{} [{}]", None)]


@pytest.mark.parametrize("stop", STOPS)
def test_records_of_arrays_are_recovered_once_wherever_it_stopped(spark, scratch, log, stop):
    target = f"{scratch}/landed"
    sent = spark.createDataFrame([("t", 1, i, dt.datetime(2026, 3, 2), None, text.encode()) for i, (text, _) in enumerate(ARRAYS)],
                                 log.schema)
    L.land_new_messages(spark, log.unionByName(sent).unionByName(sent), "a", target)
    before, rejects = table_rows(spark, target), {r.offset for r in S.read_rejects(spark, target).collect()}
    if stop:
        U.recover_rejects(spark, target, stop_after=stop)
    landed = U.recover_rejects(spark, target).count()
    held = S.read_records(spark, target).where("item is not null").collect()
    want = {(i, item, *values) for i, (_, found) in enumerate(ARRAYS) for item, values in enumerate(found or [], 1)}
    assert {(r.offset, r.item, r.int, r.string) for r in held} == want and len(held) == len(want)
    assert landed == (0 if stop in (days.STOP_AFTER_JOURNAL, days.STOP_BEFORE_CLOSING) else len(want))
    assert table_rows(spark, target) - Counter((r.offset, r.int, r.date) for r in held) == before
    assert {r.offset for r in S.read_rejects(spark, target).collect()} == rejects - {row[0] for row in want}
    assert U.recover_rejects(spark, target).isEmpty() and U.repair_landed(spark, log, target).isEmpty()


@pytest.mark.parametrize("stop", STOPS)
def test_deleted_keys_lose_what_was_sent_before(spark, scratch, log, stop):
    target, day = f"{scratch}/landed", lambda i: dt.datetime(2026, 3, 2 + i)
    value = lambda i: f'{{"int":{i},"time":{i * 86_400_000}}}'.encode()
    # Made-up messages: topic, partition, offset, time sent, key, value
    sent = [("t", 0, 0, day(0), b"a", value(0)), ("t", 0, 1, day(0), b"b", value(1)), ("t", 0, 2, day(0), b"a", b"junk"),
            ("t", 0, 3, day(1), b"a", None), ("t", 0, 4, day(1), b"a", value(4)), ("t", 1, 0, day(1), b"a", value(5)),
            ("t", 0, 5, day(2), None, None), ("t", 0, 6, day(0), None, value(6)), ("t", 0, 7, day(2), b"b", b""),
            ("u", 0, 0, day(0), b"a", value(7)), ("t", 0, 8, day(3), b"c", value(8)), ("t", 0, 9, day(4), b"c", None)]
    messages = spark.createDataFrame(sent, log.schema)
    L.land_new_messages(spark, messages.unionByName(messages), "a", target)
    files = files_of(target)
    if stop:
        U.erase_deleted(spark, messages, target, stop_after=stop)
    assert {r.int for r in U.erase_deleted(spark, messages, target).collect()} == {1, 4, 5, 6, 7}
    assert {r.int for r in spark.read.parquet(f"{target}/records").collect()} == {1, 4, 5, 6, 7}
    assert {r.offset for r in spark.read.parquet(f"{target}/rejects").collect()} == {3, 5, 7, 9}
    after = files_of(target)
    assert {path for path in files if "19700101" not in path and "19700109" not in path} <= after
    U.erase_deleted(spark, messages, target)
    assert files_of(target) == after


def test_erasure_sorts_no_more_messages_in_a_task_as_the_log_grows(spark, scratch, log, monkeypatch):
    log.write.parquet(f"{scratch}/log")
    stored = spark.read.schema(log.schema).parquet(f"{scratch}/log")
    monkeypatch.setattr(tables, "DEALT_BYTES", 8)
    tasks = -(-input_bytes(stored) // 8)
    for dealt in (U.messages_before_deletion(stored), marks.message_set(log, stored)):
        assert f", {tasks}\n" in dealt._jdf.queryExecution().optimizedPlan().toString()


def test_a_message_set_finds_its_messages_and_no_others(spark):
    place = "topic string, partition int, offset bigint"
    inside = [("a", 0, 0), ("a", 0, 32767), ("a", 0, 32768), ("a", 1, 9), ("b", 0, 10**12), ("a", 0, 0)]
    outside = [("a", 0, 1), ("a", 1, 0), ("b", 0, 0), ("b", 0, 10**12 + 1), ("c", 0, 9)]
    rows = marks.marked(spark.createDataFrame(inside + outside, place), marks.message_set(spark.createDataFrame(inside, place)), "known")
    assert Counter((*row[:3], row.known) for row in rows.collect()) == Counter(
        [(*m, True) for m in inside] + [(*m, False) for m in outside])


def test_a_new_field_is_found_under_an_escaped_name(spark):
    texts = ['{"fw":"1"}', '{"\\u0066w":"1"}', r'{"string":"x"}', None]
    rows = spark.createDataFrame([(t.encode() if t else None,) for t in texts], "value binary")
    assert [row[0] for row in rows.select(may_hold("value", "fw")).collect()] == [True, True, False, None]
