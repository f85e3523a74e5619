"""Streams give the batch results, however the input is split into micro-batches."""

import os
import shutil
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from brute import decode
from sqlcheck import diff, duck, norm, rows_of_spark, rows_of_sql
from streamland.operators.batch_metrics import BATCH_METRICS_SQL
from streamland.operators.job_metrics import JOB_METRICS_SQL
from streamland.plans import landing as L
from streamland.streaming import jobs as J
from streamland.streaming.sessions import stream_device_sessions
from streamland.streaming.topic_state import stream_topic_state


def split_copy(spark, src, dst, table, parts, order_col, reverse=False):
    """Copy a table into ``parts`` files (out of order when ``reverse``) under dst/<table>.parquet/."""
    df = spark.read.parquet(f"{src}/{table}.parquet")
    out = f"{dst}/{table}.parquet"
    os.makedirs(out, exist_ok=True)
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    step = (hi - lo) // parts + 1
    order = range(parts - 1, -1, -1) if reverse else range(parts)
    for n, i in enumerate(order):
        chunk = df.where((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        tmp = f"{dst}/_tmp_{table}_{n}"
        chunk.coalesce(1).write.parquet(tmp)
        f = [x for x in os.listdir(tmp) if x.endswith(".parquet")][0]
        shutil.copy(f"{tmp}/{f}", f"{out}/part-{n:03d}.parquet")
    for name in ["app_routes", "partition_bounds", "offset_ledger"]:
        if not os.path.exists(f"{dst}/{name}.parquet"):
            shutil.copy(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")


def landed(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_landing_equals_batch_landing_for_any_split(spark, sf001, scratch):
    batch = landed(L.land_topic_batch(spark, sf001, "lander_a", f"{scratch}/batch"))
    whole = landed(J.land_topic_stream(spark, sf001, "lander_a", f"{scratch}/whole", trigger="1 second"))
    assert whole == batch
    split = f"{scratch}/split"
    split_copy(spark, sf001, split, "message_log", 4, "offset", reverse=True)
    got = landed(J.land_topic_stream(spark, split, "lander_a", f"{scratch}/s", max_files_per_trigger=1,
                                     trigger="1 second"))
    assert got == batch


def test_stream_window_counts_match_brute_force(spark, sf001, scratch):
    split = f"{scratch}/split"
    split_copy(spark, sf001, split, "message_log", 3, "offset", reverse=True)
    rows = duckdb.sql(f"select distinct topic, partition, \"offset\", value from '{sf001}/message_log.parquet'").fetchall()
    want = Counter()
    for t, p, o, v in rows:
        rec = decode(v)
        if rec is not None and rec[1] is not None:
            ms = int(rec[1].timestamp() * 1000)
            want[(t, ms - ms % 300_000)] += 1
    got = {(r.topic, int(r.window_start.replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 1000)):
           r.records for r in J.stream_window_counts(spark, split, f"{scratch}/w", max_files_per_trigger=1).collect()}
    assert got == dict(want)


def test_stream_hot_key_alerts_match_brute_force(spark, sf001, scratch):
    import datetime as dt
    rows = duckdb.sql(f"select distinct topic, partition, \"offset\", \"timestamp\", key "
                      f"from '{sf001}/message_log.parquet'").fetchall()
    counts, totals = Counter(), Counter()
    for t, p, o, ts, k in rows:
        h = ts.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0)
        totals[(t, h)] += 1
        if k is not None:
            counts[(t, h, bytes(k).decode("utf-8", "replace"))] += 1
    want = {k: n for k, n in counts.items() if n > 0.05 * totals[k[:2]]}
    got = {(r.topic, r.hour_start.replace(tzinfo=dt.timezone.utc), r.key): r.messages
           for r in J.stream_hot_key_alerts(spark, sf001, f"{scratch}/h").collect()}
    assert got == want


@pytest.mark.parametrize("reverse", [False, True])
def test_stream_batch_metrics_match_reference_for_any_order(spark, sf01, scratch, reverse):
    split = f"{scratch}/split"
    split_copy(spark, sf01, split, "batch_events", 5, "seq", reverse=reverse)
    got = rows_of_spark(J.stream_batch_metrics(spark, split, f"{scratch}/m", max_files_per_trigger=1))
    want = rows_of_sql(duck(sf01), BATCH_METRICS_SQL)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("reverse", [False, True])
def test_stream_job_metrics_match_reference_for_any_order(spark, sf001, scratch, reverse):
    split = f"{scratch}/split"
    split_copy(spark, sf001, split, "job_events", 4, "jobID", reverse=reverse)
    split_copy(spark, sf001, split, "batch_events", 3, "seq", reverse=reverse)
    got = rows_of_spark(J.stream_job_metrics(spark, split, f"{scratch}/j", max_files_per_trigger=1))
    want = rows_of_sql(duck(sf001), JOB_METRICS_SQL)
    assert got == want, diff(got, want)


def test_event_log_job_events_are_parsed(spark, scratch):
    # A made-up event log of two jobs, in Spark's JSON event-log format.
    lines = [
        '{"Event":"SparkListenerApplicationStart","App Name":"x"}',
        '{"Event":"SparkListenerJobStart","Job ID":0,"Submission Time":1000,'
        '"Stage Infos":[{"Stage ID":0,"Stage Name":"save at X.scala:1"},{"Stage ID":1,"Stage Name":"map"}]}',
        '{"Event":"SparkListenerJobEnd","Job ID":0,"Completion Time":1400,"Job Result":{"Result":"JobSucceeded"}}',
        '{"Event":"SparkListenerJobStart","Job ID":1,"Submission Time":2000,"Stage Infos":[]}',
    ]
    path = f"{scratch}/app-1"
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = J.job_events_from_log_files(spark, path, "app-1", "lander", "local").collect()
    got = sorted((r.jobID, r.kind, r.stageNames) for r in rows)
    assert got == [(0, "JobEnd", None), (0, "JobStart", ["save at X.scala:1", "map"]), (1, "JobStart", [])]


def test_growing_log_lands_once_by_batch_reland_and_new_stream(spark, sf001, scratch):
    want = landed(L.land_topic_batch(spark, sf001, "lander_a", f"{scratch}/clean"))
    half, target = f"{scratch}/half", f"{scratch}/grown"
    os.makedirs(half)
    log = spark.read.parquet(f"{sf001}/message_log.parquet")
    middle = log.agg(F.median(F.unix_micros("timestamp"))).first()[0]
    log.where(F.unix_micros("timestamp") < middle).write.parquet(f"{half}/message_log.parquet")
    for name in ["app_routes", "partition_bounds", "offset_ledger"]:
        shutil.copy(f"{sf001}/{name}.parquet", f"{half}/{name}.parquet")
    first = landed(L.land_topic_batch(spark, half, "lander_a", target))
    day = first.most_common(1)[0][0][4]
    L.reland_event_day(spark, sf001, "lander_a", day, target)
    assert landed(J.S.read_landed(spark, target)) == first
    assert landed(J.land_topic_stream(spark, sf001, "lander_a", target, trigger="1 second")) == want


@pytest.mark.parametrize("which", ["whole", "split", "reversed"])
def test_topic_state_is_the_last_message_of_each_key(spark, odd, scratch, which):
    rows = duckdb.sql(f"SET TimeZone = 'UTC'; select topic, \"partition\", \"offset\", \"timestamp\", key, value "
                      f"from '{odd}/message_log.parquet' where key is not null").fetchall()
    last = {}
    for topic, partition, offset, stamp, key, value in sorted(rows, key=lambda r: (r[3], r[1], r[2])):
        record = decode(value)
        if value is None or record is not None:
            last[topic, bytes(key).decode("utf-8", "replace")] = (partition, offset, stamp, record)
    want = Counter((*key, partition, offset, norm(stamp), *map(norm, record))
                   for key, (partition, offset, stamp, record) in last.items() if record)
    assert len(want) < len(last)
    folder = odd
    if which != "whole":
        folder = f"{scratch}/tables"
        split_copy(spark, odd, folder, "message_log", 5, "offset", reverse=which == "reversed")
    state = stream_topic_state(spark, folder, scratch, 1, layers=2)
    assert Counter(tuple(map(norm, row)) for row in state.collect()) == want


@pytest.mark.parametrize("which", ["whole", "parts", "reversed"])
def test_device_sessions_match_sorted_readings(spark, odd, scratch, which):
    rows = duckdb.sql(f"select distinct topic, \"partition\", \"offset\", key, value from '{odd}/message_log.parquet' "
                      "where key is not null").fetchall()
    times = {}
    for topic, _, _, key, value in rows:
        record = decode(value)
        if record is not None and record[1] is not None:
            times.setdefault((topic, bytes(key).decode("utf-8", "replace")), []).append(norm(record[1])[1])
    want = Counter()
    for device, found in times.items():
        found.sort()
        begins = [0, *(i for i in range(1, len(found)) if found[i] - found[i - 1] > 3_600_000_000), len(found)]
        want.update((*device, ("ts", found[a]), ("ts", found[b - 1]), b - a) for a, b in zip(begins, begins[1:]))
    assert any(row[4] > 2 for row in want)
    folder = odd
    if which != "whole":
        folder = f"{scratch}/tables"
        split_copy(spark, odd, folder, "message_log", 5, "offset", reverse=which == "reversed")
    found = stream_device_sessions(spark, folder, scratch, max_files_per_trigger=1, layers=2)
    assert Counter(tuple(map(norm, row)) for row in found.collect()) == want
