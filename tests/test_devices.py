"""Readings with their device's status, and landing delays, against plain loops over the same messages."""

import bisect
import datetime as dt
import os
from collections import Counter, defaultdict

import duckdb
import pytest

import brute
from data_folders import data_root
from sqlcheck import norm
from streamland.operators.ranges import least_covering
from streamland.plans import curated as C
from streamland.plans import devices as D
from streamland.sources.tables import read_log

STATES = {"ONLINE", "SLEEPING", "OFFLINE", "FAULT"}


def log_rows(folder, table):
    return duckdb.sql(f"""SET TimeZone = 'UTC'; SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value
                          FROM read_parquet('{folder}/{table}.parquet')""").fetchall()


def statuses(folder):
    """``{key: [((time, partition, offset), state, battery), ...]}`` in order."""
    found = defaultdict(list)
    for topic, partition, offset, _, key, value in log_rows(folder, "status_log"):
        kind, fields = brute.parse(brute.text_of(value))
        if kind == "object" and key is not None and topic == "device_status":
            # The four fields of a reading that follow the same rules.
            time = brute.decode(value)[1]
            state, battery = fields.get("state"), fields.get("battery")
            if time is not None and type(state) is str and state in STATES:
                whole = brute._is_int(battery) and -2**31 <= int(battery) < 2**31
                found[key].append(((time, partition, offset), state, int(battery) if whole else None))
    return {key: sorted(rows, key=lambda row: row[0]) for key, rows in found.items()}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_readings_with_status_match_plain_lookup(spark, which):
    folder, want = os.path.join(data_root(), which), Counter()
    known = statuses(folder)
    for topic, partition, offset, _, key, value in log_rows(folder, "message_log"):
        record = brute.decode(value)
        if record is None:
            continue
        time, rows = record[1], known.get(key, [])
        at = 0 if time is None else bisect.bisect_right([row[0] for row in rows], (time, 1 << 40, 0))
        status = (rows[at - 1][0][0], *rows[at - 1][1:]) if at else (None, None, None)
        want[tuple(map(norm, (topic, partition, offset, time, *status)))] += 1
    got = Counter(tuple(map(norm, row)) for row in D.readings_with_status(spark, folder).collect())
    assert got == want
    assert any(row[5] for row in want)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_landing_freshness_matches_plain_search(spark, which):
    folder, groups = os.path.join(data_root(), which), defaultdict(list)
    ledger = duckdb.sql(f"""SET TimeZone = 'UTC'; SELECT DISTINCT app_name, topic_name, "partition", start_offset, end_offset,
                            completion_time FROM read_parquet('{folder}/offset_ledger.parquet')""").fetchall()
    apps, ranges = {row[:2] for row in ledger}, defaultdict(list)
    for app, topic, partition, start, end, done in ledger:
        if done is not None:
            ranges[app, topic, partition].append((start, end, done))
    millis = lambda time: (time - brute.dt.datetime(1970, 1, 1, tzinfo=time.tzinfo)) // dt.timedelta(milliseconds=1)
    for topic, partition, offset, stamp, _, value in log_rows(folder, "message_log"):
        if brute.decode(value) is not None:
            for app in {app for app, read in apps if read == topic}:
                done = [end for lo, hi, end in ranges[app, topic, partition] if lo <= offset < hi]
                hour = stamp.replace(minute=0, second=0, microsecond=0)
                groups[app, topic, hour].append(millis(min(done)) - millis(stamp) if done else None)
    want = Counter()
    for key, delays in groups.items():
        landed = sorted(d for d in delays if d is not None)
        share = lambda percent: landed[-(-len(landed) * percent // 100) - 1] if landed else None
        want[tuple(map(norm, (*key, len(delays), len(landed), share(50), share(95), landed[-1] if landed else None)))] += 1
    assert Counter(tuple(map(norm, row)) for row in D.landing_freshness(spark, folder).collect()) == want


def test_least_covering_value_for_any_overlap(spark):
    # Made-up ranges of all widths, overlapping, repeated, empty and outside of the points.
    ranges = [(a * 7 % 300, a * 7 % 300 + width, (a * 31 + width) % 97) for a in range(40) for width in (0, 1, 5, 16, 70, 400)]
    points = [(0, i * 3) for i in range(120)]
    got = least_covering(spark.createDataFrame(points, "part int, offset long"),
                         spark.createDataFrame([(0, *r) for r in ranges], "part int, start_offset long, end_offset long, value int"),
                         ["part"], "value", base=4, levels=3)
    assert {r.offset: r.value for r in got.collect()} == {
        at: min((value for lo, hi, value in ranges if lo <= at < hi), default=None) for _, at in points}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_status_history_matches_plain_grouping(spark, which):
    folder, latest, want = os.path.join(data_root(), which), defaultdict(dict), Counter()
    for key, rows in statuses(folder).items():
        for (time, partition, offset), state, _ in rows:
            at = latest[bytes(key).decode("utf-8", "replace")]
            at[time] = max(at.get(time, ((-1, -1), None)), ((partition, offset), state))
    for device, at in latest.items():
        found = []
        for time in sorted(at):
            state = at[time][1]
            if found and found[-1][0] == state:
                found[-1][2] += 1
            else:
                found.append([state, time, 1])
        for (state, begin, reports), after in zip(found, [*found[1:], (None, None)]):
            want[tuple(map(norm, (device, state, begin, after[1], reports)))] += 1
    assert Counter(tuple(map(norm, row)) for row in D.status_history(spark, folder).collect()) == want


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_curated_readings_are_the_last_sent_however_split(spark, scratch, which):
    folder, last = os.path.join(data_root(), which), {}
    for topic, partition, offset, stamp, key, value in log_rows(folder, "message_log"):
        record = brute.decode(value)
        if topic in ("readings_a", "readings_b") and record and key is not None and record[1] is not None:
            place = topic, bytes(key).decode("utf-8", "replace"), record[1]
            last[place] = max(last.get(place, ((stamp, -1, -1), None)), ((stamp, partition, offset), record), key=lambda x: x[0])
    want = Counter(tuple(map(norm, (*place, sent[1], sent[2], record[0], record[2], record[3], brute.day(record[1]))))
                   for place, (sent, record) in last.items())
    table, log = f"{scratch}/readings", read_log(spark, folder).where("topic LIKE 'readings\\__'")
    for part in (1, 0):
        C.merge_readings(spark, log.where(f"offset % 2 = {part}"), table)
    assert C.merge_readings(spark, log, table) == []
    assert Counter(tuple(map(norm, row)) for row in C.curated_readings(spark, folder, table).collect()) == want
