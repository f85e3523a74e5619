"""Jobs without reference SQL, checked against plain-Python versions over whole tables."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from brute import decode, parse, text_of
from data_folders import data_root
from streamland.plans import reports as R
from streamland.plans import tables as TB

UTC = dt.timezone.utc


def _ts(v):
    return None if v is None else (v if v.tzinfo else v.replace(tzinfo=UTC))


def _day(ts):
    return None if ts is None else _ts(ts).astimezone(UTC).strftime("%Y%m%d")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    path = os.path.join(data_root(), request.param)
    rows = duckdb.sql(f"select topic, partition, \"offset\", \"timestamp\", key, value "
                      f"from '{path}/message_log.parquet'").fetchall()
    distinct = {}
    for t, p, o, ts, k, v in rows:
        distinct[(t, p, o)] = (_ts(ts), k, v)
    return path, rows, distinct


def test_key_activity(spark, data):
    path, _, msgs = data
    want = defaultdict(lambda: [0, set(), None, None])
    for (t, p, o), (ts, k, v) in msgs.items():
        if k is None:
            continue
        e = want[(t, text_of(k))]
        e[0] += 1
        e[1].add(p)
        e[2] = ts if e[2] is None or ts < e[2] else e[2]
        e[3] = ts if e[3] is None or ts > e[3] else e[3]
    got = {(r.topic, r.key): (r.messages, r.partitions, _ts(r.first_seen), _ts(r.last_seen))
           for r in R.key_activity(spark, path).collect()}
    assert got == {k: (e[0], len(e[1]), e[2], e[3]) for k, e in want.items()}


def test_hot_keys_topk(spark, data):
    path, _, msgs = data
    counts, totals = Counter(), Counter()
    for (t, p, o), (ts, k, v) in msgs.items():
        totals[t] += 1
        if k is not None:
            counts[(t, text_of(k))] += 1
    want = {}
    for t in totals:
        ranked = sorted(((-n, key) for (tt, key), n in counts.items() if tt == t))[:20]
        for i, (n, key) in enumerate(ranked, 1):
            want[(t, i)] = (key, -n, round(-n / totals[t], 12))
    got = {(r.topic, r.rank): (r.key, r.messages, round(r.share, 12)) for r in R.hot_keys_topk(spark, path).collect()}
    assert got == want


def test_producer_retries(spark, data):
    path, _, msgs = data
    groups = defaultdict(list)
    for (t, p, o), (ts, k, v) in msgs.items():
        if v is not None:
            groups[(t, p, k, v)].append(o)
    want = Counter()
    for (t, p, k, v), offs in groups.items():
        if len(offs) >= 2:
            want[(t, p, min(offs), max(offs), len(offs), text_of(k), len(v))] += 1
    got = Counter((r.topic, r.partition, r.first_offset, r.last_offset, r.copies, r.key, r.value_bytes)
                  for r in R.producer_retries(spark, path).collect())
    assert got == want


def _records(msgs):
    out = {}
    for ident, (ts, k, v) in msgs.items():
        rec = decode(v)
        if rec is not None:
            out[ident] = (ts, rec)
    return out


def test_record_reports(spark, data):
    path, _, msgs = data
    recs = _records(msgs)
    # daily_record_counts
    want = Counter((t, _day(rec[1])) for (t, p, o), (ts, rec) in recs.items())
    got = {(r.topic, r.date): r.records for r in R.daily_record_counts(spark, path).collect()}
    assert got == dict(want)
    # field_null_profile
    prof = defaultdict(lambda: [0] * 6)
    for (t, p, o), (ts, rec) in recs.items():
        e = prof[t]
        e[0] += 1
        for i in range(4):
            e[1 + i] += rec[i] is None
        e[5] += all(x is None for x in rec)
    got = {r.topic: [r.records, r.null_string, r.null_time, r.null_int, r.null_bool, r.all_null]
           for r in R.field_null_profile(spark, path).collect()}
    assert got == dict(prof)
    # payload_value_stats
    st = defaultdict(lambda: [0, 0, 0, None, None, 0, 0])
    for (t, p, o), (ts, rec) in recs.items():
        e = st[(t, _day(rec[1]))]
        e[0] += 1
        if rec[2] is not None:
            e[1] += 1
            e[2] += rec[2]
            e[3] = rec[2] if e[3] is None else min(e[3], rec[2])
            e[4] = rec[2] if e[4] is None else max(e[4], rec[2])
        e[5] += rec[3] is True
        e[6] += rec[3] is False
    got = {(r.topic, r.date): [r.records, r.int_count, r.int_sum or 0, r.int_min, r.int_max, r.true_count,
                               r.false_count] for r in R.payload_value_stats(spark, path).collect()}
    assert got == dict(st)


def test_lateness_reports(spark, data):
    path, _, msgs = data
    recs = _records(msgs)
    late, comp, hist, tot = {}, defaultdict(lambda: [0, 0, None]), Counter(), Counter()
    bounds = [(0, "0-10s"), (10_000, "10s-1h"), (3_600_000, "1h-1d"), (86_400_000, "1d-7d"), (604_800_000, "7d+")]
    for (t, p, o), (ts, rec) in recs.items():
        time = rec[1]
        if time is None:
            continue
        lateness = (ts - time) // dt.timedelta(milliseconds=1)
        if _day(time) < _day(ts):
            late[(t, p, o)] = (time, ts, lateness, _day(time))
        e = comp[(t, _day(time))]
        e[0] += 1
        nxt = dt.datetime.combine(time.astimezone(UTC).date() + dt.timedelta(days=1), dt.time(), UTC)
        e[1] += ts >= nxt
        e[2] = ts if e[2] is None or ts > e[2] else e[2]
        b = "future" if lateness < 0 else [name for lo, name in bounds if lateness >= lo][-1]
        hist[(t, b)] += 1
        tot[t] += 1
    got = {(r.topic, r.partition, r.offset): (_ts(r.time), _ts(r.log_time), r.lateness_ms, r.event_date)
           for r in R.late_records(spark, path).collect()}
    assert got == late
    got = {(r.topic, r.date): [r.records, r.arrived_later, _ts(r.last_arrival)]
           for r in R.day_completeness(spark, path).collect()}
    assert got == {k: v for k, v in comp.items()}
    got = {(r.topic, r.bucket): (r.records, round(r.share, 12)) for r in R.lateness_histogram(spark, path).collect()}
    assert got == {k: (n, round(n / tot[k[0]], 12)) for k, n in hist.items()}


def test_schema_drift(spark, data):
    import json
    path, _, msgs = data
    want = defaultdict(lambda: [0, None])
    for (t, p, o), (ts, k, v) in msgs.items():
        kind, _ = parse(text_of(v))
        if kind != "object":
            continue
        obj, _ = json.JSONDecoder(object_pairs_hook=lambda pairs: pairs).raw_decode(text_of(v).lstrip(" \t\n\r"))
        for name in {name for name, _ in obj} - {"string", "time", "int", "bool"}:
            e = want[(t, name)]
            e[0] += 1
            e[1] = ts if e[1] is None or ts < e[1] else e[1]
    got = {(r.topic, r.field): [r.messages, _ts(r.first_seen)] for r in R.schema_drift(spark, path).collect()}
    assert got == dict(want)


def test_reject_report_and_route_records(spark, data, scratch):
    path, _, msgs = data
    rej = defaultdict(list)
    kept = Counter()
    total = Counter()
    for (t, p, o), (ts, k, v) in msgs.items():
        kind, _ = parse(text_of(v))
        total[t] += 1
        if kind == "object":
            kept[t] += 1
        else:
            rej[(t, p, kind)].append(o)
    got = {(r.topic, r.partition, r.reason): (r.rejects, r.first_offset, r.last_offset)
           for r in TB.reject_report(spark, path, scratch).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in rej.items()}
    routes = duckdb.sql(f"select app_name, topics, record_type from '{path}/app_routes.parquet'").fetchall()
    want = {}
    for app, topics, rtype in routes:
        ts = set(topics)
        ok = rtype == "OBJ1"
        want[app] = ("ok" if ok else "unknown_record_type",
                     sum(total[t] for t in ts) if ok else None, sum(kept[t] for t in ts) if ok else None)
    got = {r.app_name: (r.status, r.messages, r.landed) for r in TB.route_records(spark, path).collect()}
    assert got == want


def test_distinct_keys_approx_within_tolerance(spark, data):
    path, rows, msgs = data
    exact_keys, exact_msgs = defaultdict(set), defaultdict(set)
    for t, p, o, ts, k, v in rows:
        if k is None:
            continue
        day = _day(ts)
        exact_keys[(t, day)].add(bytes(k))
        exact_msgs[(t, day)].add((p, o))
    got = {(r.topic, r.day): (r.messages, r.approx_keys) for r in R.distinct_keys_approx(spark, path).collect()}
    assert set(got) == set(exact_keys)
    for key, (m, approx) in got.items():
        assert m == len(exact_msgs[key])
        exact = len(exact_keys[key])
        assert abs(approx - exact) <= max(0.05 * exact, 2), (key, approx, exact)


def test_delay_quantiles_within_rank_tolerance(spark, data):
    path = data[0]
    from sqlcheck import duck
    from streamland.operators.batch_metrics import BATCH_METRICS_SQL
    con = duck(path)
    rows = con.execute(f"select app_name, batch_date, total_delay from ({BATCH_METRICS_SQL}) m "
                       "where status = 'COMPLETED' and total_delay is not null").fetchall()
    groups = defaultdict(list)
    for app, day, d in rows:
        groups[(app, day)].append(d)
    got = R.delay_quantiles_approx(spark, path).collect()
    assert {(r.app_name, r.batch_date) for r in got} == set(groups)
    for r in got:
        vals = sorted(groups[(r.app_name, r.batch_date)])
        n = len(vals)
        assert r.batches == n
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1, (r, q)


def test_message_envelope_keeps_every_row(spark, data):
    path, rows, _ = data
    got = Counter((r.topic, r.partition, r.offset, _ts(r.timestamp), r.key, r.message)
                  for r in R.message_envelope(spark, path).collect())
    assert got == Counter((t, p, o, _ts(ts), text_of(k), text_of(v)) for t, p, o, ts, k, v in rows)


def test_backlog_forecast_has_one_row_per_running_application(spark, data):
    path = data[0]
    rows = R.backlog_forecast(spark, path).collect()
    ids = [r.application_id for r in rows]
    assert len(ids) == len(set(ids))
    for r in rows:
        if r.batches_left is not None:
            assert r.batches_left >= 0 and not math.isnan(r.batches_left)


def test_key_partition_moves(spark, data):
    path, _, msgs = data
    parts, counts = defaultdict(set), Counter()
    for (t, p, o), (ts, k, v) in msgs.items():
        if k is not None:
            parts[(t, text_of(k))].add(p)
            counts[(t, text_of(k))] += 1
    want = {k: (len(ps), sorted(ps), counts[k]) for k, ps in parts.items() if len(ps) > 1}
    got = {(r.topic, r.key): (r.partition_count, list(r.partitions), r.messages)
           for r in R.key_partition_moves(spark, path).collect()}
    assert got == want


def test_quarantine_trend(spark, data):
    path, _, msgs = data
    hours, rejected = Counter(), Counter()
    for (topic, _, _), (ts, _, value) in msgs.items():
        hour = ts.astimezone(UTC).replace(minute=0, second=0, microsecond=0)
        hours[topic, hour] += 1
        rejected[topic, hour] += decode(value) is None
    rows = R.quarantine_trend(spark, path).collect()
    assert len(rows) == len({(r.topic, r.hour, r.reason) for r in rows}) == 3 * len(hours)
    got, per_reason = Counter(), Counter()
    for r in rows:
        hour = r.hour.astimezone(UTC)
        assert r.messages == hours[r.topic, hour] and r.share == r.rejects / r.messages
        got[r.topic, hour] += r.rejects
        per_reason[r.topic, r.reason] += r.rejects
    assert +got == +rejected
    rejects = R.RC.rejected_messages(R.T.read_log(spark, path)).groupBy("topic", "reason").count().collect()
    assert +per_reason == Counter({(r.topic, r.reason): r["count"] for r in rejects})
