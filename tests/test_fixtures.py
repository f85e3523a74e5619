"""Small tables built by the tests, with the odd cases each rule has to handle."""

import datetime as dt

from pyspark.sql import functions as F

from streamland.operators import batch_metrics as BM
from streamland.operators import job_metrics as JM
from streamland.operators import offsets as OF
from streamland.operators.sparse import as_sparse, merge_sparse, omit_defaults

UTC = dt.timezone.utc
T0 = dt.datetime(2019, 10, 25, 23, 59, 40, tzinfo=UTC)
LEDGER = ("app_name string, topic_name string, partition int, checkpoint_time timestamp, start_offset bigint, "
          "end_offset bigint, completion_time timestamp, seq bigint, batch_key string")


def ms(n):
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=n)


def test_startup_offsets_cases(spark):
    bounds = spark.createDataFrame(
        [("t", p, lo, hi, T0) for p, lo, hi in
         [(0, 5, 100), (1, 0, 100), (2, 0, 100), (3, 0, 100), (4, 0, 100), (5, 50, 100), (6, 0, 100)]],
        "topic string, partition int, earliest bigint, latest bigint, observed_at timestamp")
    done = T0
    rows = [("a", "t", 1, T0, 20, 40, done, 1, "r-1"),       # older completed row of partition 1
            ("a", "t", 1, T0, 40, 60, None, 3, "r-2"),       # begun, not completed
            ("a", "t", 2, T0, 40, 60, done, 3, "r-2"),
            ("a", "t", 3, T0, 150, 170, done, 3, "r-2"),     # ahead of the broker
            ("a", "t", 4, T0, 90, 100, done, 3, "r-2"),
            ("a", "t", 5, T0, 10, 20, done, 3, "r-2"),       # expired by retention
            ("a", "t", 6, T0, 90, 120, done, 3, "r-2"),
            ("a", "t", 6, T0, 90, 120, done, 3, "r-2"),      # an identical repeated row
            ("b", "t", 0, T0, 70, 80, done, 9, "x-1"),       # another app
            ("a", "t", 9, T0, 1, 2, done, 3, "r-2")]         # a partition without bounds
    ledger = spark.createDataFrame(rows, LEDGER)
    for override, starts in [("EARLIEST", [5, 40, 60, 0, 100, 50, 0]), ("LATEST", [5, 40, 60, 100, 100, 50, 100])]:
        routes = spark.createDataFrame([("a", ["t"], override)], "app_name string, topics array<string>, "
                                                                 "offset_override string")
        got = {r.partition: (r.start_offset, r.reason)
               for r in OF.startup_offsets(ledger, bounds, routes).collect()}
        reasons = ["new", "checkpoint", "checkpoint", "ahead", "checkpoint", "expired", "ahead"]
        assert got == {p: (starts[p], reasons[p]) for p in range(7)}
    latest = {r.partition: r for r in OF.checkpoint_latest(ledger).where("app_name = 'a'").collect()}
    assert latest[1].completion_time is None and latest[1].start_offset == 40


def _events(spark):
    rows = []
    seq = 0

    def ev(batch, status, rc=-1, sched=-1, prcsg=-1):
        nonlocal seq
        seq += 1
        bt = T0 + dt.timedelta(seconds=10 * (batch - 1))
        rows.append(("app", "run-1", "local", seq, bt + dt.timedelta(milliseconds=seq), bt, status, rc, sched, prcsg))

    for b, rc, sched, prcsg in [(1, 5000, 10, 990), (2, 7, 0, 0), (3, 300, 100, 400)]:
        ev(b, "SUBMITTED", rc)
        ev(b, "STARTED", rc, sched)
        ev(b, "COMPLETED", rc, sched, prcsg)
    ev(4, "SUBMITTED", 50)
    ev(4, "STARTED", 50, 5)
    ev(5, "SUBMITTED", 0)
    ev(5, "STARTED", 0, 1)
    ev(5, "COMPLETED", 0, 1, 19)
    ev(6, "SUBMITTED", 9)
    ev(6, "SUBMITTED", 9)     # a second submission event
    rows.append(rows[-1])     # and an identical copy
    return spark.createDataFrame(rows, "app_name string, application_id string, master string, seq bigint, "
                                       "event_time timestamp, batch_time timestamp, status string, "
                                       "record_count bigint, sched_delay bigint, prcsg_delay bigint")


def test_batch_metrics_running_totals_and_stale(spark):
    events = _events(spark)
    got = {r.batch_time: r for r in BM.build_batch_metrics(events).collect()}
    want = [  # status, records, sched, prcsg, total, throughput, Σ sched, Σ prcsg, Σ total, Σ records, avg
        ("COMPLETED", 5000, 10, 990, 1000, 5, 10, 990, 1000, 5000, 5),
        ("COMPLETED", 7, 0, 0, 0, 7, 10, 990, 1000, 5007, 5),
        ("COMPLETED", 300, 100, 400, 500, 0, 110, 1390, 1500, 5307, 3),
        ("STARTED", 50, 5, None, None, None, 115, 1390, 1500, 5307, 3),
        ("COMPLETED", 0, 1, 19, 20, 0, 116, 1409, 1520, 5307, 3),
        ("SUBMITTED", 9, None, None, None, None, 116, 1409, 1520, 5307, 3),
    ]
    for i, w in enumerate(want):
        r = got[(T0 + dt.timedelta(seconds=10 * i)).replace(tzinfo=None)]
        assert (r.status, r.record_count, r.sched_delay, r.prcsg_delay, r.total_delay, r.throughput,
                r.tot_sched_delay_dly, r.tot_prcsg_delay_dly, r.total_delay_dly, r.tot_recs_prcsd_dly,
                r.avg_throughput_dly) == w, i
    assert got[T0.replace(tzinfo=None)].batch_date == "20191025"
    assert got[(T0 + dt.timedelta(seconds=20)).replace(tzinfo=None)].batch_date == "20191026"
    stale = [r.batch_time for r in BM.stale_batches(events).collect()]
    assert stale == [(T0 + dt.timedelta(seconds=30)).replace(tzinfo=None)]
    daily = {r.batch_time: r for r in BM.daily_running_totals(events).collect()}
    third = daily[(T0 + dt.timedelta(seconds=20)).replace(tzinfo=None)]
    assert (third.tot_sched_delay_dly, third.total_delay_dly, third.tot_recs_prcsd_dly) == (100, 500, 300)


def test_job_metrics_as_of_batch_and_inherited_label(spark):
    batch_rows = [("app", "run-1", "local", 1, ms(1000), ms(1000), "STARTED", 1, 0, -1),
                  ("app", "run-1", "local", 2, ms(11005), ms(11000), "STARTED", 1, 5, -1)]
    batches = spark.createDataFrame(batch_rows, "app_name string, application_id string, master string, seq bigint, "
                                                "event_time timestamp, batch_time timestamp, status string, "
                                                "record_count bigint, sched_delay bigint, prcsg_delay bigint")
    schema = ("applicationId string, jobID int, kind string, eventTime timestamp, appName string, master string, "
              "stageNames array<string>")
    jobs = spark.createDataFrame([
        ("run-1", 0, "JobStart", ms(500), "app", "local", ["scan"]),
        ("run-1", 0, "JobEnd", ms(700), None, None, None),
        ("run-1", 1, "JobStart", ms(1000), "app", "local", ["save", "map"]),
        ("run-1", 1, "JobEnd", ms(1400), None, None, None),
        ("run-1", 1, "JobEnd", ms(1400), None, None, None),            # repeated row
        ("run-1", 2, "JobStart", ms(11002), "app", "local", []),
        ("run-1", 2, "JobEnd", ms(11002), None, None, None),
        ("run-1", 3, "JobStart", ms(11010), "app", "local", ["parquet"]),
        ("run-1", 4, "JobStart", ms(11020), "app", "local", [None, "x"]),     # first stage name missing
        ("run-1", 5, "JobStart", ms(11030), "app", "local", None),            # no stage list
        ("run-1", 7, "JobEnd", ms(12000), None, None, None),            # end without a start
    ], schema)
    got = {r.job_id: (None if r.batch_time is None else int(r.batch_time.replace(tzinfo=UTC).timestamp() * 1000),
                      r.job_info, r.prcsg_time)
           for r in JM.build_job_metrics(jobs, batches).collect()}
    assert got == {0: (None, "scan", 200), 1: (1000, "save", 400), 2: (1000, "save", 0), 3: (11000, "parquet", None),
                   4: (11000, None, None), 5: (11000, "parquet", None)}
    assert [(r.job_id) for r in JM.orphan_job_ends(jobs).collect()] == [7]


def test_sparse_rows_keep_earlier_values_in_any_grouping(spark):
    raw = spark.createDataFrame([(1, 1, "SUBMITTED", -1, 40), (1, 2, "STARTED", 0, -1), (1, 3, "", None, -1),
                                 (2, 1, "SUBMITTED", -1, -1)],
                                "id int, seq bigint, status string, schedDelay bigint, recordCount bigint")
    writes = omit_defaults(JM.snake_case_columns(raw), {"status": "", "sched_delay": -1, "record_count": -1})
    values = ["status", "sched_delay", "record_count"]
    sparse = as_sparse(writes, ["id"], values, F.col("seq"))
    want = {(1, "STARTED", 0, 40), (2, "SUBMITTED", None, None)}

    def rows(df):
        return {(r.id, r.status, r.sched_delay, r.record_count) for r in df.collect()}

    assert rows(merge_sparse(sparse, ["id"], values)) == want
    # merged in two steps, the later writes first
    first = merge_sparse(sparse.where("seq >= 2"), ["id"], values)
    assert rows(merge_sparse(first.unionByName(sparse.where("seq < 2")), ["id"], values)) == want


def test_snake_case_rule():
    assert [JM.snake_case(n) for n in ["applicationId", "jobID", "eventTime", "HTTPCode", "kind", " appName "]] == \
        ["application_id", "job_id", "event_time", "h_tt_pcode", "kind", "app_name"]
