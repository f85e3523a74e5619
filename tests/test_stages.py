"""Each stage alone agrees with the full job it is part of."""

import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from brute import day, decode, text_of
from sqlcheck import diff, duck, norm, rows_of_spark, rows_of_sql
from streamland.plans import landing as L
from streamland.plans import reports as R
from streamland.plans import stages as ST
from streamland.plans import tables as TB


def test_stage_sql(spark, sf01):
    for job, sql in [(ST.resume_offsets, ST.RESUME_OFFSETS_SQL), (ST.job_durations, ST.JOB_DURATIONS_SQL)]:
        got, want = rows_of_spark(job(spark, sf01)), rows_of_sql(duck(sf01), sql)
        assert got == want, diff(got, want)


def test_metric_stages_agree_with_the_tables(spark, sf01):
    metrics = {(r.application_id, r.batch_time): r for r in R.batch_metrics(spark, sf01).collect()}
    for r in ST.running_totals(spark, sf01).collect():
        m = metrics[(r.application_id, r.batch_time)]
        assert (r.tot_sched_delay_dly, r.tot_prcsg_delay_dly, r.total_delay_dly, r.tot_recs_prcsd_dly) == \
            (m.tot_sched_delay_dly, m.tot_prcsg_delay_dly, m.total_delay_dly, m.tot_recs_prcsd_dly)
    for r in ST.batch_throughput(spark, sf01).collect():
        assert r.throughput == metrics[(r.application_id, r.batch_time)].throughput
    jobs = {(r.application_id, r.job_id): r for r in R.job_metrics(spark, sf01).collect()}
    for r in ST.job_batch_asof(spark, sf01).collect():
        assert r.batch_time == jobs[(r.application_id, r.job_id)].batch_time
    for r in ST.job_info_fill(spark, sf01).collect():
        assert r.job_info == jobs[(r.application_id, r.job_id)].job_info


def test_resume_ingest_lands_each_message_once(spark, sf001, scratch):
    clean = Counter(tuple(r) for r in L.restart_landing(spark, sf001, "lander_c", True,
                                                        os.path.join(scratch, "c")).collect())
    assert Counter(tuple(r) for r in ST.resume_ingest(spark, sf001).collect()) == clean


def test_checkpoint_rows_pair_up(spark, sf001):
    begin = {(r.topic_name, r.partition): r for r in ST.checkpoint_begin(spark, sf001).collect()}
    done = {(r.topic_name, r.partition): r for r in ST.checkpoint_complete(spark, sf001).collect()}
    assert begin.keys() == done.keys() and begin
    for k, b in begin.items():
        assert (b.start_offset, b.end_offset) == (done[k].start_offset, done[k].end_offset)
        assert b.completion_time is None and done[k].seq == b.seq + 1


def test_ingest_stages_return_the_rows_of_plain_decoding(spark, sf001):
    rows = duckdb.sql(f"SET TimeZone = 'UTC'; select topic, \"partition\", \"offset\", value from '{sf001}/message_log.parquet'").fetchall()
    assert Counter(r.message for r in ST.payload_project(spark, sf001).collect()) == Counter(text_of(r[3]) for r in rows)
    kept = {r[:3]: (text_of(r[3]), decode(r[3])) for r in rows if decode(r[3]) is not None}
    assert Counter(tuple(r) for r in ST.drop_undecodable(spark, sf001).collect()) == Counter(
        (*place, text) for place, (text, _) in kept.items())
    assert Counter((*r[:3], norm(r.time), r.date) for r in ST.date_partition_key(spark, sf001).collect()) == Counter(
        (*place, norm(record[1]), day(record[1])) for place, (_, record) in kept.items())
    want = Counter((*map(norm, record), day(record[1])) for place, (_, record) in kept.items() if place[0] in ("readings_a", "readings_b"))
    assert Counter(tuple(map(norm, r)) for r in ST.partitioned_append(spark, sf001).collect()) == want


def test_batch_stages_return_the_metric_tables_rows(spark, sf01):
    metrics = {(r.application_id, r.batch_time): r for r in R.batch_metrics(spark, sf01).collect()}
    same = lambda row, names: all(row[name] == metrics[row.application_id, row.batch_time][name] for name in names)
    lifecycle, throughput = ST.batch_lifecycle(spark, sf01).collect(), ST.running_throughput(spark, sf01).collect()
    assert len(lifecycle) == len(throughput) == len(metrics)
    assert all(same(r, ["batch_date", "app_name", "master", "status", "record_count", "sched_delay", "prcsg_delay"]) for r in lifecycle)
    assert all(same(r, ["tot_recs_prcsd_dly", "total_delay_dly", "avg_throughput_dly"]) for r in throughput)


def test_numeric_app_names_stay_text(spark, sf001, scratch):
    events = spark.read.parquet(f"{sf001}/batch_events.parquet").withColumn("app_name", F.lit("007"))
    for _ in range(2):
        TB.merge_into_store(spark, events, scratch + "/state")
    assert {r.app_name for r in TB.read_sparse_store(spark, scratch + "/state").collect()} == {"007"}
