import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from brute import day, decode
from streamland.plans import landing as L
from streamland.sinks import tables as S


def _ms(ts):
    return None if ts is None else int(ts.timestamp() * 1000)


def brute_landed(path, topics, lo=None, hi=None):
    """Expected landed rows: one per distinct message of ``topics`` that decodes."""
    rows = duckdb.sql(f"select distinct topic, partition, \"offset\", value from '{path}/message_log.parquet'").fetchall()
    out = Counter()
    for topic, part, off, value in rows:
        if topic not in topics:
            continue
        if lo is not None and not (lo.get((topic, part), 1 << 62) <= off < hi.get((topic, part), -1)):
            continue
        rec = decode(value)
        if rec is not None:
            out[(rec[0], _ms(rec[1]), rec[2], rec[3], day(rec[1]))] += 1
    return out


def landed(df):
    return Counter((r.string, _ms(r.time), r.int, r.bool, r.date) for r in df.collect())


def test_land_topic_batch_matches_brute_force_and_is_idempotent(spark, sf001, scratch):
    target = os.path.join(scratch, "land")
    got = landed(L.land_topic_batch(spark, sf001, "lander_a", target))
    assert got == brute_landed(sf001, {"readings_a", "readings_b"})
    # a second run over the same log adds nothing
    assert landed(L.land_topic_batch(spark, sf001, "lander_a", target)) == got
    ledger = S.read_own_ledger(spark, target)
    assert ledger.where("completion_time is null").count() == ledger.where("completion_time is not null").count()
    # landed + rejected = distinct messages of the topics
    rejects = S.read_rejects(spark, target).count()
    distinct = spark.read.parquet(f"{sf001}/message_log.parquet").where(
        F.col("topic").isin("readings_a", "readings_b")).select("topic", "partition", "offset").distinct().count()
    assert sum(got.values()) + rejects == distinct


def test_unknown_app_and_record_type_fail_before_writing(spark, sf001, scratch):
    for app in ["no_such_app", "lander_x"]:
        target = os.path.join(scratch, app)
        with pytest.raises(L.LandingError):
            L.land_topic_batch(spark, sf001, app, target)
        assert not os.path.exists(target)


@pytest.mark.parametrize("stop", [L.STOP_AFTER_BEGIN, L.STOP_AFTER_DATA])
def test_restart_after_crash_lands_each_message_once(spark, sf001, scratch, stop):
    clean = landed(L.restart_landing(spark, sf001, "lander_c", True, os.path.join(scratch, "clean")))
    target = os.path.join(scratch, "crash")
    L.restart_landing(spark, sf001, "lander_c", True, target, stop_after=stop)
    again = landed(L.restart_landing(spark, sf001, "lander_c", True, target))
    assert again == clean
    # and a further restart finds nothing new
    assert landed(L.restart_landing(spark, sf001, "lander_c", True, target)) == clean
    seqs = [r.seq for r in S.read_own_ledger(spark, target).select("seq").distinct().collect()]
    stored_max = spark.read.parquet(f"{sf001}/offset_ledger.parquet").where("app_name = 'lander_c'") \
        .agg(F.max("seq")).first()[0]
    assert min(seqs) > stored_max


def test_restart_lands_from_reconciled_offsets(spark, sf01, scratch):
    from streamland.plans import reports as R
    plan = {(r.topic, r.partition): (r.start_offset, r.latest)
            for r in R.startup_offsets(spark, sf01).where("app_name = 'lander_c'").collect()}
    lo = {k: v[0] for k, v in plan.items()}
    hi = {k: v[1] for k, v in plan.items()}
    got = landed(L.restart_landing(spark, sf01, "lander_c", True, os.path.join(scratch, "r")))
    assert got == brute_landed(sf01, {"controls"}, lo, hi)


def test_restart_refuses_expired_offsets_without_allow_loss(spark, sf01, scratch):
    from streamland.plans import reports as R
    expired = R.startup_offsets(spark, sf01).where("app_name = 'lander_c' and reason = 'expired'").count()
    target = os.path.join(scratch, "strict")
    if expired:
        with pytest.raises(L.LandingError):
            L.restart_landing(spark, sf01, "lander_c", False, target)
        assert not os.path.exists(target)


def test_catch_up_rounds_are_contiguous_and_land_once(spark, sf01, scratch):
    from streamland.plans import reports as R
    target = os.path.join(scratch, "catch")
    rounds = L.catch_up_replay(spark, sf01, "lander_c", 100, target).collect()
    by_part = {}
    for r in sorted(rounds, key=lambda r: (r.topic, r.partition, r.round)):
        by_part.setdefault((r.topic, r.partition), []).append(r)
    plan = {(r.topic, r.partition): (r.start_offset, r.latest)
            for r in R.startup_offsets(spark, sf01).where("app_name = 'lander_c'").collect()}
    for key, rs in by_part.items():
        assert rs[0].start_offset == plan[key][0] and rs[-1].end_offset == plan[key][1]
        for a, b in zip(rs, rs[1:]):
            assert a.end_offset == b.start_offset and b.round == a.round + 1
        assert all(r.end_offset - r.start_offset <= 100 for r in rs)
    lo = {k: v[0] for k, v in plan.items()}
    hi = {k: v[1] for k, v in plan.items()}
    assert landed(S.read_landed(spark, target)) == brute_landed(sf01, {"controls"}, lo, hi)
    assert sum(r.messages for r in rounds) == sum(landed(S.read_landed(spark, target)).values()) + \
        S.read_rejects(spark, target).count()


def test_catch_up_in_smaller_rounds_after_a_crash_lands_each_message_once(spark, sf01, scratch):
    clean, crashed = os.path.join(scratch, "clean"), os.path.join(scratch, "crashed")
    want = landed(L.restart_landing(spark, sf01, "lander_c", True, clean))
    L.restart_landing(spark, sf01, "lander_c", True, crashed, stop_after=L.STOP_AFTER_DATA)
    L.catch_up_replay(spark, sf01, "lander_c", 300, crashed)
    assert landed(S.read_landed(spark, crashed)) == want
    assert S.read_rejects(spark, crashed).count() == S.read_rejects(spark, clean).count()


def test_reland_replaces_one_day_only(spark, sf001, scratch):
    target = os.path.join(scratch, "reland")
    before = landed(L.land_topic_batch(spark, sf001, "lander_a", target))
    days = sorted({k[4] for k in before if k[4]})
    day_ = days[len(days) // 2]
    other_dir = os.path.join(target, "records", f"date={days[0]}")
    files_before = sorted(os.listdir(other_dir))
    got = landed(L.reland_event_day(spark, sf001, "lander_a", day_, target))
    want = Counter({k: v for k, v in before.items() if k[4] == day_})
    assert got == want
    assert landed(L.reland_event_day(spark, sf001, "lander_a", day_, target)) == want
    assert sorted(os.listdir(other_dir)) == files_before
    assert landed(S.read_landed(spark, target)) == before


def test_landed_day_range_prunes_partitions(spark, sf001, scratch):
    target = os.path.join(scratch, "range")
    all_rows = landed(L.land_topic_batch(spark, sf001, "lander_a", target))
    df = L.landed_day_range(spark, sf001, "20260305", "20260307", "lander_a", target)
    assert landed(df) == Counter({k: v for k, v in all_rows.items() if k[4] and "20260305" <= k[4] <= "20260307"})
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "20260305" in plan


def test_on_error_choices(spark, sf001, scratch):
    dropped = os.path.join(scratch, "drop")
    L.land_topic_batch(spark, sf001, "lander_a", dropped, on_error=L.ON_ERROR_DROP)
    assert S.read_rejects(spark, dropped).count() == 0
    strict = os.path.join(scratch, "fail")
    with pytest.raises(L.LandingError):
        L.land_topic_batch(spark, sf001, "lander_a", strict, on_error=L.ON_ERROR_FAIL)
    assert not os.path.exists(os.path.join(strict, "ledger"))


def test_app_without_topics_lands_nothing(spark, sf001, scratch):
    assert L.land_topic_batch(spark, sf001, "lander_z", os.path.join(scratch, "z")).count() == 0


def test_replay_after_retention_moved_leaves_nothing_of_the_unfinished_batch(spark, scratch):
    # Messages made up for the test: one day each, so the replay writes other days than the batch that stopped.
    day_ms = 86_400_000
    log = spark.range(6).select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(None).cast("binary").alias("key"),
        F.encode(F.concat(F.lit('{"time":'), (F.col("id") * day_ms).cast("string"), F.lit("}")), "UTF-8").alias("value"))
    routes = spark.createDataFrame([("a", ["t"], "EARLIEST")], "app_name string, topics array<string>, offset_override string")
    bounds = lambda earliest: spark.createDataFrame([("t", 0, earliest, 6)],
                                                    "topic string, partition int, earliest long, latest long")
    target = os.path.join(scratch, "moved")
    for earliest, stop in [(0, L.STOP_AFTER_DATA), (4, None)]:
        L.resume_and_land(spark, log, S.read_own_ledger(spark, target), bounds(earliest), routes, "a", target, stop_after=stop)
    assert sorted(r.date for r in S.read_landed(spark, target).collect()) == ["19700105", "19700106"]


def test_route_without_a_folder_fails_unless_one_is_given(spark, sf001, scratch):
    folder = os.path.join(scratch, "tables")
    spark.read.parquet(f"{sf001}/app_routes.parquet").withColumn("target_dir", F.lit(None).cast("string")) \
        .write.parquet(f"{folder}/app_routes.parquet")
    spark.read.parquet(f"{sf001}/message_log.parquet").write.parquet(f"{folder}/message_log.parquet")
    with pytest.raises(L.LandingError, match="bad_target"):
        L.land_topic_batch(spark, folder, "lander_a")
    assert L.land_topic_batch(spark, folder, "lander_a", os.path.join(scratch, "given")).count() > 0
