"""The bucketed window helpers give plain-window results whatever the bucket size."""

import datetime as dt
import random

from pyspark.sql import functions as F

from streamland.operators.broadcast import fits_broadcast
from streamland.operators.windows import fill_forward, running_agg, running_sum, top_k_per_group, with_previous
from streamland.sources.tables import spread

UTC = dt.timezone.utc


def _rows(seed=3):
    rng = random.Random(seed)
    # Made-up groups of very different sizes, with sparse, gapped order values.
    rows = []
    for g, n in [("big", 400), ("small", 7), ("one", 1)]:
        for o in rng.sample(range(0, 5000), n):
            rows.append((g, o, rng.choice([None, rng.randint(-5, 20)])))
    return rows


def test_with_previous_and_running_aggregates_across_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o long, v long")
    for bucket in [7, 64, 1 << 20]:
        prev = {(r.g, r.o): r.prev_v for r in with_previous(df, ["g"], "o", ["v"], bucket_size=bucket).collect()}
        sums = {(r.g, r.o): r.s for r in running_sum(df, ["g"], "o", {"s": F.col("v")}, bucket_size=bucket).collect()}
        mins = {(r.g, r.o): r.m for r in running_agg(df, ["g"], "o", {"m": F.col("v")}, "min", descending=True,
                                                      inclusive=False, bucket_size=bucket).collect()}
        for g in {r[0] for r in rows}:
            seq = sorted((o, v) for gg, o, v in rows if gg == g)
            for i, (o, v) in enumerate(seq):
                assert prev[(g, o)] == (seq[i - 1][1] if i else None)
                assert sums[(g, o)] == sum(x or 0 for _, x in seq[:i + 1])
                later = [x for _, x in seq[i + 1:] if x is not None]
                assert mins[(g, o)] == (min(later) if later else None)


def test_fill_forward_across_time_buckets(spark):
    rng = random.Random(5)
    t0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [("a", t0 + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 5)), i, rng.choice([None, None, f"v{i}"]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t timestamp, k int, v string")
    for bucket_micros in [3_600_000_000, 86_400_000_000]:
        got = {r.k: r.out for r in fill_forward(df, ["g"], "t", ["k"], "v", "out", bucket_micros).collect()}
        last = None
        for _, t, k, v in sorted(rows, key=lambda r: (r[1], r[2])):
            last = v if v is not None else last
            assert got[k] == last


def test_top_k_matches_a_full_sort(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "g string, o long, v long").where("v is not null")
    got = {(r.g, r.rank): r.o for r in top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("o").asc()], 5,
                                                        spread=4, spread_col=F.col("o")).collect()}
    for g in {r[0] for r in rows}:
        ranked = sorted(((-v, o) for gg, o, v in rows if gg == g and v is not None))[:5]
        assert {k: o for k, o in got.items() if k[0] == g} == {(g, i + 1): o for i, (_, o) in enumerate(ranked)}


def test_spread_and_broadcast_checks(spark):
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    many = spark.range(0, 100, 1, 32)
    assert spread(many) is many
    assert fits_broadcast(spark.range(5), 5) and not fits_broadcast(spark.range(6), 5)
