"""Streams take each position of the log once, and land it in few files."""

from collections import Counter

from pyspark.sql import functions as F

from streamland.sources import tables as T
from streamland.sources.tables import distinct_messages
from streamland.streaming import jobs as J
from streamland.streaming.positions import PositionsRead


def test_repeated_positions_are_handed_over_once_and_replays_again(spark, scratch):
    taken = []
    take = PositionsRead(spark, scratch).each_once(lambda rows, _: taken.append(sorted(map(tuple, rows.collect()))))
    batches = [[("a", 0, 0), ("a", 0, 1), ("a", 0, 1), ("a", 0, 32767), ("a", 0, 32768), ("b", 0, 7)],
               [("a", 0, 1), ("a", 0, 2), ("a", 1, 1), ("a", 0, 32768), ("a", 0, 32769), ("b", 0, 0), ("b", 0, 7)],
               [("a", 0, 2), ("a", 0, 32769), ("a", 0, 9)]]
    for batch_id in (0, 0, 1, 1, 2):
        take(spark.createDataFrame(batches[batch_id], "topic string, partition int, offset long"), batch_id)
    first = [("a", 0, 0), ("a", 0, 1), ("a", 0, 32767), ("a", 0, 32768), ("b", 0, 7)]
    second = [("a", 0, 2), ("a", 0, 32769), ("a", 1, 1), ("b", 0, 0)]
    assert taken == [first, first, second, second, [("a", 0, 9)]]


def test_a_stream_that_starts_over_takes_in_nothing_that_has_landed(spark, sf001, scratch):
    for run in (1, 2):
        query = J.start_landing_stream(spark, sf001, "lander_a", scratch, trigger="1 second", checkpoint=f"{scratch}/progress-{run}")
        J.run_to_end(query)
        taken = PositionsRead(spark, f"{scratch}/progress-{run}").table.rows()
        assert taken.isEmpty() == (run == 2)


def test_a_micro_batch_lands_in_one_file_a_day(spark, sf001, scratch):
    J.land_topic_stream(spark, sf001, "lander_a", scratch)
    files = spark.read.parquet(f"{scratch}/records").select("date", "_metadata.file_path").distinct().collect()
    assert set(Counter(row.date for row in files).values()) == {1}


def test_more_tasks_look_for_copies_the_larger_the_log_is(spark, sf001, monkeypatch):
    monkeypatch.setattr(T, "DEALT_BYTES", 4000)
    messages = distinct_messages(T.read_log(spark, sf001).select(*T.MESSAGE_ID))
    assert messages.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_copies_of_messages_are_not_looked_for_before_the_shuffle(spark):
    log = spark.range(10).select(F.lit("a").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    plan = distinct_messages(log.unionByName(log))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
    assert distinct_messages(log.unionByName(log)).count() == 10
