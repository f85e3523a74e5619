import json

from streamland.sources.kafka import kafka_log_stream, starting_offsets


def test_starting_offsets_from_a_plan(spark):
    plan = spark.createDataFrame([("a", 0, 5), ("a", 1, 40), ("b", 0, 0), ("a", 1, 40)],
                                 "topic string, partition int, start_offset bigint")
    start = starting_offsets(plan)
    assert start == {"a": {"0": 5, "1": 40}, "b": {"0": 0}}
    assert json.loads(json.dumps(start)) == start


def test_kafka_reader_is_declared_lazily(spark):
    # No broker is contacted until a query starts; without the connector the
    # source cannot even be resolved, which is reported as an error here.
    try:
        df = kafka_log_stream(spark, "broker.invalid:9092", ["a"], {"a": {"0": 5}})
    except Exception as exc:
        assert "kafka" in str(exc).lower()
    else:
        assert df.columns == ["topic", "partition", "offset", "timestamp", "key", "value"]
