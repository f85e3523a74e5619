"""Landing routes: which app lands which topics, as what record type, where.

A route is one row of the app settings table.  ``route_validation`` names
every problem that would stop or mislead a run, so a landing job can refuse
to start before it writes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The one record type this library lands.
RECORD_TYPE = "OBJ1"
# Interval units a trigger understands, exactly as spelled.
INTERVAL_UNITS = ["Seconds", "Minutes"]
# What to do when a stored position is beyond the broker's latest offset.
OFFSET_OVERRIDES = ["EARLIEST", "LATEST"]

_BLANK = r"^\s*$"
_EDGE_SPACE = r"^\s|\s$"


def route_problems() -> list[tuple[str, object]]:
    """(problem, condition) for each independent check of a route row."""
    topics = F.col("topics")
    blank_topic = F.exists(topics, lambda t: F.coalesce((t == "") | t.rlike(_EDGE_SPACE), F.lit(False)))
    return [
        ("unknown_record_type", F.col("record_type").isNull() | (F.col("record_type") != RECORD_TYPE)),
        ("bad_interval_unit", F.col("interval_unit").isNull() | ~F.col("interval_unit").isin(INTERVAL_UNITS)),
        ("bad_interval", F.col("batch_interval").isNull() | (F.col("batch_interval") < 1)),
        ("no_topics", F.size(topics) == 0),
        ("blank_in_topic", blank_topic),
        ("bad_override", F.col("offset_override").isNull() | ~F.col("offset_override").isin(OFFSET_OVERRIDES)),
        ("no_brokers", F.col("brokers").isNull() | F.col("brokers").rlike(_BLANK)),
        ("bad_target", F.col("target_dir").isNull() | F.col("target_dir").rlike(_BLANK)
         | F.col("target_dir").contains("\\")),
    ]


def route_validation(routes: DataFrame) -> DataFrame:
    """One row per app and problem; an app without problems gives no row."""
    found = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in route_problems()])
    return (routes.select("app_name", F.explode(F.array_compact(found)).alias("problem")))


def route_records(routes: DataFrame, topic_counts: DataFrame) -> DataFrame:
    """What each app would land: its messages and kept records, by exact topic match.

    ``topic_counts`` has one row per topic with ``messages`` and ``landed``;
    a message belongs to every app that lists its topic.
    """
    app_topics = routes.select("app_name", F.explode_outer(F.array_distinct("topics")).alias("topic"))
    per_app = (app_topics.join(topic_counts, "topic", "left")
               .groupBy("app_name")
               .agg(F.coalesce(F.sum("messages"), F.lit(0)).cast("long").alias("messages"),
                    F.coalesce(F.sum("landed"), F.lit(0)).cast("long").alias("landed")))
    ok = F.coalesce(F.col("record_type") == RECORD_TYPE, F.lit(False))
    return (routes.join(per_app, "app_name", "left")
            .select("app_name", "target_dir", "record_type",
                    F.when(ok, F.lit("ok")).otherwise(F.lit("unknown_record_type")).alias("status"),
                    F.when(ok, F.col("messages")).alias("messages"),
                    F.when(ok, F.col("landed")).alias("landed")))


# Reference SQL (DuckDB, over the tables registered as views by name), used by
# the tests to check the validation job on the same data.
ROUTE_VALIDATION_SQL = r"""
WITH p AS (
  SELECT app_name, unnest([
    CASE WHEN record_type IS NULL OR record_type <> 'OBJ1' THEN 'unknown_record_type' END,
    CASE WHEN interval_unit IS NULL OR interval_unit NOT IN ('Seconds', 'Minutes') THEN 'bad_interval_unit' END,
    CASE WHEN batch_interval IS NULL OR batch_interval < 1 THEN 'bad_interval' END,
    CASE WHEN len(topics) = 0 THEN 'no_topics' END,
    CASE WHEN len(list_filter(topics, lambda t: t = '' OR regexp_matches(t, '^\s|\s$'))) > 0 THEN 'blank_in_topic' END,
    CASE WHEN offset_override IS NULL OR offset_override NOT IN ('EARLIEST', 'LATEST') THEN 'bad_override' END,
    CASE WHEN brokers IS NULL OR regexp_matches(brokers, '^\s*$') THEN 'no_brokers' END,
    CASE WHEN target_dir IS NULL OR regexp_matches(target_dir, '^\s*$') OR contains(target_dir, '\')
         THEN 'bad_target' END]) AS problem
  FROM app_routes)
SELECT app_name, problem FROM p WHERE problem IS NOT NULL
"""
