"""The first question asked of a landed table: how many valid records per event day?

Lands every message of the 'lander_a' topics into a fresh folder under the
shared checkpoint root, reads the landed table back and counts records per
``date`` partition (null for records without an event time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.plans.landing import land_topic_batch
from streamland.session import run_folder


def valid_records_per_day(spark: SparkSession, data_dir: str, app: str = "lander_a") -> DataFrame:
    landed = land_topic_batch(spark, data_dir, app, run_folder(spark, "valid_records_per_day"))
    return landed.groupBy("date").agg(F.count(F.lit(1)).alias("records"))
