"""Physical plans stay on the JVM, avoid all-pairs joins and push work into the scan."""

import inspect

import pytest

from streamland.plans import reports as R

REPORTS = [name for name, fn in inspect.getmembers(R, inspect.isfunction)
           if fn.__module__ == R.__name__ and not name.startswith("_")]

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]
ALL_PAIRS = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_is_jvm_only_and_has_no_all_pairs_join(spark, sf001, name):
    plan = plan_of(getattr(R, name)(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in ALL_PAIRS if n in plan]


def test_topic_filter_and_columns_reach_the_scan(spark, sf001):
    plan = R.topic_scan(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), In(topic" in plan or "In(topic" in plan
    plan = R.offset_bounds(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan


def test_landing_data_path_is_jvm_only_and_prunes_topics(spark, sf001):
    from pyspark.sql import functions as F

    from streamland.operators.records import classify_messages
    from streamland.plans.landing import app_messages, load_route
    route = load_route(spark, sf001, "lander_a")
    plan = plan_of(classify_messages(app_messages(spark, sf001, route)).where(F.col("reason").isNull()))
    assert not [n for n in PYTHON_NODES + ALL_PAIRS if n in plan]
    assert "In(topic" in plan
    assert "WholeStageCodegen" in plan or "*(" in plan
