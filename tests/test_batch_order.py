"""Batches applied in order: shared names, references, and the recovery of aborted ones."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import table
from tests.test_inserts import env, log


def test_deliveries_are_picked_without_sorting_bodies(spark):
    from hirelake.sources.batches import envelopes
    batches = log(spark, env("jobs", [{"job": "a"}]), env("jobs", [{"job": "b"}]))
    again = batches.where("batch_id = 1").unionByName(batches.where("batch_id = 1").withColumn(
        "arrived_at", F.col("arrived_at") - F.expr("interval 1 hour")))
    found = envelopes(batches.unionByName(again))
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "simple")
    assert " Sort " not in plan and "SortAggregate" not in plan
    assert sorted((r["batch_id"], r["arrived_at"].hour) for r in found.collect()) == [(1, 23), (2, 0)]
