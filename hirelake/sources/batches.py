"""The JSON insert log: ``(batch_id, arrived_at, body)`` rows, one per delivery.

A batch may be delivered more than once (an exact copy, or again later), and deliveries may
arrive out of order. Each batch_id counts once, at its earliest delivery. A body is a valid
envelope when it is a JSON object whose ``table`` is a string and whose ``data`` is an array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions import records as rc
from hirelake.functions.evaluation import evaluate_once
from hirelake.operators.partitioning import materialize, spread_rows, stored


def first_deliveries(batches: DataFrame) -> DataFrame:
    """``batch_id, arrived_at, body`` of the earliest delivery of each batch.

    Batches delivered more than once are found by their ids alone. Only these few rows are gathered
    by batch and set aside; all others stay where they are, and later steps read them once. Should a
    batch have arrived twice at the same time with different bodies, the smaller text counts.
    """
    repeated = stored(batches.groupBy("batch_id").agg(F.min("arrived_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
                      .where("_n > 1").select(F.col("batch_id").alias("_id"), "_first"), "repeated-batches")
    again = F.col("batch_id").eqNullSafe(F.col("_id"))
    first = materialize(batches.join(repeated, again & (F.col("arrived_at") == F.col("_first"))).groupBy(
        "batch_id", "arrived_at").agg(F.array_min(F.collect_set("body")).alias("body")))
    return batches.select("batch_id", "arrived_at", "body").join(repeated, again, "left_anti").unionByName(first)


def envelopes(batches: DataFrame) -> DataFrame:
    """Per batch_id: arrived_at, valid (a proper envelope), table_name, data (array of variant).

    table_name is the envelope's table string as given (not trimmed or case-folded), null for
    bodies that are not valid envelopes, truncated ones included.
    """
    # A repeated key in a record is no fault; the last value counts.
    batches.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = evaluate_once(spread_rows(first_deliveries(batches)), "batch_id", "arrived_at",
                           F.try_parse_json("body").alias("_v"))
    table = rc.field(F.col("_v"), "table")
    data = F.try_variant_get(F.col("_v"), "$.data", "array<variant>")
    valid = F.coalesce(rc.is_object(F.col("_v")) & rc.is_text(table) & data.isNotNull(),
                       F.lit(False))
    shaped = evaluate_once(parsed, "batch_id", "arrived_at", valid.alias("valid"), rc.as_text(table).alias("_table"),
                           data.alias("_data"))
    return shaped.select("batch_id", "arrived_at", "valid", F.when(F.col("valid"), F.col("_table")).alias("table_name"),
                         F.when(F.col("valid"), F.col("_data")).alias("data"))


def json_batch_scan(batches: DataFrame) -> DataFrame:
    """One row per record of every valid envelope: batch_id, table_name, ordinal, record.

    Records are dealt out evenly after the explode, so a batch of thousands of records is
    checked by many tasks.
    """
    env = envelopes(batches).where("valid")
    records = env.select("batch_id", "table_name", "arrived_at",
                         F.posexplode("data").alias("ordinal", "record")) \
        .select("batch_id", "table_name", F.col("ordinal").cast("int"), "record", "arrived_at")
    return spread_rows(records)


def redeliveries(batches: DataFrame) -> DataFrame:
    """batch_ids delivered more than once: deliveries, arrival range, identical bodies or not.

    Comparing the smallest and largest body needs no distinct count and aggregates partially.
    """
    return (batches.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("arrived_at").alias("first_arrived_at"),
                 F.max("arrived_at").alias("last_arrived_at"),
                 (F.min("body") == F.max("body")).alias("same_body"))
            .where(F.col("deliveries") > 1))


# DuckDB SQL for batches delivered more than once.
REDELIVERED_BATCHES_SQL = """
SELECT batch_id, CAST(count(*) AS BIGINT) AS deliveries,
       min(arrived_at) AT TIME ZONE 'UTC' AS first_arrived_at,
       max(arrived_at) AT TIME ZONE 'UTC' AS last_arrived_at,
       count(DISTINCT body) = 1 AS same_body
FROM insert_batches
GROUP BY batch_id
HAVING count(*) > 1
"""
