"""Insert batches: record outcomes, batch aborts, summaries and in-order application."""

import datetime as dt
import json

from pyspark.sql import functions as F

from hirelake.operators import checks as ck
from hirelake.sources.batches import json_batch_scan, redeliveries

from tests.conftest import table

T0 = dt.datetime(2024, 1, 1)

# Made-up insert requests.
VALID = {"name": "New 0", "hire_datetime": "2021-06-01T10:00:00Z", "department_id": 1,
         "job_id": 2}
BATCH = [
    VALID,
    {"name": "New 1", "hire_datetime": "2021-06-01T10:00:00Z", "department_id": 1},
    {"name": "New 2", "hire_datetime": "01/06/2021", "department_id": 1, "job_id": 2},
    {"name": "New 3", "hire_datetime": "2021-06-01T10:00:00Z", "department_id": 99, "job_id": 2},
    {"name": "New 4", "hire_datetime": "2021-06-01T10:00:00Z", "department_id": 1,
     "job_id": None},
    {"id": 500, "note": "x", "name": "New 5", "hire_datetime": "2021-06-02", "department_id": 5,
     "job_id": 1},
    {"name": None, "hire_datetime": "now", "department_id": 99, "job_id": 2},
]


def log(spark, *bodies, start=1):
    rows = []
    for i, body in enumerate(bodies):
        text = body if isinstance(body, str) else json.dumps(body)
        rows.append((start + i, T0 + dt.timedelta(minutes=i), text))
    return spark.createDataFrame(rows, "batch_id long, arrived_at timestamp, body string")


def env(table_name, data):
    return {"table": table_name, "data": data}


ABORTS = [
    env("hired_employees", [dict(VALID, name=None)]),
    env("hired_employees", [dict(VALID, name="n" * 256)]),
    env("hired_employees", [dict(VALID, hire_datetime=None)]),
    env("hired_employees", [dict(VALID, hire_datetime=20210601)]),
    env("hired_employees", [dict(VALID, department_id="1")]),
    env("hired_employees", [dict(VALID, department_id=1.5)]),
    env("departments", [{"department": "Sales"}]),
    env("jobs", [{"job": "Cook"}, {"job": "Cook"}]),
    env("Jobs", [{"job": "Cook"}]),
    '{"table": "jobs", "data": [{"job": "Cook"}',
]


def test_record_checks(spark):
    # Made-up records exercising every check.
    batches = log(spark, env("hired_employees", [
        {"name": "a", "hire_datetime": "2021-01-01", "department_id": 1, "job_id": 1},
        {"name": 5, "hire_datetime": None, "department_id": "7", "job_id": 12.0},
        {"Name": "b", "hire_datetime": 3, "department_id": 99999999999999999999, "job_id": True},
        "not an object"]), env("departments", [{"department": "Sales"}, {"department": "Sales"},
                                              {"department": "sales"}]))
    records = json_batch_scan(batches)
    req = {r["ordinal"]: r["accepted"] for r in ck.required_keys_split(records)
           .where("batch_id = 1").collect()}
    assert req == {0: True, 1: True, 2: False, 3: False}
    status = {r["ordinal"]: r["status"] for r in ck.timestamp_split(records).collect()}
    assert status == {0: "ok", 1: "not_text", 2: "not_text"}
    dims = spark.createDataFrame([(1, "Sales")], "id long, department string")
    jobs = spark.createDataFrame([(1, "Cook")], "id long, job string")
    fk = {r["ordinal"]: (r["department_ok"], r["job_ok"], r["reason"])
          for r in ck.foreign_key_split(records, dims, jobs).collect()}
    assert fk == {0: (True, True, None), 1: (False, False, "not_integer"),
                  2: (False, False, "not_integer")}
    problems = {(r["ordinal"], r["column_name"]): r["problem"]
                for r in ck.column_constraint_check(records).where("batch_id = 1").collect()}
    assert problems == {(1, "name"): "not_text", (1, "hire_datetime"): "null",
                        (1, "department_id"): "not_integer", (1, "job_id"): "not_integer",
                        (2, "hire_datetime"): "not_text", (2, "department_id"): "out_of_range",
                        (2, "job_id"): "not_integer"}
    unique = {(r["value"], r["occurrences"], r["stored"])
              for r in ck.unique_key_check(records, dims, jobs).collect()}
    assert unique == {("Sales", 2, True)}
    projected = {r["ordinal"]: json.loads(r["record"].toJson())
                 for r in ck.project_columns(records).where("batch_id = 1").collect()}
    assert projected[2] == {"hire_datetime": 3, "department_id": 99999999999999999999,
                            "job_id": True}
    assert projected[3] == {}


def test_redeliveries(spark):
    first = log(spark, env("jobs", [{"job": "a"}]), env("jobs", [{"job": "b"}]))
    again = first.where("batch_id = 1").withColumn("arrived_at",
                                                   F.col("arrived_at") + F.expr("INTERVAL 1 DAY"))
    rows = redeliveries(first.unionByName(again).unionByName(first.where("batch_id = 1")))
    r = rows.collect()
    assert len(r) == 1 and r[0]["deliveries"] == 3 and r[0]["same_body"] is True
    scanned = json_batch_scan(first.unionByName(again))
    assert scanned.count() == 2
