"""Finding repeated entries; the rows are made up for the test."""

from hirelake.plans.refresh import double_entries, refresh_store

from tests.conftest import drops, empty_store, table
from tests.test_inserts import VALID, env, log


def test_double_entries_keep_the_lowest_id(spark):
    rows = [(4, "Ann", "a", "x"), (2, "Ann", "a", "x"), (9, "Ann", "a", "x"), (1, "ann", "a", "x"), (3, "Ann", "a", "y")]
    hires = spark.createDataFrame(rows, "id long, name string, department string, job string").selectExpr(
        "*", "timestamp'2021-01-01 00:00:00' AS hire_datetime")
    assert sorted((r["id"], r["first_id"]) for r in double_entries(hires).collect()) == [(4, 2), (9, 2)]
    assert double_entries(hires.limit(0)).count() == 0


def test_refresh_loads_the_drops_and_then_the_log_once(spark, run_dir):
    store = empty_store(spark, run_dir)
    batches = log(spark, env("jobs", [{"job": "Cook"}]), env("hired_employees", [dict(VALID, job_id=4), {}]))
    for _ in range(2):
        hires = {r["id"]: (r["name"], r["department"], r["job"])
                 for r in refresh_store(store, drops(spark), batches, f"{run_dir}/rejects").collect()}
        assert len(hires) == 12 and hires[12] == ("New 0", "Accounting", "Cook") and hires[6][0] == 'Emp, "06"'
    assert table(store, "jobs").count() == 4 and store.summaries().count() == 2
