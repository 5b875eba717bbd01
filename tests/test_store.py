"""The store: a load appears as a whole or not at all, and new states leave the old ones alone."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from hirelake.specs import SPECS, LoadAborted

from tests.conftest import empty_store, ids, table
from tests.test_inserts import  log


def _jobs(spark, rows):
    return spark.createDataFrame(rows, "id long, job string")


def _departments(spark, rows):
    return spark.createDataFrame(rows, "id long, department string")


def test_a_load_that_fails_in_one_table_adds_to_none(spark, run_dir):
    store = empty_store(spark, run_dir)
    bad = _jobs(spark, [(1, "a"), (2, "b")]).withColumn("job", F.when(F.col("id") == 2, F.raise_error("disk full")).otherwise("a"))
    with pytest.raises(Exception, match="disk full"):
        store.add({"departments": _departments(spark, [(1, "x")]), "jobs": bad})
    assert [table(store, name).count() for name in SPECS] == [0, 0, 0]
    store.add({"departments": _departments(spark, [(1, "x")]), "jobs": _jobs(spark, [(1, "a")])})
    assert ids(table(store, "departments")) == ids(table(store, "jobs")) == [1]


def test_files_of_a_load_that_was_cut_off_are_not_read(spark, run_dir):
    store = empty_store(spark, run_dir)
    store.add({"jobs": _jobs(spark, [(1, "a")])})
    part = next(Path(store.state, "log").glob("part=*"))
    shutil.copytree(part, Path(store.state, "log", ".spark-staging-made-up", part.name))
    assert ids(table(store, "jobs")) == [1]


def test_a_refused_state_changes_nothing(spark, run_dir):
    store = empty_store(spark, run_dir)
    store.add({"jobs": _jobs(spark, [(1, "a")])})

    def refuse(written):
        assert ids(written["jobs"]) == [7]
        raise LoadAborted("no")

    with pytest.raises(LoadAborted):
        store.replace({"jobs": _jobs(spark, [(7, "b")])}, refuse)
    assert ids(table(store, "jobs")) == [1]
