import os
import tempfile

import pytest

from hirelake.session import build_session
from hirelake.store import Store

# A small hiring data set; every name and time in it is made up for the tests.
DEPARTMENT_CSV = """1,Accounting
2,Engineering
3,Legal
4,Sales
5,Support"""

JOB_CSV = """1,Analyst
2,Developer
3,Manager"""

HIRE_CSV = '''1,Emp 01,2021-01-01T00:00:00Z,2,2
2,Emp 02,2021-03-31T23:59:59Z,2,2
3,Emp 03,2021-04-01T00:00:00Z,2,2
4,Emp 04,2021-09-30T22:00:00-05:00,2,3
5,Emp 05,2022-01-01T01:00:00+02:00,2,1
6,"Emp, ""06""",2021-05-10T09:00:00Z,4,1
7,Emp 07,2021-07-27T16:02:08Z,4.0,1
8,Emp 08,2021-08-15T12:00:00.500Z,4,3
9,Emp 09,2021-12-31T23:59:59Z,1,1
10,Emp 10,2021-12-31T23:30:00-05:00,3,3
11,Emp 11,2020-12-31T23:59:59Z,3,3
12,,2021-02-01T00:00:00Z,1,1
13,Emp 13,,1,1
14,Emp 14,2021-02-01T00:00:00Z,,1
15,NA,2021-02-01T00:00:00Z,1,1
16,Emp 16,2021-02-01T00:00:00Z,1'''


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="hirelake-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def lines(spark, text):
    rows = [(i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "line_no long, line string")


def drops(spark, departments=DEPARTMENT_CSV, jobs=JOB_CSV, hires=HIRE_CSV):
    return {"departments": lines(spark, departments), "jobs": lines(spark, jobs),
            "hired_employees": lines(spark, hires)}


def empty_store(spark, root):
    return Store(spark, f"{root}/store")


def loaded_store(spark, root):
    from hirelake.plans.migration import migrate_csv
    store = empty_store(spark, root)
    result = migrate_csv(store, drops(spark), f"{root}/rejects")
    assert not result.aborted, result.failed_checks
    return store


def table(store, name):
    return store.read(name)


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())
