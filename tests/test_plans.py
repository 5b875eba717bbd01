"""Plan shape: filters reach the scan, columns are pruned, no Python runs per row."""

import pytest

from hirelake import entrypoints as ep


def _plan(df):
    """The formatted explain text, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_year_bounds_are_pushed_to_the_scan(spark, data_dir):
    plan = _plan(ep.year_filter(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThanOrEqual(hire_datetime" in plan and "LessThan(hire_datetime" in plan


def test_report_reads_only_the_columns_it_needs(spark, data_dir):
    plan = _plan(ep.hires_by_quarter(spark, f"{data_dir}/sf0.001"))
    hires_scan = [line for line in plan.splitlines()
                  if line.startswith("ReadSchema:") and "hire_datetime" in line]
    assert hires_scan == ["ReadSchema: struct<hire_datetime:timestamp,department_id:bigint,"
                          "job_id:bigint>"]


@pytest.mark.parametrize("name", ["hires_by_quarter", "departments_above_average",
                                  "sort_by_names", "load_summary", "csv_constraint_check",
                                  "timestamp_split", "upsert", "assign_ids"])
def test_no_python_udf_and_no_cross_join(spark, data_dir, name):
    plan = _plan(getattr(ep, name)(spark, f"{data_dir}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert marker not in plan


def test_mean_is_a_scalar_subquery(spark, data_dir):
    plan = _plan(ep.departments_above_average(spark, f"{data_dir}/sf0.001"))
    assert "Subquery" in plan


@pytest.mark.parametrize("name", ["column_constraint_check", "unique_key_check"])
def test_record_checks_read_the_insert_log_once(spark, data_dir, name):
    plan = _plan(getattr(ep, name)(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema:") and "body" in line]
    assert len(scans) == 1
