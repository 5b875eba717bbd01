"""Each query that has DuckDB SQL stating its result, compared with that SQL."""

import datetime as dt
import json
from decimal import Decimal

import duckdb
import pytest

from hirelake import entrypoints as ep
from hirelake.operators import changes, reports
from hirelake.sources import batches

TABLES = ["departments", "jobs", "hired_employees", "insert_batches"]

CASES = {
    "hires_by_quarter": (ep.hires_by_quarter, reports.HIRES_BY_QUARTER_SQL),
    "hires_by_quarter_all_years": (ep.hires_by_quarter_all_years,
                                   reports.HIRES_BY_QUARTER_ALL_YEARS_SQL),
    "conditional_count_pivot": (ep.conditional_count_pivot, reports.CONDITIONAL_COUNT_PIVOT_SQL),
    "group_count": (ep.group_count, reports.GROUP_COUNT_SQL),
    "mean_of_group_counts": (ep.mean_of_group_counts, reports.MEAN_OF_GROUP_COUNTS_SQL),
    "departments_above_average": (ep.departments_above_average,
                                  reports.DEPARTMENTS_ABOVE_AVERAGE_SQL),
    "departments_above_average_by_year": (ep.departments_above_average_by_year,
                                          reports.DEPARTMENTS_ABOVE_AVERAGE_BY_YEAR_SQL),
    "threshold_join": (ep.threshold_join, reports.THRESHOLD_JOIN_SQL),
    "unpivot": (ep.unpivot, reports.UNPIVOT_SQL),
    "quarter_chart_data": (ep.quarter_chart_data, reports.QUARTER_CHART_DATA_SQL),
    "group_sum": (ep.group_sum, reports.GROUP_SUM_SQL),
    "date_parts": (ep.date_parts, reports.DATE_PARTS_SQL),
    "case_when": (ep.case_when, reports.CASE_WHEN_SQL),
    "year_filter": (ep.year_filter, reports.YEAR_FILTER_SQL),
    "star_join": (ep.star_join, reports.STAR_JOIN_SQL),
    "sort_by_names": (ep.sort_by_names, reports.SORT_BY_NAMES_SQL),
    "sort_by_count_desc": (ep.sort_by_count_desc, reports.SORT_BY_COUNT_DESC_SQL),
    "next_id": (ep.next_id, changes.NEXT_ID_SQL),
    "redelivered_batches": (ep.redelivered_batches, batches.REDELIVERED_BATCHES_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, (float, Decimal)):
        return round(float(v), 9)
    if hasattr(v, "toJson"):
        return json.dumps(json.loads(v.toJson()), sort_keys=True)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_its_sql(spark, data_dir, name, scale):
    job, sql = CASES[name]
    root = f"{data_dir}/{scale}"
    assert _rows(job(spark, root).collect()) == _rows(_duck(root, sql))


def test_order_of_ordered_reports(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = [tuple(r) for r in ep.hires_by_quarter(spark, root).collect()]
    assert got == [tuple(r) for r in _duck(root, reports.HIRES_BY_QUARTER_SQL)]
    got = [tuple(r) for r in ep.departments_above_average(spark, root).collect()]
    assert got == [tuple(r) for r in _duck(root, reports.DEPARTMENTS_ABOVE_AVERAGE_SQL)]
