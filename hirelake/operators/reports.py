"""Report operators over the hiring star: hires (fact) with departments and jobs (dimensions).

Years and quarters are UTC calendar periods. The year test is a range on the raw timestamp so
that Parquet scans push both bounds down. Counting happens on dimension ids first, with partial
aggregation before the shuffle, so a department that holds a large share of the hires costs
one row per task. Only the small aggregate is then joined to the dimension names; the planner
broadcasts a dimension when its size allows and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions import text as tx
from hirelake.functions import timestamps as ts
from hirelake.operators.ordering import global_position
from hirelake.operators.resampling import resampled_sums

QUARTERS = ("q1", "q2", "q3", "q4")
LABEL_PREFIX = "Avg Hires: "


def _hire_ts():
    return F.col("hire_datetime")


def year_filter(hires: DataFrame, year: int) -> DataFrame:
    """Hires at or after Y-01-01T00:00Z and before (Y+1)-01-01T00:00Z."""
    return hires.where(ts.in_utc_year(_hire_ts(), year))


def date_parts(hires: DataFrame) -> DataFrame:
    """id, UTC calendar year and quarter of each hire."""
    return hires.select("id", ts.utc_year(_hire_ts()).alias("year"),
                        ts.utc_quarter(_hire_ts()).alias("quarter"))


def quarter_flags(hires: DataFrame, year: int) -> DataFrame:
    """id and in_q1..in_q4: 1 in the quarter of ``year`` the hire falls in, null elsewhere."""
    inside = ts.in_utc_year(_hire_ts(), year)
    quarter = ts.utc_quarter(_hire_ts())
    return hires.select("id", *[
        F.when(inside & (quarter == q), F.lit(1)).cast("int").alias(f"in_q{q}")
        for q in (1, 2, 3, 4)])


def star_join(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each hire with its department name and job title; unmatched references drop out."""
    d = departments.select(F.col("id").alias("_did"), "department")
    j = jobs.select(F.col("id").alias("_jid"), "job")
    return (hires.join(d, hires.department_id == d._did, "inner")
            .join(j, F.col("job_id") == j._jid, "inner")
            .select("id", "name", "hire_datetime", "department", "job"))


def _quarter_counts(df: DataFrame, keys: list) -> DataFrame:
    quarter = ts.utc_quarter(_hire_ts())
    return df.groupBy(*keys).agg(*[
        F.count_if(quarter == q).alias(f"q{q}") for q in (1, 2, 3, 4)])


def conditional_count_pivot(hires: DataFrame, year: int) -> DataFrame:
    """One row per (department_id, job_id) hiring in ``year``: hires per quarter, 0 when none.

    References are not resolved here: every hire counts.
    """
    return _quarter_counts(year_filter(hires, year), ["department_id", "job_id"])


def names_report(counts: DataFrame, departments: DataFrame, jobs: DataFrame,
                 extra_keys: list[str]) -> DataFrame:
    """Quarter counts keyed by ids turned into counts keyed by department and job names."""
    d = departments.select(F.col("id").alias("_did"), "department")
    j = jobs.select(F.col("id").alias("_jid"), "job")
    named = (counts.join(d, counts.department_id == d._did, "inner")
             .join(j, F.col("job_id") == j._jid, "inner"))
    keys = [*extra_keys, "department", "job"]
    return (named.groupBy(*keys)
            .agg(*[F.sum(q).cast("long").alias(q) for q in QUARTERS]))


def hires_by_quarter(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                     year: int = 2021) -> DataFrame:
    """Hires of ``year`` per (department, job) name pair and UTC quarter, in name order."""
    counts = conditional_count_pivot(hires, year)
    return names_report(counts, departments, jobs, []).orderBy("department", "job")


def hires_by_quarter_all_years(hires: DataFrame, departments: DataFrame,
                               jobs: DataFrame) -> DataFrame:
    """The quarterly report for every UTC year holding a hire, one block of rows per year."""
    counts = _quarter_counts(hires.withColumn("year", ts.utc_year(_hire_ts())),
                             ["year", "department_id", "job_id"])
    return (names_report(counts, departments, jobs, ["year"])
            .select(F.col("year").cast("int"), "department", "job", *QUARTERS)
            .orderBy("year", "department", "job"))


def group_count(hires: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """id, department, hired: hires of ``year`` per department that hired at least once."""
    counts = year_filter(hires, year).groupBy("department_id").agg(
        F.count(F.lit(1)).alias("hired"))
    d = departments.select("id", "department")
    return (counts.join(d, counts.department_id == d.id, "inner")
            .select(d.id.cast("long").alias("id"), "department",
                    F.col("hired").cast("long")))


def _stats(counts: DataFrame, count_col: str = "hired") -> DataFrame:
    """One row: groups, their total, the mean and its chart label."""
    stats = counts.agg(F.count(F.lit(1)).alias("groups"),
                       F.coalesce(F.sum(count_col), F.lit(0)).cast("long").alias("total"))
    return stats.select(
        "groups", "total",
        F.when(F.col("groups") > 0, F.col("total") / F.col("groups")).alias("avg_hires"),
        tx.two_decimal_label(LABEL_PREFIX, F.col("total"), F.col("groups")).alias("label"))


def mean_of_group_counts(hires: DataFrame, departments: DataFrame,
                         year: int = 2021) -> DataFrame:
    """One row: departments hiring in ``year``, their hires and the mean per department."""
    return _stats(group_count(hires, departments, year)).select(
        F.col("groups").alias("departments"), F.col("total").alias("hires"), "avg_hires")


def _above_mean(counts: DataFrame) -> DataFrame:
    """Rows of ``counts`` whose hired is strictly above the mean over all rows, with the mean.

    The mean is a scalar subquery over the aggregate: evaluated once and compared in a filter,
    so no join and no broadcast of anything that grows with the data.
    """
    stats = _stats(counts)
    avg_hires = stats.select("avg_hires").scalar()
    label = stats.select("label").scalar()
    return (counts.withColumn("avg_hires", avg_hires).withColumn("label", label)
            .where(F.col("hired") > F.col("avg_hires")))


def departments_above_average(hires: DataFrame, departments: DataFrame,
                              year: int = 2021) -> DataFrame:
    """Departments hiring more than the ``year`` mean over departments that hired that year."""
    return (_above_mean(group_count(hires, departments, year))
            .select("id", "department", "hired")
            .orderBy(F.col("hired").desc(), F.col("id").asc()))


def above_average_chart_data(hires: DataFrame, departments: DataFrame,
                             year: int = 2021) -> DataFrame:
    """Chart bars and mean line: department, hired, avg_hires and its two-decimal label."""
    return (_above_mean(group_count(hires, departments, year))
            .orderBy(F.col("hired").desc(), F.col("id").asc())
            .select("department", "hired", "avg_hires", "label"))


def _yearly_department_counts(hires: DataFrame, departments: DataFrame) -> DataFrame:
    counts = (hires.withColumn("year", ts.utc_year(_hire_ts()))
              .groupBy("year", "department_id").agg(F.count(F.lit(1)).alias("hired")))
    d = departments.select("id", "department")
    return counts.join(d, counts.department_id == d.id, "inner").select(
        "year", d.id.cast("long").alias("id"), "department", F.col("hired").cast("long"))


def _yearly_stats(counts: DataFrame) -> DataFrame:
    return (counts.groupBy("year")
            .agg(F.count(F.lit(1)).alias("groups"), F.sum("hired").alias("total"))
            .select(F.col("year").alias("_year"),
                    (F.col("total") / F.col("groups")).alias("avg_hires"),
                    tx.two_decimal_label(LABEL_PREFIX, F.col("total"), F.col("groups"))
                    .alias("label")))


def decimal_label_by_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Per UTC year: the mean hires per hiring department and its chart label."""
    return (_yearly_stats(_yearly_department_counts(hires, departments))
            .select(F.col("_year").cast("int").alias("year"), "avg_hires", "label"))


def departments_above_average_by_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """For every year, departments above that year's mean, with the mean.

    One row per year of statistics: an equi-join on year against it stays small.
    """
    counts = _yearly_department_counts(hires, departments)
    stats = _yearly_stats(counts)
    return (counts.join(stats, counts.year == stats._year, "inner")
            .where(F.col("hired") > F.col("avg_hires"))
            .select(F.col("year").cast("int"), "id", "department", "hired", "avg_hires"))


def jobs_above_average(hires: DataFrame, jobs: DataFrame, year: int = 2021) -> DataFrame:
    """Jobs whose ``year`` hires exceed the mean over jobs that hired that year."""
    counts = year_filter(hires, year).groupBy("job_id").agg(F.count(F.lit(1)).alias("hired"))
    j = jobs.select("id", "job")
    named = counts.join(j, counts.job_id == j.id, "inner").select(
        j.id.cast("long").alias("id"), "job", F.col("hired").cast("long"))
    return _above_mean(named).select("id", "job", "hired", "avg_hires")


def unpivot_quarters(report: DataFrame) -> DataFrame:
    """Four rows per report row: department, job, quarter label and its count (zeros kept)."""
    return report.unpivot(["department", "job"], list(QUARTERS), "quarter", "hires") \
        .select("department", "job", "quarter", F.col("hires").cast("long"))


def quarter_chart_data(report: DataFrame) -> DataFrame:
    """Bar heights: per quarter and department, the quarter's hires summed over jobs."""
    return (unpivot_quarters(report).groupBy("quarter", "department")
            .agg(F.sum("hires").cast("long").alias("hires")))


def job_quarter_sums(report: DataFrame) -> DataFrame:
    """Per quarter and job title, the quarter's hires summed over departments."""
    return (unpivot_quarters(report).groupBy("quarter", "job")
            .agg(F.sum("hires").cast("long").alias("hires")))


def sort_by_names(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Joined hires in (department, job, id) order with their 1-based position.

    Names compare by Unicode code point: Spark orders strings by their UTF-8 bytes, which is
    the same order, with no case folding, trimming or normalisation.
    """
    joined = star_join(hires, departments, jobs).select("id", "department", "job")
    return global_position(joined, ["department", "job"], "id") \
        .select("position", "id", "department", "job")


def sort_by_count_desc(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Departments by total hires over all years, most first, ties by id, with position."""
    counts = hires.groupBy("department_id").agg(F.count(F.lit(1)).alias("hired"))
    d = departments.select("id", "department")
    ranked = (counts.join(d, counts.department_id == d.id, "inner")
              .select(d.id.cast("long").alias("id"), "department",
                      F.col("hired").cast("long"), (-F.col("hired")).alias("_desc")))
    return global_position(ranked, ["_desc"], "id").select("position", "id", "department",
                                                            "hired")


def quarter_chart_error_bars(report: DataFrame) -> DataFrame:
    """The 95% interval of each bar of the quarterly chart, from resampling the department's jobs.

    A bar is the sum, over a department's jobs, of one quarter's hires. ``low`` and ``high`` are the
    2.5th and 97.5th percentiles of that sum when as many jobs are drawn with replacement; both are
    null for a department with a single job.
    """
    return resampled_sums(unpivot_quarters(report), ["quarter", "department"], "hires").select(
        "quarter", "department", F.col("total").alias("hires"), F.col("n").alias("jobs"), "low", "high")


# DuckDB SQL stating what the reports above return, over views named after
# the tables. Each fixes the default year 2021 and evaluates periods in UTC.

_IN_2021 = ("h.hire_datetime >= TIMESTAMPTZ '2021-01-01 00:00:00+00' "
            "AND h.hire_datetime < TIMESTAMPTZ '2022-01-01 00:00:00+00'")
_UTC_QUARTER = "quarter(h.hire_datetime AT TIME ZONE 'UTC')"
_UTC_YEAR = "CAST(year(h.hire_datetime AT TIME ZONE 'UTC') AS INTEGER)"
_QUARTER_COUNTS = ",\n".join(
    f"  CAST(count(*) FILTER (WHERE {_UTC_QUARTER} = {q}) AS BIGINT) AS q{q}" for q in range(1, 5))

HIRES_BY_QUARTER_SQL = f"""
SELECT d.department, j.job,
{_QUARTER_COUNTS}
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
JOIN jobs j ON h.job_id = j.id
WHERE {_IN_2021}
GROUP BY d.department, j.job
ORDER BY d.department, j.job
"""

HIRES_BY_QUARTER_ALL_YEARS_SQL = f"""
SELECT {_UTC_YEAR} AS year, d.department, j.job,
{_QUARTER_COUNTS}
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
JOIN jobs j ON h.job_id = j.id
GROUP BY 1, d.department, j.job
ORDER BY 1, d.department, j.job
"""

CONDITIONAL_COUNT_PIVOT_SQL = f"""
SELECT h.department_id, h.job_id,
{_QUARTER_COUNTS}
FROM hired_employees h
WHERE {_IN_2021}
GROUP BY h.department_id, h.job_id
"""

GROUP_COUNT_SQL = f"""
SELECT d.id, d.department, CAST(count(*) AS BIGINT) AS hired
FROM hired_employees h JOIN departments d ON h.department_id = d.id
WHERE {_IN_2021}
GROUP BY d.id, d.department
"""

MEAN_OF_GROUP_COUNTS_SQL = f"""
WITH c AS ({GROUP_COUNT_SQL})
SELECT CAST(count(*) AS BIGINT) AS departments, CAST(coalesce(sum(hired), 0) AS BIGINT) AS hires,
       CAST(avg(hired) AS DOUBLE) AS avg_hires
FROM c
"""

DEPARTMENTS_ABOVE_AVERAGE_SQL = f"""
WITH c AS ({GROUP_COUNT_SQL})
SELECT id, department, hired FROM c
WHERE hired > (SELECT avg(hired) FROM c)
ORDER BY hired DESC, id
"""

THRESHOLD_JOIN_SQL = f"""
WITH c AS (
  SELECT j.id, j.job, CAST(count(*) AS BIGINT) AS hired
  FROM hired_employees h JOIN jobs j ON h.job_id = j.id
  WHERE {_IN_2021}
  GROUP BY j.id, j.job)
SELECT id, job, hired, CAST((SELECT avg(hired) FROM c) AS DOUBLE) AS avg_hires FROM c
WHERE hired > (SELECT avg(hired) FROM c)
"""

DEPARTMENTS_ABOVE_AVERAGE_BY_YEAR_SQL = f"""
WITH c AS (
  SELECT {_UTC_YEAR} AS year, d.id, d.department, CAST(count(*) AS BIGINT) AS hired
  FROM hired_employees h JOIN departments d ON h.department_id = d.id
  GROUP BY 1, d.id, d.department),
m AS (SELECT year, avg(hired) AS avg_hires FROM c GROUP BY year)
SELECT c.year, c.id, c.department, c.hired, CAST(m.avg_hires AS DOUBLE) AS avg_hires
FROM c JOIN m ON c.year = m.year
WHERE c.hired > m.avg_hires
"""

UNPIVOT_SQL = f"""
WITH r AS ({HIRES_BY_QUARTER_SQL})
SELECT department, job, quarter, CAST(hires AS BIGINT) AS hires
FROM (UNPIVOT r ON q1, q2, q3, q4 INTO NAME quarter VALUE hires)
"""

QUARTER_CHART_DATA_SQL = f"""
WITH u AS ({UNPIVOT_SQL})
SELECT quarter, department, CAST(sum(hires) AS BIGINT) AS hires FROM u GROUP BY quarter, department
"""

GROUP_SUM_SQL = f"""
WITH u AS ({UNPIVOT_SQL})
SELECT quarter, job, CAST(sum(hires) AS BIGINT) AS hires FROM u GROUP BY quarter, job
"""

DATE_PARTS_SQL = f"""
SELECT h.id, {_UTC_YEAR} AS year, CAST({_UTC_QUARTER} AS INTEGER) AS quarter
FROM hired_employees h
"""

CASE_WHEN_SQL = ",\n".join(
    [f"SELECT h.id"] + [
        f"  CAST(CASE WHEN {_IN_2021} AND {_UTC_QUARTER} = {q} THEN 1 END AS INTEGER) AS in_q{q}"
        for q in range(1, 5)]) + "\nFROM hired_employees h\n"

YEAR_FILTER_SQL = f"""
SELECT h.id, h.name, h.hire_datetime AT TIME ZONE 'UTC' AS hire_datetime, h.department_id,
       h.job_id
FROM hired_employees h WHERE {_IN_2021}
"""

STAR_JOIN_SQL = """
SELECT h.id, h.name, h.hire_datetime AT TIME ZONE 'UTC' AS hire_datetime, d.department, j.job
FROM hired_employees h
JOIN departments d ON h.department_id = d.id
JOIN jobs j ON h.job_id = j.id
"""

SORT_BY_NAMES_SQL = f"""
WITH s AS ({STAR_JOIN_SQL})
SELECT CAST(row_number() OVER (ORDER BY department, job, id) AS BIGINT) AS position,
       id, department, job
FROM s
"""

SORT_BY_COUNT_DESC_SQL = """
WITH c AS (
  SELECT d.id, d.department, CAST(count(*) AS BIGINT) AS hired
  FROM hired_employees h JOIN departments d ON h.department_id = d.id
  GROUP BY d.id, d.department)
SELECT CAST(row_number() OVER (ORDER BY hired DESC, id) AS BIGINT) AS position,
       id, department, hired
FROM c
"""


def hiring_trend(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per department with hires and UTC quarter, from the first quarter of any to the last.

    ``hired`` counts the quarter's hires, ``to_date`` all up to its end; ``change`` and
    ``year_change`` compare with the quarter before and the one a year before, null where that
    lies before the first quarter. Hires are counted per quarter before anything else, so the
    windows see one row per department and quarter.
    """
    quarter = ts.utc_year(F.col("hire_datetime")) * 4 + ts.utc_quarter(F.col("hire_datetime")) - 1
    counted = hires.groupBy(F.col("department_id").alias("id"), quarter.alias("at")).agg(
        F.count(F.lit(1)).alias("hired")).join(departments.select("id", "department"), "id")
    span = Window.partitionBy()
    first = counted.groupBy("id", "department").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    spanned = first.select("id", "department", F.sequence(
        F.min("low").over(span), F.max("high").over(span)).alias("all"))
    quarters = spanned.select("id", "department", F.explode("all").alias("at"))
    by_quarter = Window.partitionBy("id").orderBy("at")
    filled = quarters.join(counted.select("id", "at", "hired"), ["id", "at"], "left").withColumn(
        "hired", F.coalesce("hired", F.lit(0)).cast("long"))
    return filled.select(
        F.floor(F.col("at") / 4).cast("int").alias("year"), (F.col("at") % 4 + 1).cast("int").alias("quarter"),
        "id", "department", "hired", F.sum("hired").over(by_quarter).alias("to_date"),
        (F.col("hired") - F.lag("hired").over(by_quarter)).alias("change"),
        (F.col("hired") - F.lag("hired", 4).over(by_quarter)).alias("year_change"))
