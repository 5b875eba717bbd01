"""Reports on the hand-made data set, with its known results."""

from hirelake.operators import reports as rp

from tests.conftest import loaded_store, table


def _star(spark, run_dir):
    store = loaded_store(spark, run_dir)
    return table(store, "hired_employees"), table(store, "departments"), table(store, "jobs")


def test_hires_by_quarter(spark, run_dir):
    h, d, j = _star(spark, run_dir)
    rows = [tuple(r) for r in rp.hires_by_quarter(h, d, j, 2021).collect()]
    assert rows == [
        ("Accounting", "Analyst", 0, 0, 0, 1),
        ("Engineering", "Analyst", 0, 0, 0, 1),
        ("Engineering", "Developer", 2, 1, 0, 0),
        ("Engineering", "Manager", 0, 0, 0, 1),
        ("Sales", "Analyst", 0, 1, 1, 0),
        ("Sales", "Manager", 0, 0, 1, 0),
    ]


def test_departments_above_average_is_strict(spark, run_dir):
    h, d, _ = _star(spark, run_dir)
    assert [tuple(r) for r in rp.departments_above_average(h, d, 2021).collect()] == [
        (2, "Engineering", 5)]
    stats = rp.mean_of_group_counts(h, d, 2021).collect()[0]
    assert (stats["departments"], stats["hires"], stats["avg_hires"]) == (3, 9, 3.0)


def test_chart_data(spark, run_dir):
    h, d, j = _star(spark, run_dir)
    bars = rp.quarter_chart_data(rp.hires_by_quarter(h, d, j, 2021)).collect()
    assert len(bars) == 12
    got = {(r["department"], r["quarter"]): r["hires"] for r in bars}
    assert [got[("Engineering", q)] for q in rp.QUARTERS] == [2, 1, 0, 2]
    assert [got[("Sales", q)] for q in rp.QUARTERS] == [0, 1, 2, 0]
    line = [tuple(r) for r in rp.above_average_chart_data(h, d, 2021).collect()]
    assert line == [("Engineering", 5, 3.0, "Avg Hires: 3.00")]


def test_year_without_hires_gives_no_rows(spark, run_dir):
    h, d, j = _star(spark, run_dir)
    assert rp.hires_by_quarter(h, d, j, 1990).count() == 0
    assert rp.departments_above_average(h, d, 1990).count() == 0
    assert rp.above_average_chart_data(h, d, 1990).count() == 0
    empty = rp.mean_of_group_counts(h, d, 1990).collect()[0]
    assert (empty["departments"], empty["hires"], empty["avg_hires"]) == (0, 0, None)


def test_unpivot_and_sums_keep_totals(spark, run_dir):
    h, d, j = _star(spark, run_dir)
    report = rp.hires_by_quarter(h, d, j, 2021)
    total = sum(sum(r[q] for q in rp.QUARTERS) for r in report.collect())
    assert rp.unpivot_quarters(report).count() == 4 * report.count()
    assert sum(r["hires"] for r in rp.job_quarter_sums(report).collect()) == total
    assert sum(r["hires"] for r in rp.quarter_chart_data(report).collect()) == total


def test_label_rounds_half_to_even(spark):
    from pyspark.sql import functions as F
    from hirelake.functions.text import two_decimal_label
    df = spark.createDataFrame([(17, 8), (19, 8), (7, 3), (1000001, 1)], "a long, b long")
    got = [r[0] for r in df.select(two_decimal_label("Avg Hires: ", F.col("a"), F.col("b")))
           .collect()]
    assert got == ["Avg Hires: 2.12", "Avg Hires: 2.38", "Avg Hires: 2.33",
                   "Avg Hires: 1000001.00"]


def test_sorts_by_code_point_with_positions(spark):
    # Made-up names that differ only by case, spaces and accents.
    d = spark.createDataFrame([(1, "sales"), (2, "Sales"), (3, " Sales"), (4, "Sáles")],
                              "id long, department string")
    j = spark.createDataFrame([(1, "b"), (2, "a")], "id long, job string")
    import datetime as dt
    t = dt.datetime(2021, 1, 1)
    h = spark.createDataFrame([(i, "x", t, 1 + i % 4, 1 + i % 2) for i in range(1, 13)],
                              "id long, name string, hire_datetime timestamp, "
                              "department_id long, job_id long")
    rows = rp.sort_by_names(h, d, j).orderBy("position").collect()
    keys = [(r["department"], r["job"], r["id"]) for r in rows]
    assert keys == sorted(keys)
    assert [r["position"] for r in rows] == list(range(1, 13))
    assert rows[0]["department"] == " Sales"
    ranked = rp.sort_by_count_desc(h, d).orderBy("position").collect()
    assert [r["position"] for r in ranked] == [1, 2, 3, 4]
    assert [r["id"] for r in ranked] == [1, 2, 3, 4]


def _exact_interval(counts):
    """Percentiles of the resampled sum from all of its possible values."""
    chances = {0: 1.0}
    for _ in counts:
        following = {}
        for total, chance in chances.items():
            for count in counts:
                following[total + count] = following.get(total + count, 0) + chance / len(counts)
        chances = following
    below, found = 0.0, []
    for total in sorted(chances):
        below += chances[total]
        found += [total] * (sum(below >= limit - 1e-9 for limit in (0.025, 0.975)) - len(found))
    return tuple(found)


def test_error_bars_are_percentiles_of_resampled_sums(spark):
    # Made-up counts: one job, two jobs, equal counts, one hot job, many jobs, and large counts.
    cases = [[5], [100, 0], [7, 7, 7], [0, 0, 900, 1], list(range(30)), [10**9, 0, 10**9 + 7]]
    rows = [(f"d{i}", f"j{n}", count, 0, count, 1) for i, counts in enumerate(cases) for n, count in enumerate(counts)]
    report = spark.createDataFrame(rows, "department string, job string, q1 long, q2 long, q3 long, q4 long")
    bars = {r["department"]: r for r in rp.quarter_chart_error_bars(report).where("quarter = 'q1'").collect()}
    for i, counts in enumerate(cases):
        low, high = (None, None) if len(counts) == 1 else _exact_interval(counts)
        bar = bars[f"d{i}"]
        assert (bar["hires"], bar["jobs"]) == (sum(counts), len(counts))
        if max(counts) < 10**6:
            assert (bar["low"], bar["high"]) == (low, high)
        else:  # Sums this large are told apart to a hundredth of their spread.
            assert abs(bar["low"] - low) < 1e7 * 3 and abs(bar["high"] - high) < 1e7 * 3
    assert rp.quarter_chart_error_bars(report.limit(0)).count() == 0


def test_label_matches_exact_half_even_rounding(spark):
    from fractions import Fraction

    from hypothesis import given, settings
    from hypothesis import strategies as st
    from pyspark.sql import functions as F

    from hirelake.functions.text import two_decimal_label

    def exact(total, n):
        hundredths = Fraction(total * 100, n)
        low = hundredths.numerator // hundredths.denominator
        rest = hundredths - low
        if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and low % 2 == 1):
            low += 1
        return f"Avg Hires: {low // 100}.{low % 100:02d}"

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.tuples(st.integers(0, 10 ** 12), st.integers(1, 10 ** 6)),
                    min_size=1, max_size=200))
    def check(pairs):
        df = spark.createDataFrame(pairs, "total long, n long")
        got = [r[0] for r in df.select(two_decimal_label("Avg Hires: ", F.col("total"),
                                                         F.col("n"))).collect()]
        assert got == [exact(t, n) for t, n in pairs]

    check()


def test_hiring_trend_fills_quarters_without_hires(spark):
    hires = spark.sql("""SELECT * FROM VALUES (1L, TIMESTAMP'2020-12-31 23:00:00Z'), (1L, TIMESTAMP'2022-01-01 00:00:00Z'),
        (2L, TIMESTAMP'2021-05-01 00:00:00Z'), (9L, TIMESTAMP'2001-05-01 00:00:00Z') AS t(department_id, hire_datetime)""")
    departments = spark.sql("SELECT * FROM VALUES (1L, 'A'), (2L, 'B'), (3L, 'C') AS t(id, department)")
    rows = rp.hiring_trend(hires, departments).where("id = 1").orderBy("year", "quarter").collect()
    assert [(r["year"], r["quarter"]) for r in rows] == [(2020, 4), (2021, 1), (2021, 2), (2021, 3), (2021, 4), (2022, 1)]
    assert [(r["hired"], r["to_date"], r["change"], r["year_change"]) for r in rows] == [
        (1, 1, None, None), (0, 1, -1, None), (0, 1, 0, None), (0, 1, 0, None), (0, 1, 0, -1), (1, 2, 1, 1)]
    assert rp.hiring_trend(hires.limit(0), departments).count() == 0
