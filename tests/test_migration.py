"""CSV migration: null splits, reject logs, all-or-nothing checks."""

import pytest
from pyspark.sql import functions as F

from hirelake.operators import checks as ck
from hirelake.plans.migration import migrate_csv
from hirelake.sources import csv_drops as cd
from hirelake.sources.sinks import read_reject_log
from hirelake.specs import SPECS

from tests.conftest import (DEPARTMENT_CSV, HIRE_CSV, JOB_CSV, drops, empty_store, ids,
                            lines, loaded_store, table)


def test_load_accepts_complete_rows_and_logs_the_rest(spark, run_dir):
    store = loaded_store(spark, run_dir)
    assert ids(table(store, "hired_employees")) == list(range(1, 12))
    assert ids(table(store, "departments")) == [1, 2, 3, 4, 5]
    log = read_reject_log(spark, f"{run_dir}/rejects/hired_employees").collect()
    assert sorted(r["line_no"] for r in log) == [12, 13, 14, 15, 16]
    assert {r["reason"] for r in log} == {"null_value"}
    original = HIRE_CSV.split("\n")
    assert sorted((r["line_no"], r["line"]) for r in log) == [
        (n, original[n - 1]) for n in range(12, 17)]


def test_loaded_values_are_typed_and_unquoted(spark, run_dir):
    store = loaded_store(spark, run_dir)
    hires = {r["id"]: r for r in table(store, "hired_employees").collect()}
    assert hires[6]["name"] == 'Emp, "06"'
    assert hires[7]["department_id"] == 4
    assert hires[8]["hire_datetime"].microsecond == 500000


def test_outcomes_and_summary(spark, run_dir):
    result = migrate_csv(empty_store(spark, run_dir), drops(spark), f"{run_dir}/rejects")
    outcomes = {(r["file"], r["line_no"]): r["outcome"] for r in result.outcomes.collect()}
    assert outcomes[("hired_employees", 15)] == "null_value"
    assert outcomes[("hired_employees", 7)] == "loaded"
    summary = {r["file"]: r for r in result.summary.collect()}
    assert summary["hired_employees"]["loaded"] == 11
    assert summary["hired_employees"]["rejected"] == 5
    assert summary["departments"]["lines"] == 5
    assert not summary["jobs"]["aborted"]


def _aborts(spark, run_dir, **changes):
    store = empty_store(spark, run_dir)
    result = migrate_csv(store, drops(spark, **changes), f"{run_dir}/rejects")
    assert result.aborted
    for name in SPECS:
        assert table(store, name).count() == 0
    return result


def test_duplicate_id_aborts(spark, run_dir):
    _aborts(spark, run_dir, hires=HIRE_CSV + "\n1,Again,2021-01-01T00:00:00Z,1,1")


def test_unknown_department_aborts(spark, run_dir):
    result = _aborts(spark, run_dir, hires=HIRE_CSV + "\n20,X,2021-01-01T00:00:00Z,99,1")
    assert "hired_employees:department_id_unknown" in result.failed_checks


def test_bad_time_aborts(spark, run_dir):
    _aborts(spark, run_dir, hires=HIRE_CSV + "\n20,X,not-a-date,1,1")


def test_sixth_field_aborts(spark, run_dir):
    _aborts(spark, run_dir, hires=HIRE_CSV + "\n20,X,2021-01-01T00:00:00Z,1,1,extra")


def test_fraction_id_aborts(spark, run_dir):
    _aborts(spark, run_dir, departments=DEPARTMENT_CSV + "\n6.5,Half")


def test_repeated_department_name_aborts(spark, run_dir):
    _aborts(spark, run_dir, departments=DEPARTMENT_CSV + "\n6,Sales")


def test_reject_log_is_published_even_when_the_load_aborts(spark, run_dir):
    _aborts(spark, run_dir, hires=HIRE_CSV + "\n20,X,2021-01-01T00:00:00Z,99,1")
    assert read_reject_log(spark, f"{run_dir}/rejects/hired_employees").count() == 5


def test_second_run_aborts_on_repeated_ids(spark, run_dir):
    store = loaded_store(spark, run_dir)
    before = table(store, "hired_employees").count()
    again = migrate_csv(store, drops(spark), f"{run_dir}/rejects")
    assert again.aborted
    assert table(store, "hired_employees").count() == before
    assert read_reject_log(spark, f"{run_dir}/rejects/hired_employees").count() == 10


def test_scan_tokens_quotes_and_short_rows(spark):
    # Made-up CSV lines covering quoting, missing-value tokens and short rows.
    text = '\n'.join(['1,"NA",2021-01-01,1,1', '2," ",2021-01-01,1,1', '3,Null,2021-01-01,1,1',
                      '', '4,"a,b",2021-01-01,1', '"5","x ""y""",#N/A,1,1'])
    spec = SPECS["hired_employees"]
    rows = {r["line_no"]: r for r in cd.csv_scan(lines(spark, text), spec).collect()}
    assert sorted(rows) == [1, 2, 3, 5, 6]
    assert rows[1]["name"] is None and rows[2]["name"] == " " and rows[3]["name"] == "Null"
    assert rows[5]["name"] == "a,b" and rows[5]["job_id"] is None
    assert rows[6]["name"] == 'x "y"' and rows[6]["hire_datetime"] is None
    split = {r["line_no"]: r["accepted"]
             for r in ck.null_row_split(cd.parse_lines(lines(spark, text), spec), spec).collect()}
    assert split == {1: False, 2: True, 3: True, 5: False, 6: False}


def test_value_problems(spark):
    # Made-up CSV lines, each with one kind of bad value.
    text = '\n'.join(['1,A,2021-01-01,12.0,1', '2,B,2021-01-01,3.5,1',
                      '3,C,2021-01-01,1,99999999999999999999', '4,D,2021-13-01,1,1',
                      '5,' + 'n' * 256 + ',2021-01-01,1,1', '6,E,2021-01-01,1,1,7',
                      '7,F,2021-01-01T00:00:00.1Z,1,1'])
    spec = SPECS["hired_employees"]
    got = sorted((r["line_no"], r["column_name"] or "", r["problem"])
                 for r in ck.csv_value_problems(cd.parse_lines(lines(spark, text), spec), spec)
                 .collect())
    assert got == [(2, "department_id", "not_integer"), (3, "job_id", "out_of_range"),
                   (4, "hire_datetime", "bad_timestamp"), (5, "name", "too_long"),
                   (6, "", "too_many_fields")]


def test_job_drop_counts(spark, run_dir):
    result = migrate_csv(empty_store(spark, run_dir), drops(spark, jobs=JOB_CSV + "\n\n4,NA"),
                         f"{run_dir}/rejects")
    summary = {r["file"]: r for r in result.summary.collect()}
    assert (summary["jobs"]["lines"], summary["jobs"]["empty"], summary["jobs"]["loaded"],
            summary["jobs"]["rejected"]) == (5, 1, 3, 1)
    assert result.outcomes.where(F.col("file") == "jobs").count() == 4


def test_parse_matches_python_csv_on_random_lines(spark):
    import csv
    import io
    import random
    from hirelake.functions.text import MISSING_TOKENS
    rng = random.Random(3)
    # Made-up field values: text with commas, quotes and spaces, tokens and empty fields.
    pieces = ["Ann", "B, C", 'say "hi"', " lead", "trail ", "", "NA", "null", "Null", "é",
              "12", "12.0", '"', ",", "a  b"]
    rendered = []
    for _ in range(400):
        width = rng.choice([1, 2, 4, 5, 5, 5, 6])
        fields = [rng.choice(pieces) for _ in range(width)]
        buf = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buf, quoting=quoting, lineterminator="").writerow(fields)
        rendered.append(buf.getvalue())
    spec = SPECS["hired_employees"]
    parsed = {r["line_no"]: r for r in cd.parse_lines(lines(spark, "\n".join(rendered)), spec)
              .collect()}
    for i, text in enumerate(rendered, start=1):
        if text == "":
            assert i not in parsed
            continue
        want = next(csv.reader([text]))
        row = parsed[i]
        assert row["field_count"] == len(want), text
        padded = (want + [None] * 5)[:5]
        expect = [None if v is None or v == "" or v in MISSING_TOKENS else v for v in padded]
        assert [row[c] for c in spec.column_names] == expect, text


def test_csv_files_load_like_line_tables(spark, run_dir):
    import os
    from tests.conftest import DEPARTMENT_CSV, JOB_CSV, HIRE_CSV
    os.makedirs(f"{run_dir}/drops")
    paths = {}
    for name, text in (("departments", DEPARTMENT_CSV), ("jobs", JOB_CSV),
                       ("hired_employees", HIRE_CSV)):
        paths[name] = f"{run_dir}/drops/{name}.csv"
        with open(paths[name], "w", encoding="utf-8") as f:
            f.write(text.replace("\n", "\r\n") + "\r\n")
    numbered = cd.read_text_lines(spark, f"{run_dir}/drops").collect()
    per_file = {}
    for r in numbered:
        per_file.setdefault(os.path.basename(r["file"]), []).append((r["line_no"], r["line"]))
    assert sorted(per_file["jobs.csv"]) == [(1, "1,Analyst"), (2, "2,Developer"), (3, "3,Manager")]
    assert sorted(per_file["hired_employees.csv"])[5][1] == HIRE_CSV.split("\n")[5]
    store = empty_store(spark, run_dir)
    result = migrate_csv(store, cd.drops_from_files(spark, paths), f"{run_dir}/rejects")
    assert not result.aborted
    assert ids(table(store, "hired_employees")) == list(range(1, 12))


def test_reject_log_writes_nothing_without_rejects(spark, run_dir):
    from hirelake.sources.sinks import write_reject_log
    clean = lines(spark, "1,A,2021-01-01,1,1").select(
        "line_no", "line", F.lit("null_value").alias("reason")).where("false")
    assert write_reject_log(clean, f"{run_dir}/log") is False
    assert read_reject_log(spark, f"{run_dir}/log").count() == 0


def test_quotes_inside_fields_and_very_long_fields_are_counted_as_parsed(spark):
    texts = ["7,\x01", "\x01,\x01,\x01,x", "7,\x01\x01,\x01", '7,"\x01', '7,5" pipe, 6" pipe', '7,"' + 'x,' * 100_000 + '"', "7,", "7", '7,"open', "7,a,b,c,d", "7,a,"]
    rows = cd.parse_lines(spark.createDataFrame(list(enumerate(texts)), "line_no long, line string"), SPECS["departments"])
    counts = {r["line_no"]: r["field_count"] for r in rows.collect()}
    assert [counts[i] for i in range(len(texts))] == [2, 3, 3, 2, 3, 2, 2, 1, 2, 3, 3]
