"""Whole-table properties of the jobs over the given tables."""

import json

import pytest
from pyspark.sql import functions as F

from hirelake import entrypoints as ep
from hirelake.operators import changes as ch
from hirelake.plans import backup as bk
from hirelake.sources.tables import read_raw, read_stored
from hirelake.specs import SPECS


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_null_split_covers_every_non_empty_line(spark, root):
    lines = read_raw(spark, root, "hire_lines")
    split = ep.null_row_split(spark, root)
    assert split.count() == lines.where(F.col("line") != "").count()
    rejected = split.where(~F.col("accepted")).count()
    assert ep.reject_sink(spark, root).count() == rejected


def test_in_order_ids_are_dense_and_after_the_stored_ones(spark, root):
    out = ep.insert_all_batches(spark, root).where(F.col("id").isNotNull())
    got = sorted(r["id"] for r in out.where(F.col("table_name") == "hired_employees").collect())
    start = read_stored(spark, root, "hired_employees").agg(F.max("id")).collect()[0][0] + 1
    assert got == list(range(start, start + len(got)))


def test_summary_counts_add_up(spark, root):
    rows = ep.load_summary(spark, root).collect()
    for r in rows:
        if not r["aborted"]:
            assert r["inserted"] + r["rejected"] == r["records"]
        else:
            assert r["inserted"] == r["rejected"] == 0 and r["message"] is None
    assert len(rows) == read_raw(spark, root, "insert_batches").select("batch_id").distinct().count()


def test_report_totals_match_resolved_hires(spark, root):
    report = ep.hires_by_quarter(spark, root).collect()
    total = sum(r["q1"] + r["q2"] + r["q3"] + r["q4"] for r in report)
    joined = ep.star_join(spark, root).where(
        (F.col("hire_datetime") >= F.lit("2021-01-01 00:00:00").cast("timestamp"))
        & (F.col("hire_datetime") < F.lit("2022-01-01 00:00:00").cast("timestamp")))
    assert total == joined.count()
    positions = [r["position"] for r in ep.json_records_sink(spark, root).collect()]
    assert sorted(positions) == list(range(1, len(report) + 1))


def test_backup_round_trip_and_idempotent_upsert(spark, root, run_dir):
    tables = {t: read_stored(spark, root, t) for t in SPECS}
    bk.backup_tables(spark, tables, f"{run_dir}/backups")
    back = bk.read_backup(spark, f"{run_dir}/backups", "hired_employees")
    decoded = ch.decode_backup(back)
    original = tables["hired_employees"]
    assert decoded.exceptAll(original).count() == 0 and original.exceptAll(decoded).count() == 0
    backup_rows = ch.decode_backup(read_raw(spark, root, "hire_backup")
                                   .select(*SPECS["hired_employees"].column_names))
    once = ch.upsert(original, backup_rows)
    assert once.exceptAll(ch.upsert(once, backup_rows)).count() == 0
    assert once.count() == original.join(backup_rows, "id", "full_outer").count()


def test_stream_matches_in_order_application(spark, root):
    stream = ep.continuous_insert(spark, root).collect()
    batch = ep.insert_all_batches(spark, root).collect()
    assert sorted(tuple(r) for r in stream) == sorted(tuple(r) for r in batch)


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu"])
def test_reports_do_not_depend_on_session_zone(spark, root, zone):
    names = ["hires_by_quarter", "date_parts", "year_filter", "timestamp_encode",
             "decimal_label", "case_when"]
    want = {n: sorted(tuple(r) for r in getattr(ep, n)(spark, root).collect()) for n in names}
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {n: sorted(tuple(r) for r in getattr(ep, n)(spark, root).collect()) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want


def test_empty_report_writes_no_objects(spark, root):
    assert ep.json_records_sink(spark, root, year=1990).count() == 0
    assert ep.quarter_chart_data(spark, root, year=1990).count() == 0


def test_json_records_hold_the_report_in_order(spark, root):
    written = ep.json_records_sink(spark, root).orderBy("position").collect()
    report = ep.hires_by_quarter(spark, root).collect()
    assert [json.loads(r["record"]) for r in written] == [r.asDict() for r in report]
