"""Ready-made jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one Parquet file per table (``<root>/<table>.parquet``): the stored tables
``departments``, ``jobs`` and ``hired_employees`` and the inputs ``hire_backup``,
``department_lines``, ``job_lines``, ``hire_lines`` and ``insert_batches``. Jobs that write
(loads, backups, restores, the insert stream) keep their output in a fresh folder under the
session's shared work folder (see :mod:`hirelake.session`) and never write into ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import timestamps as ts
from hirelake.operators import changes as ch
from hirelake.operators import checks as ck
from hirelake.operators import reports as rp
from hirelake.plans import backup as bk
from hirelake.plans import loading as ld
from hirelake.plans import migration as mg
from hirelake.plans import refresh as rf
from hirelake.session import new_run_folder
from hirelake.sources import csv_drops as cd
from hirelake.sources import sinks
from hirelake.sources.batches import json_batch_scan as scan_batches
from hirelake.sources.tables import read_raw, read_stored, table_path
from hirelake.specs import SPECS, TABLE_ORDER, LoadAborted
from hirelake.store import Store

DEFAULT_YEAR = 2021


def _star(spark: SparkSession, root: str):
    return (read_stored(spark, root, "hired_employees"), read_stored(spark, root, "departments"),
            read_stored(spark, root, "jobs"))


# Reports -------------------------------------------------------------------------------------

def hires_by_quarter(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hires of one year per department and job name, counted per UTC quarter."""
    h, d, j = _star(spark, root)
    return rp.hires_by_quarter(h, d, j, year)


def hires_by_quarter_all_years(spark: SparkSession, root: str) -> DataFrame:
    """The quarterly report for every year at once."""
    h, d, j = _star(spark, root)
    return rp.hires_by_quarter_all_years(h, d, j)


def departments_above_average(spark: SparkSession, root: str,
                              year: int = DEFAULT_YEAR) -> DataFrame:
    """Departments whose hires in one year exceed the mean over departments hiring that year."""
    h, d, _ = _star(spark, root)
    return rp.departments_above_average(h, d, year)


def departments_above_average_by_year(spark: SparkSession, root: str) -> DataFrame:
    """For every year, the departments above that year's mean, with the mean."""
    h, d, _ = _star(spark, root)
    return rp.departments_above_average_by_year(h, d)


def quarter_chart_data(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Bar heights of the quarterly chart: hires per quarter and department."""
    return rp.quarter_chart_data(hires_by_quarter(spark, root, year))


def quarter_chart_error_bars(spark: SparkSession, root: str,
                             year: int = DEFAULT_YEAR) -> DataFrame:
    """A 95% interval around each bar of the quarterly chart."""
    return rp.quarter_chart_error_bars(hires_by_quarter(spark, root, year))


def above_average_chart_data(spark: SparkSession, root: str,
                             year: int = DEFAULT_YEAR) -> DataFrame:
    """Bars and mean line of the above-average chart."""
    h, d, _ = _star(spark, root)
    return rp.above_average_chart_data(h, d, year)


def unpivot(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The quarterly report with one row per quarter."""
    return rp.unpivot_quarters(hires_by_quarter(spark, root, year))


def group_sum(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hires per quarter and job title, summed over departments."""
    return rp.job_quarter_sums(hires_by_quarter(spark, root, year))


def conditional_count_pivot(spark: SparkSession, root: str,
                            year: int = DEFAULT_YEAR) -> DataFrame:
    """Hires per department id and job id, counted per quarter, references unresolved."""
    return rp.conditional_count_pivot(read_stored(spark, root, "hired_employees"), year)


def group_count(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hires of one year per department."""
    h, d, _ = _star(spark, root)
    return rp.group_count(h, d, year)


def mean_of_group_counts(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The mean of one year's per-department hire counts."""
    h, d, _ = _star(spark, root)
    return rp.mean_of_group_counts(h, d, year)


def decimal_label(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the mean hires per hiring department and its two-decimal label."""
    h, d, _ = _star(spark, root)
    return rp.decimal_label_by_year(h, d)


def threshold_join(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Jobs whose hires in one year exceed the mean over jobs that hired that year."""
    h, _, j = _star(spark, root)
    return rp.jobs_above_average(h, j, year)


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    """UTC calendar year and quarter of each stored hire."""
    return rp.date_parts(read_stored(spark, root, "hired_employees"))


def case_when(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per hire, a 1 in the quarter column of the chosen year it falls in, null elsewhere."""
    return rp.quarter_flags(read_stored(spark, root, "hired_employees"), year)


def year_filter(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The stored hires of one UTC calendar year."""
    return rp.year_filter(read_stored(spark, root, "hired_employees"), year)


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Each stored hire with its department and job names."""
    h, d, j = _star(spark, root)
    return rp.star_join(h, d, j)


def sort_by_names(spark: SparkSession, root: str) -> DataFrame:
    """Joined hires sorted by department name, then job title, with their position."""
    h, d, j = _star(spark, root)
    return rp.sort_by_names(h, d, j)


def sort_by_count_desc(spark: SparkSession, root: str) -> DataFrame:
    """Departments ranked by total hires over all years."""
    h, d, _ = _star(spark, root)
    return rp.sort_by_count_desc(h, d)


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole stored hires table in declared column order and types."""
    return read_stored(spark, root, "hired_employees")


# Stores, backups and changes ---------------------------------------------------------------

def open_store(spark: SparkSession, root: str, label: str) -> Store:
    """A fresh store seeded with the stored tables under ``root``; writes go to a new folder."""
    folder = new_run_folder(spark, label)
    return Store(spark, f"{folder}/store", {t: table_path(root, t) for t in TABLE_ORDER})


def _beside(store: Store, name: str) -> str:
    """A folder next to the store's own, in the same run folder."""
    return f"{store.folder.rsplit('/', 1)[0]}/{name}"


def _hire_backup(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "hire_backup").select(*SPECS["hired_employees"].column_names)


def next_id(spark: SparkSession, root: str) -> DataFrame:
    """The next free id of each stored table."""
    return ch.next_ids({t: read_stored(spark, root, t) for t in TABLE_ORDER})


def timestamp_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each stored hire time as backup text, in the valid and in the legacy form."""
    h = read_stored(spark, root, "hired_employees")
    return h.select("id", ts.encode_backup_text(F.col("hire_datetime")).alias("text"),
                    ts.encode_backup_text(F.col("hire_datetime"), legacy=True).alias("legacy"))


def timestamp_decode(spark: SparkSession, root: str) -> DataFrame:
    """Backup time text decoded back to UTC instants."""
    b = _hire_backup(spark, root)
    return b.select("id", ts.decode_backup_text(F.col("hire_datetime")).alias("hire_datetime"))


def normalize_backup_text(spark: SparkSession, root: str) -> DataFrame:
    """Backup rows with legacy time text rewritten to valid UTC text ending in Z."""
    b = _hire_backup(spark, root)
    return b.select("id", "name", ts.encode_backup_text(
        ts.decode_backup_text(F.col("hire_datetime"))).alias("hire_datetime"),
        "department_id", "job_id")


def upsert(spark: SparkSession, root: str) -> DataFrame:
    """The stored hires merged with the backed-up hires by id."""
    stored = read_stored(spark, root, "hired_employees")
    return ch.upsert(stored, ch.decode_backup(_hire_backup(spark, root)))


def restore_changes(spark: SparkSession, root: str) -> DataFrame:
    """What a restore of the hires backup would do to each backed-up id."""
    stored = read_stored(spark, root, "hired_employees")
    return ch.restore_changes(ch.decode_backup(_hire_backup(spark, root)), stored)


def restore_table(spark: SparkSession, root: str) -> DataFrame:
    """Restore the hires from their backup into a fresh store; no rows if the restore aborts."""
    store = open_store(spark, root, "restore")
    try:
        restored = bk.restore_tables(store, {"hired_employees": _hire_backup(spark, root)})
    except LoadAborted:
        return spark.createDataFrame([], SPECS["hired_employees"].schema)
    return restored["hired_employees"]


def table_append(spark: SparkSession, root: str) -> DataFrame:
    """The stored hires plus the backed-up hires whose ids are no longer stored."""
    store = open_store(spark, root, "append")
    return bk.append_from_backup(store, _hire_backup(spark, root))


def cascade_delete(spark: SparkSession, root: str, department_every: int = 5,
                   job_every: int = 50) -> DataFrame:
    """Delete departments with id a multiple of 5 and jobs a multiple of 50, with their hires."""
    store = open_store(spark, root, "cascade")
    return bk.cascade_delete(store, ch.multiples_of(department_every),
                             ch.multiples_of(job_every))


def backup_tables(spark: SparkSession, root: str) -> DataFrame:
    """Avro backups of each non-empty stored table, with the status of each."""
    folder = new_run_folder(spark, "backup")
    tables = {t: read_stored(spark, root, t) for t in TABLE_ORDER}
    return bk.backup_tables(spark, tables, f"{folder}/backups")


def incremental_backup(spark: SparkSession, root: str) -> DataFrame:
    """What changed in the stored hires since their last full backup, written beside it.

    The store is then restored from the full backup and the changes.
    """
    store = open_store(spark, root, "incremental")
    backup = _hire_backup(spark, root)
    changes = bk.backup_changes(spark, store.read("hired_employees"), backup, _beside(store, "backups"))
    bk.restore_with_changes(store, backup, changes)
    return changes


def merge_twin_names(spark: SparkSession, root: str) -> DataFrame:
    """Departments and jobs of nearly the same name merged; each row with the one that stays."""
    return bk.merge_twin_names(open_store(spark, root, "twins"))


def avro_write(spark: SparkSession, root: str) -> DataFrame:
    """The stored hires written as an Avro backup and read back with the embedded schema."""
    folder = new_run_folder(spark, "avro")
    bk.write_backup(spark, read_stored(spark, root, "hired_employees"), "hired_employees",
                    f"{folder}/backups")
    return bk.read_backup(spark, f"{folder}/backups", "hired_employees")


# CSV drops ---------------------------------------------------------------------------------

def _drops(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"departments": read_raw(spark, root, "department_lines"),
            "jobs": read_raw(spark, root, "job_lines"),
            "hired_employees": read_raw(spark, root, "hire_lines")}


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """The hire CSV drop as text fields, missing values as nulls."""
    return cd.csv_scan(read_raw(spark, root, "hire_lines"), SPECS["hired_employees"])


def null_row_split(spark: SparkSession, root: str) -> DataFrame:
    """Each non-empty hire line, accepted when no field is missing."""
    spec = SPECS["hired_employees"]
    return ck.null_row_split(cd.parse_lines(read_raw(spark, root, "hire_lines"), spec), spec)


def csv_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Hire CSV values that would abort a load."""
    spec = SPECS["hired_employees"]
    return ck.csv_value_problems(cd.parse_lines(read_raw(spark, root, "hire_lines"), spec), spec)


def reject_sink(spark: SparkSession, root: str) -> DataFrame:
    """The rejected hire lines written to the hires reject log, read back."""
    spec = SPECS["hired_employees"]
    parsed = cd.parse_lines(read_raw(spark, root, "hire_lines"), spec)
    split = ck.null_row_split(parsed, spec).where(~F.col("accepted"))
    rejected = parsed.join(split, "line_no").select("line_no", "line", "reason")
    path = f"{new_run_folder(spark, 'rejects')}/hired_employees"
    sinks.write_reject_log(rejected, path)
    return sinks.read_reject_log(spark, path)


def migrate_csv(spark: SparkSession, root: str) -> DataFrame:
    """Load the three CSV drops into a fresh store: outcome per non-empty line."""
    store = open_store(spark, root, "migrate")
    return mg.migrate_csv(store, _drops(spark, root), _beside(store, "rejects")).outcomes


def migrate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of a CSV load per file."""
    store = open_store(spark, root, "migrate")
    return mg.migrate_csv(store, _drops(spark, root), _beside(store, "rejects")).summary


def refresh_store(spark: SparkSession, root: str) -> DataFrame:
    """The hires of a fresh store after loading the CSV drops and applying the insert log."""
    store = open_store(spark, root, "refresh")
    return rf.refresh_store(store, _drops(spark, root), _batches(spark, root),
                            _beside(store, "rejects"))


def double_entered_hires(spark: SparkSession, root: str) -> DataFrame:
    """Hires of the refreshed store that repeat an entry with a lower id."""
    return rf.double_entries(refresh_store(spark, root))


# JSON insert log ---------------------------------------------------------------------------

def _batches(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "insert_batches")


def json_batch_scan(spark: SparkSession, root: str) -> DataFrame:
    """One ordered row per record of every valid logged envelope."""
    return scan_batches(_batches(spark, root)).select("batch_id", "table_name", "ordinal",
                                                      "record")


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Insert records reduced to their table's insertable keys."""
    return ck.project_columns(scan_batches(_batches(spark, root)))


def required_keys_split(spark: SparkSession, root: str) -> DataFrame:
    """Insert records split by whether they hold every required key."""
    return ck.required_keys_split(scan_batches(_batches(spark, root)))


def timestamp_split(spark: SparkSession, root: str) -> DataFrame:
    """Hire record times parsed to UTC instants, with a status."""
    return ck.timestamp_split(scan_batches(_batches(spark, root)))


def foreign_key_split(spark: SparkSession, root: str) -> DataFrame:
    """Hire record references checked against the stored dimensions."""
    return ck.foreign_key_split(scan_batches(_batches(spark, root)),
                                read_stored(spark, root, "departments"),
                                read_stored(spark, root, "jobs"))


def column_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Insert record values breaking their column's type, length or time grammar."""
    return ck.column_constraint_check(scan_batches(_batches(spark, root)))


def unique_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Dimension names in insert batches that repeat or are already stored."""
    return ck.unique_key_check(scan_batches(_batches(spark, root)),
                               read_stored(spark, root, "departments"),
                               read_stored(spark, root, "jobs"))


def redelivered_batches(spark: SparkSession, root: str) -> DataFrame:
    """Insert batches delivered more than once."""
    from hirelake.sources.batches import redeliveries
    return redeliveries(_batches(spark, root))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dense consecutive ids for logged hire records in log order."""
    records = scan_batches(_batches(spark, root)).where(F.col("table_name") == "hired_employees")
    return ch.assign_ids(records, read_stored(spark, root, "hired_employees"))


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per logged batch judged alone: records read, inserted, rejected and flags."""
    return ld.load_summary(_batches(spark, root), read_stored(spark, root, "departments"),
                           read_stored(spark, root, "jobs"))


def failed_records(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records of every logged batch, as received, with the reason."""
    return ld.failed_records(_batches(spark, root), read_stored(spark, root, "departments"),
                             read_stored(spark, root, "jobs"))


def reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Counts of rejected records per table and reason, plus aborted batches."""
    return ld.reject_reasons(_batches(spark, root), read_stored(spark, root, "departments"),
                             read_stored(spark, root, "jobs"))


def insert_all_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every logged batch applied once, in arrival order, into a fresh store."""
    store = open_store(spark, root, "inserts")
    return ld.outcome_view(ld.apply_batches(store, _batches(spark, root)))


def recover_aborted_batches(spark: SparkSession, root: str) -> DataFrame:
    """The whole log applied, then the good records of the batches that aborted over bad ones."""
    store = open_store(spark, root, "recovery")
    ld.apply_batches(store, _batches(spark, root))
    return ld.outcome_view(ld.recover_aborted(store, _batches(spark, root)))


def insert_records(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """One logged batch (by default the first to arrive) applied to a fresh store."""
    store = open_store(spark, root, "insert")
    return ld.insert_batch(store, _batches(spark, root), batch_id).rows


def json_records_sink(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The quarterly report written as JSON lines in report order and read back."""
    path = f"{new_run_folder(spark, 'report-json')}/hires_by_quarter"
    sinks.write_json_lines(hires_by_quarter(spark, root, year), path)
    return sinks.read_json_lines(spark, path)


# Insert stream -----------------------------------------------------------------------------

def _run_stream(spark: SparkSession, root: str, history_year: int | None = None):
    from hirelake.streaming.inserts import InsertStream
    store = open_store(spark, root, "stream")
    stream = InsertStream(spark, store, _beside(store, "checkpoint"), history_year)
    stream.run(table_path(root, "insert_batches"))
    return stream


def continuous_insert(spark: SparkSession, root: str) -> DataFrame:
    """The insert log read as a stream and applied batch by batch; outcome per record."""
    return _run_stream(spark, root).outcomes()


def applied_batch_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One summary per insert batch as it was applied, in arrival order, to a fresh store."""
    store = open_store(spark, root, "summaries")
    ld.apply_batches(store, _batches(spark, root))
    return store.summaries()


def hiring_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per department and quarter: hires, running total and changes on earlier quarters."""
    hires, departments, _ = _star(spark, root)
    return rp.hiring_trend(hires, departments)


def quarter_report_after_each_batch(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The rows of the quarterly report that each insert batch changed, as they stood after it."""
    return _run_stream(spark, root, year).history().drop("part")


def stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The reject output of the insert stream."""
    return _run_stream(spark, root).rejects()


def streaming_hires_by_quarter(spark: SparkSession, root: str,
                               year: int = DEFAULT_YEAR) -> DataFrame:
    """The quarterly report kept current while the insert stream applies batches."""
    return _run_stream(spark, root).report(year)

