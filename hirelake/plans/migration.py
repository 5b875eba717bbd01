"""CSV migration: load department, job and hire drops into the store, all tables or none.

Rows with a missing value are set aside as ``null_value`` and written, with their original
line text and the reason, to one reject log per table (headerless CSV, appended to earlier
logs, published even when the load aborts). The remaining rows must pass every check, or the
load aborts and writes no table:

* no line has more fields than the table;
* ids and references spell integers within 64 bits (12.0 is 12); times follow the insert grammar
  widened to 1-6 fraction digits; text is at most 255 code points;
* no id or dimension name is stored already or repeated within its file;
* every reference names a stored row or a row accepted from the parent drop.

The checks are joins and aggregations; only the names of failed checks reach the driver. The
new rows of the three tables become visible together.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions import text as tx
from hirelake.functions import timestamps as ts
from hirelake.functions.evaluation import extend_once
from hirelake.operators.checks import csv_value_problems, value_problems
from hirelake.operators.partitioning import materialize
from hirelake.sources.csv_drops import parse_lines
from hirelake.sources.sinks import write_reject_log
from hirelake.specs import DIMENSION_NAME, SPECS, TABLE_ORDER, TableSpec
from hirelake.store import Store, any_row


@dataclass
class MigrationResult:
    aborted: bool
    failed_checks: list[str]
    outcomes: DataFrame
    summary: DataFrame


def typed_values(spec: TableSpec) -> list:
    """``_typed_<column>``: text converted to the column's type (integers via decimal, UTC)."""
    cols = []
    for c, t in spec.columns:
        if t.typeName() == "long":
            value = tx.integer_text_value(F.col(c)).try_cast("long")
        elif t.typeName() == "timestamp":
            value = ts.parse_iso_instant(F.col(c), wide_fraction=True)
        else:
            value = F.col(c)
        cols.append(value.alias(f"_typed_{c}"))
    return cols


def typed_rows(prepared: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of a prepared drop in the table's columns and types."""
    return prepared.select([F.col(f"_typed_{c}").alias(c) for c in spec.column_names])


def _complete(spec: TableSpec):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.column_names])


def line_counts(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row: all lines, empty lines, complete rows and rows with a missing value."""
    totals = lines.agg(F.count(F.lit(1)).cast("long").alias("lines"),
                       F.count_if(F.col("line") == "").cast("long").alias("empty"))
    split = parsed.agg(F.count_if(F.col("_complete")).cast("long").alias("accepted"),
                       F.count_if(~F.col("_complete")).cast("long").alias("rejected"))
    return totals.select("lines", "empty", split.select("accepted").scalar().alias("accepted"),
                         split.select("rejected").scalar().alias("rejected"))


def migration_checks(parsed: dict[str, DataFrame], store: Store) -> dict[str, DataFrame]:
    """Named DataFrames whose non-emptiness aborts the load."""
    checks: dict[str, DataFrame] = {}
    typed = {}
    for table in TABLE_ORDER:
        spec = SPECS[table]
        p = parsed[table]
        accepted = p.where(F.col("_complete"))
        problems = csv_value_problems(p, spec, problems="_problems")
        checks[f"{table}:values"] = problems
        typed[table] = typed_rows(accepted, spec)
        stored = store.read(table)
        ids = typed[table].select("id")
        checks[f"{table}:repeated_id"] = ids.groupBy("id").count().where("count > 1")
        s_ids = stored.select(F.col("id").alias("_sid"))
        checks[f"{table}:stored_id"] = ids.join(s_ids, ids.id == s_ids._sid, "left_semi")
        if table in DIMENSION_NAME:
            name = DIMENSION_NAME[table]
            names = typed[table].select(name)
            checks[f"{table}:repeated_name"] = names.groupBy(name).count().where("count > 1")
            s_names = stored.select(F.col(name).alias("_sn"))
            checks[f"{table}:stored_name"] = names.join(s_names, names[name] == s_names._sn,
                                                        "left_semi")
    hires = typed["hired_employees"]
    for column, parent in SPECS["hired_employees"].foreign_keys.items():
        known = (store.read(parent).select("id")
                 .unionByName(typed[parent].select("id")).select(F.col("id").alias("_pid")))
        checks[f"hired_employees:{column}_unknown"] = hires.where(F.col(column).isNotNull()).join(
            known, F.col(column) == known._pid, "left_anti")
    return checks


def prepare_drop(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse a drop once: text fields, completeness and value problems, materialised."""
    parsed = parse_lines(lines, spec)
    checked = extend_once(parsed, _complete(spec).alias("_complete"),
                          value_problems(spec).alias("_problems"), *typed_values(spec))
    return materialize(checked)


def migrate_csv(store: Store, drops: dict[str, DataFrame], reject_root: str
                ) -> MigrationResult:
    """Load the drops (``{table: DataFrame(line_no, line)}``) into ``store``, all or nothing."""
    parsed = {t: prepare_drop(drops[t], SPECS[t]) for t in TABLE_ORDER}
    for table in TABLE_ORDER:
        rejected = parsed[table].where(~F.col("_complete")).select(
            "line_no", "line", F.lit("null_value").alias("reason"))
        write_reject_log(rejected, f"{reject_root.rstrip('/')}/{table}")
    found = any_row(migration_checks(parsed, store))
    aborted = bool(found)
    if not aborted:
        store.add({table: typed_rows(parsed[table].where(F.col("_complete")), SPECS[table])
                   for table in TABLE_ORDER})
    outcomes = reduce(DataFrame.unionByName, [
        parsed[t].select(
            F.lit(t).alias("file"), "line_no",
            F.when(~F.col("_complete"), F.lit("null_value"))
            .when(F.lit(aborted), F.lit("aborted")).otherwise(F.lit("loaded")).alias("outcome"))
        for t in TABLE_ORDER])
    summary = reduce(DataFrame.unionByName, [
        line_counts(drops[t], parsed[t]).select(
            F.lit(t).alias("file"), "lines", "empty",
            F.when(F.lit(aborted), F.lit(0)).otherwise(F.col("accepted")).cast("long")
            .alias("loaded"),
            "rejected", F.lit(aborted).alias("aborted"))
        for t in TABLE_ORDER])
    return MigrationResult(aborted, found, outcomes, summary)
