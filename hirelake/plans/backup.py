"""Backup to Avro, restore by upsert, append from a backup and cascading deletes.

A backup of a table lives in ``<backup_root>/<table>_backup.avro``, a folder with one partition for
each backup made; the newest one counts. It appears only once all of its files are written. An empty
table is skipped and its older backup stays current.

Restores and deletes write the new state of the tables beside the old one (:mod:`hirelake.store`).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import text as tx
from hirelake.functions import timestamps as ts
from hirelake.operators import changes as ch
from hirelake.operators import twin_names as tn
from hirelake.sources import avro
from hirelake.specs import DIMENSION_NAME, SPECS, TABLE_ORDER, LoadAborted, spec_for
from hirelake.store import Store, any_row, newest_part, next_part, write_part

BACKUP_RESULT_SCHEMA = "table_name string, status string, rows bigint"


def backup_folder(backup_root: str, table: str) -> str:
    return f"{backup_root.rstrip('/')}/{table}_backup.avro"


def write_backup(spark: SparkSession, df: DataFrame, table: str, backup_root: str,
                 legacy: bool = False) -> int:
    """Write a full backup of ``df``; returns the rows written (0 and no write when empty)."""
    spec = spec_for(table)
    if df.isEmpty():
        return 0
    obs = Observation(f"backup_{table}")
    rows = avro.backup_rows(df, spec, legacy).observe(obs, F.count(F.lit(1)).alias("rows"))
    folder = backup_folder(backup_root, table)
    write_part(rows, folder, next_part(spark, folder), avro.avro_format(spark), **avro.writer_options(spec))
    return int(obs.get["rows"])


def backup_tables(spark: SparkSession, tables: dict[str, DataFrame], backup_root: str,
                  legacy: bool = False) -> DataFrame:
    """Back up each non-empty table; one row per table: table_name, status, rows."""
    results = []
    for table in TABLE_ORDER:
        if table not in tables:
            continue
        n = write_backup(spark, tables[table], table, backup_root, legacy)
        results.append((table, "written" if n else "skipped", n))
    return spark.createDataFrame(results, BACKUP_RESULT_SCHEMA)


def read_backup(spark: SparkSession, backup_root: str, table: str) -> DataFrame | None:
    """The current backup of ``table`` read with its embedded schema, or None if there is none."""
    folder = backup_folder(backup_root, table)
    name = newest_part(spark, folder)
    return avro.read_avro(spark, f"{folder}/part={name}") if name else None


def _violations(final: DataFrame, backup: DataFrame, table: str, store: Store) -> dict[str, DataFrame]:
    spec = spec_for(table)
    checks = {}
    dup_ids = backup.groupBy("id").count().where("count > 1")
    checks["repeated_id"] = dup_ids
    for column, limit in spec.max_length.items():
        checks[f"{column}_too_long"] = final.where(tx.code_points(F.col(column)) > limit)
    for column, t in spec.columns:
        if t.typeName() == "timestamp":
            checks[f"{column}_not_decoded"] = backup.where(F.col(column).isNull())
    for column, parent in spec.foreign_keys.items():
        ids = store.read(parent).select(F.col("id").alias("_p"))
        checks[f"{column}_unknown"] = final.join(ids, final[column] == ids._p, "left_anti")
    for column in spec.unique:
        checks[f"{column}_not_unique"] = final.groupBy(column).count().where("count > 1")
    return checks


def _refuse(checks: dict[str, DataFrame]) -> None:
    found = any_row(checks)
    if found:
        raise LoadAborted("restore refused: " + ", ".join(found), {"checks": found})


def restore_from_rows(store: Store, table: str, backup: DataFrame | None) -> DataFrame:
    """Upsert ``backup`` rows (as a backup holds them) into ``table`` and store the new state.

    Raises LoadAborted, leaving the table as it was, when the backup repeats an id or holds time text that
    does not decode, or the final state has an over-long name, a unique name twice or a
    reference to a missing parent. A missing or empty backup leaves the table unchanged.
    """
    spec = spec_for(table)
    stored = store.read(table)
    if backup is None or backup.isEmpty():
        return stored
    decoded = ch.decode_backup(backup, spec)
    store.replace({table: ch.upsert(stored, decoded)},
                  lambda written: _refuse(_violations(written[table], decoded, table, store)))
    return store.read(table)


def restore_tables(store: Store, backups: dict[str, DataFrame | None]) -> dict[str, DataFrame]:
    """Restore departments and jobs before hires, so references check against restored parents."""
    return {t: restore_from_rows(store, t, backups.get(t)) for t in TABLE_ORDER}


def restore_from_backup(store: Store, backup_root: str, table: str) -> DataFrame:
    """Restore one table from its current Avro backup under ``backup_root``."""
    return restore_from_rows(store, table, read_backup(store.spark, backup_root, table))


def restore_all(store: Store, backup_root: str, hires: DataFrame) -> DataFrame:
    """Restore the dimensions from their Avro backups, then the hires from backup rows.

    If the hires fail a check they stay as they are, and the dimensions stay restored. Returns the
    rows of all tables: table_name, id, name, and the columns that only hires have.
    """
    for table in ("departments", "jobs"):
        restore_from_backup(store, backup_root, table)
    try:
        restore_from_rows(store, "hired_employees", hires)
    except LoadAborted as refused:
        logging.getLogger(__name__).warning("hires stay unrestored: %s", refused)
    tables = {t: df.withColumn("table_name", F.lit(t)) for t, df in store.read_all().items()}
    renamed = [tables[t].withColumnRenamed(DIMENSION_NAME.get(t, "name"), "name") for t in TABLE_ORDER]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), renamed).select(
        "table_name", *SPECS["hired_employees"].column_names)


def append_from_backup(store: Store, backup: DataFrame) -> DataFrame:
    """Append the backed-up hires whose ids are no longer stored; stored rows stay as they are."""
    stored = store.read("hired_employees")
    store.add({"hired_employees": ch.append_missing(stored, ch.decode_backup(backup, SPECS["hired_employees"]))})
    return store.read("hired_employees")


def cascade_delete(store: Store, departments: Column | None = None,
                   jobs: Column | None = None) -> DataFrame:
    """Delete the departments and jobs matching the predicates, and every hire referring to one.

    The three tables change together, so no state ever holds an orphan. Returns the hires left.
    """
    tables = store.read_all()
    none = F.lit(False)
    gone_d = tables["departments"].where(none if departments is None else departments).select("id")
    gone_j = tables["jobs"].where(none if jobs is None else jobs).select("id")
    store.replace({"departments": ch.delete_keys(tables["departments"], gone_d), "jobs": ch.delete_keys(tables["jobs"], gone_j),
                   "hired_employees": ch.remaining_after_delete(tables["hired_employees"], gone_d, gone_j)})
    return store.read("hired_employees")


def backup_changes(spark: SparkSession, stored: DataFrame, backup: DataFrame, backup_root: str,
                   table: str = "hired_employees") -> DataFrame:
    """Write how ``stored`` differs from its last full ``backup`` as Avro, and return that as written.

    The full backup stays as it is; its changes lie beside it in ``<table>_changes.avro``.
    """
    spec = spec_for(table)
    changes = ch.changed_rows(stored, ch.decode_backup(backup, spec))
    times = [c for c, t in spec.columns if t.typeName() == "timestamp"]
    texts = changes.withColumns({c: ts.encode_backup_text(F.col(c)) for c in times})
    folder = f"{backup_root.rstrip('/')}/{table}_changes.avro"
    part = next_part(spark, folder)
    write_part(texts, folder, part, avro.avro_format(spark), **avro.change_writer_options(spec))
    written = avro.read_avro(spark, f"{folder}/part={part}")
    return written.withColumns({c: ts.decode_backup_text(F.col(c)) for c in times})


def restore_with_changes(store: Store, backup: DataFrame, changes: DataFrame, table: str = "hired_employees") -> DataFrame:
    """Make the full ``backup`` with the ``changes`` since then the new state of ``table``."""
    store.replace({table: ch.with_changes(ch.decode_backup(backup, spec_for(table)), changes)})
    return store.read(table)


def merge_twin_names(store: Store) -> DataFrame:
    """Merge departments and jobs whose names differ only in case, white space or accent encoding.

    Of twins the row with the lowest id stays, and the hires of the others refer to it from then on.
    The three tables change together. Returns ``table_name, id, name, kept_id`` and ``hires`` (those
    that referred to the row) for every row before the merge.
    """
    tables = store.read_all()
    kept = tn.kept_rows({t: tables[t] for t in DIMENSION_NAME})
    merged = {t: ch.delete_keys(tables[t], kept.where((F.col("table_name") == t) & (F.col("id") != F.col("kept_id"))))
              for t in DIMENSION_NAME}
    store.replace({**merged, "hired_employees": tn.merged_hires(tables["hired_employees"], kept)})
    return tn.referring_hires(tables["hired_employees"], kept)
