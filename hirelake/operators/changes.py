"""Row-level changes expressed as joins: next ids, id assignment, upsert, cascading delete.

Spark file tables have no UPDATE, DELETE, MERGE or sequences, so each change computes the new
table state as a DataFrame (anti join plus union), which a writer then stores as a new version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import timestamps as ts
from hirelake.operators.inserts import next_id, number_records
from hirelake.specs import HIRED_EMPLOYEES, SPECS, TableSpec


def next_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and next_id (highest id + 1, or the table's start value)."""
    rows = [next_id(df, SPECS[name].start_id).select(F.lit(name).alias("table_name"), "next_id")
            for name, df in tables.items()]
    return reduce(DataFrame.unionByName, rows)


def assign_ids(records: DataFrame, hires: DataFrame) -> DataFrame:
    """Dense ids for records in (batch arrived_at, batch_id, ordinal) order after the highest
    stored hire id. ``records`` needs batch_id, arrived_at and ordinal."""
    start = next_id(hires, HIRED_EMPLOYEES.start_id).scalar()
    return number_records(records.select("batch_id", "arrived_at", "ordinal"), start) \
        .select("batch_id", "ordinal", "id")


def decode_backup(backup: DataFrame, spec: TableSpec = HIRED_EMPLOYEES) -> DataFrame:
    """Backup rows with their time text decoded to UTC instants (null when it does not decode)."""
    cols = []
    for c, t in spec.columns:
        if t.typeName() == "timestamp":
            cols.append(ts.decode_backup_text(F.col(c).cast("string")).alias(c))
        else:
            cols.append(F.col(c).cast(t).alias(c))
    return backup.select(cols)


def upsert(target: DataFrame, source: DataFrame, key: str = "id") -> DataFrame:
    """Source rows for every source key, plus target rows whose key the source lacks."""
    keys = source.select(F.col(key).alias("_k"))
    kept = target.join(keys, target[key] == keys._k, "left_anti")
    return kept.unionByName(source.select(target.columns))


def append_missing(target: DataFrame, source: DataFrame, key: str = "id") -> DataFrame:
    """The source rows whose key the target does not hold (what an append would add)."""
    keys = target.select(F.col(key).alias("_k"))
    return source.join(keys, source[key] == keys._k, "left_anti").select(target.columns)


def restore_changes(backup: DataFrame, stored: DataFrame) -> DataFrame:
    """Per backup id: insert (not stored), same (equal in every column) or update."""
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in stored.columns])
    joined = backup.join(s, backup.id == s._s_id, "left")
    same = reduce(lambda a, b: a & b, [
        F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in backup.columns if c != "id"])
    action = (F.when(F.col("_s_id").isNull(), F.lit("insert"))
              .when(same, F.lit("same")).otherwise(F.lit("update")))
    return joined.select("id", action.alias("action"))


def changed_rows(stored: DataFrame, backup: DataFrame) -> DataFrame:
    """Per id that differs: ``change`` (added, deleted or changed since the backup) and the row as stored.

    The stored columns are null for a deleted row. Both sides have the same columns, times decoded.
    """
    columns = [c for c in stored.columns if c != "id"]
    old = backup.select(F.col("id").alias("_id"), F.struct(*columns).alias("_old"))
    new = stored.select("id", *columns, F.struct(*columns).alias("_new"))
    joined = new.join(old, F.col("id") == F.col("_id"), "full").where(~F.col("_new").eqNullSafe(F.col("_old")))
    change = F.when(F.col("_id").isNull(), "added").when(F.col("id").isNull(), "deleted").otherwise("changed")
    return joined.select(F.coalesce("id", "_id").alias("id"), change.alias("change"), *columns)


def with_changes(backup: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of ``backup`` after the ``changes`` made since."""
    return delete_keys(backup, changes).unionByName(changes.where("change != 'deleted'").select(*backup.columns))


def remaining_after_delete(hires: DataFrame, department_ids: DataFrame,
                           job_ids: DataFrame) -> DataFrame:
    """Hires whose department and job are not among the deleted ids."""
    d = department_ids.select(F.col("id").alias("_did"))
    j = job_ids.select(F.col("id").alias("_jid"))
    return (hires.join(d, hires.department_id == d._did, "left_anti")
            .join(j, hires.job_id == j._jid, "left_anti"))


def delete_keys(table: DataFrame, ids: DataFrame) -> DataFrame:
    k = ids.select(F.col("id").alias("_k"))
    return table.join(k, table.id == k._k, "left_anti")


def multiples_of(n: int) -> Column:
    """A predicate on ``id``: true for multiples of ``n``."""
    return F.pmod(F.col("id"), F.lit(n)) == 0


# DuckDB SQL for the next free id of each stored table.
NEXT_ID_SQL = """
SELECT 'departments' AS table_name, CAST(coalesce(max(id) + 1, 13) AS BIGINT) AS next_id
FROM departments
UNION ALL
SELECT 'jobs', CAST(coalesce(max(id) + 1, 184) AS BIGINT) FROM jobs
UNION ALL
SELECT 'hired_employees', CAST(coalesce(max(id) + 1, 2000) AS BIGINT) FROM hired_employees
"""
