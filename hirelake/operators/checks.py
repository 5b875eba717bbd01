"""Validation operators: splits return accepted/rejected tags, checks return violations.

CSV checks run on parsed drops (see :mod:`hirelake.sources.csv_drops`); JSON checks run on
insert records (see :mod:`hirelake.sources.batches`). Every check is a projection, sometimes
with a join against stored ids or names; none collects data to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import records as rc
from hirelake.functions import text as tx
from hirelake.functions import timestamps as ts
from hirelake.functions.evaluation import extend_once
from hirelake.operators.inserts import REQUIRED_KEYS, stored_dimension_names
from hirelake.specs import DIMENSION_NAME, NAME_LIMIT, SPECS, TableSpec

# CSV ---------------------------------------------------------------------------------------


def _complete(spec: TableSpec) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.column_names])


def null_row_split(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """line_no, accepted (no missing field) and reason ('null_value' when rejected)."""
    ok = _complete(spec)
    return parsed.select("line_no", ok.alias("accepted"),
                         F.when(~ok, F.lit("null_value")).alias("reason"))


def value_problems(spec: TableSpec) -> Column:
    """Array of (column_name, problem) for one parsed row's values that would abort a load.

    Integer columns must spell an integer (12.0 is 12) within 64 bits; times must follow the
    insert grammar widened to 1-6 fraction digits; text must be at most 255 code points.
    """
    checks = []
    for column, dtype in spec.columns:
        value = F.col(column)
        if dtype.typeName() == "long":
            problem = tx.integer_text_problem(value)
        elif dtype.typeName() == "timestamp":
            problem = F.when(~ts.is_iso_instant(value, wide_fraction=True), F.lit("bad_timestamp"))
        else:
            limit = spec.max_length.get(column, NAME_LIMIT)
            problem = F.when(tx.code_points(value) > limit, F.lit("too_long"))
        checks.append(F.struct(F.lit(column).alias("column_name"), problem.alias("problem")))
    return F.filter(F.array(*checks), lambda c: c["problem"].isNotNull())


def csv_value_problems(parsed: DataFrame, spec: TableSpec, problems: str | None = None
                       ) -> DataFrame:
    """(line_no, column_name, problem) for complete lines' values that would abort a load, and
    one row with column_name null and problem too_many_fields per line with extra fields.

    ``problems`` names a column already holding :func:`value_problems` of each row.
    """
    width = len(spec.column_names)
    clean = parsed.where(_complete(spec) & (F.col("field_count") <= width))
    found = F.col(problems) if problems else value_problems(spec)
    per_value = (clean.select("line_no", F.explode(found).alias("_c"))
                 .select("line_no", "_c.column_name", "_c.problem"))
    too_many = parsed.where(F.col("field_count") > width).select(
        "line_no", F.lit(None).cast("string").alias("column_name"),
        F.lit("too_many_fields").alias("problem"))
    return per_value.unionByName(too_many)


# JSON records ------------------------------------------------------------------------------


def records_of_known_tables(records: DataFrame) -> DataFrame:
    return records.where(F.col("table_name").isin(*SPECS))


def required_keys_split(records: DataFrame) -> DataFrame:
    """batch_id, ordinal, accepted (every required key present) and reason."""
    known = records_of_known_tables(records)
    r = F.col("record")
    present = {t: reduce(lambda a, b: a & b, [rc.has_key(r, k) for k in keys])
               for t, keys in REQUIRED_KEYS.items()}
    accepted = F.coalesce(*[F.when(F.col("table_name") == t, p) for t, p in present.items()])
    return known.select("batch_id", "ordinal", accepted.alias("accepted"),
                        F.when(~accepted, F.lit("missing_field")).alias("reason"))


def timestamp_split(records: DataFrame) -> DataFrame:
    """Hire records with a hire_datetime key: status ok, bad_timestamp or not_text."""
    hires = rc.with_fields(records.where(F.col("table_name") == "hired_employees"),
                           ["hire_datetime"])
    value = rc.Field("hire_datetime")
    parsed = extend_once(hires.where(value.present),
                         ts.parse_iso_instant(value.text).alias("_instant"))
    status = (F.when(~value.is_text, F.lit("not_text"))
              .when(F.col("_instant").isNull(), F.lit("bad_timestamp")).otherwise(F.lit("ok")))
    return parsed.select("batch_id", "ordinal", status.alias("status"),
                         F.col("_instant").alias("hire_datetime"))


def foreign_key_split(records: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hire records holding both reference keys: ok flags per reference and a reason.

    A reference is ok when it is a JSON integer equal to a stored id. The reason is
    not_integer when either value is text, a fraction, a boolean or beyond 64 bits, else
    unknown_reference when either is null or unknown, else null.
    """
    r = F.col("record")
    dep, job = rc.field(r, "department_id"), rc.field(r, "job_id")
    hires = records.where((F.col("table_name") == "hired_employees")
                          & dep.isNotNull() & job.isNotNull())
    staged = hires.select(
        "batch_id", "ordinal",
        rc.as_long(dep).alias("_dep"), rc.as_long(job).alias("_job"),
        (~rc.is_integer(dep) & ~rc.is_json_null(dep)).alias("_dep_bad"),
        (~rc.is_integer(job) & ~rc.is_json_null(job)).alias("_job_bad"))
    d = departments.select(F.col("id").alias("_did"))
    j = jobs.select(F.col("id").alias("_jid"))
    looked = (staged.join(d, staged._dep == d._did, "left")
              .join(j, F.col("_job") == j._jid, "left"))
    dep_ok = F.col("_did").isNotNull()
    job_ok = F.col("_jid").isNotNull()
    reason = (F.when(F.col("_dep_bad") | F.col("_job_bad"), F.lit("not_integer"))
              .when(~dep_ok | ~job_ok, F.lit("unknown_reference")))
    return looked.select("batch_id", "ordinal", dep_ok.alias("department_ok"),
                         job_ok.alias("job_ok"), reason.alias("reason"))


def _integer_problem(value: Column) -> Column:
    """null, not_integer or out_of_range for a JSON value meant to be a 64-bit integer.

    Integer literals within 64 bits parse as integer types. A zero-scale decimal inside the
    64-bit range can only come from a fraction such as 12.0; outside it, from a longer
    integer literal. Literals of more than 38 digits parse as doubles.
    """
    kind = rc.json_type(value)
    as_dec = F.try_variant_get(value, "$", "decimal(38,0)")
    in_range = (as_dec >= F.lit(tx.LONG_MIN).cast("decimal(38,0)")) & (
        as_dec <= F.lit(tx.LONG_MAX).cast("decimal(38,0)"))
    return (F.when(rc.is_json_null(value), F.lit("null"))
            .when(rc.is_integer(value), F.lit(None))
            .when(kind.rlike(r"^DECIMAL\(\d+,0\)$") & as_dec.isNotNull() & ~in_range,
                  F.lit("out_of_range"))
            .when((kind == "DOUBLE") & (F.abs(F.try_variant_get(value, "$", "double")) >= 1e38),
                  F.lit("out_of_range"))
            .otherwise(F.lit("not_integer")))


def _text_problem(value: Column, limit: int) -> Column:
    return (F.when(rc.is_json_null(value), F.lit("null"))
            .when(~rc.is_text(value), F.lit("not_text"))
            .when(tx.code_points(rc.as_text(value)) > limit, F.lit("too_long")))


def _time_problem(value: Column) -> Column:
    return (F.when(rc.is_json_null(value), F.lit("null"))
            .when(~rc.is_text(value), F.lit("not_text"))
            .when(ts.parse_iso_instant(rc.as_text(value)).isNull(), F.lit("bad_timestamp")))


def column_constraint_check(records: DataFrame) -> DataFrame:
    """(batch_id, ordinal, column_name, problem) for present insertable values that break
    their column's declared type, length or time grammar. Absent and extra keys give nothing."""
    known = records_of_known_tables(records)
    r = F.col("record")
    by_table = []
    for table, spec in SPECS.items():
        checks = []
        for column in spec.insertable:
            value = rc.field(r, column)
            dtype = spec.type_of(column).typeName()
            if dtype == "long":
                problem = _integer_problem(value)
            elif dtype == "timestamp":
                problem = _time_problem(value)
            else:
                problem = _text_problem(value, spec.max_length.get(column, NAME_LIMIT))
            checks.append(F.struct(F.lit(column).alias("column_name"),
                                   F.when(value.isNotNull(), problem).alias("problem")))
        by_table.append(F.when(F.col("table_name") == table, F.array(*checks)))
    return (known.select("batch_id", "ordinal", F.explode(F.coalesce(*by_table)).alias("_c"))
            .select("batch_id", "ordinal", "_c.column_name", "_c.problem")
            .where(F.col("problem").isNotNull()))


def unique_key_check(records: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Dimension names that repeat within a batch or are already stored (exact comparison)."""
    value = F.coalesce(*[F.when(F.col("table_name") == table, rc.field(F.col("record"), key))
                         for table, key in DIMENSION_NAME.items()])
    named = records.where(F.col("table_name").isin(*DIMENSION_NAME)).select(
        "batch_id", "table_name", rc.as_text(value).alias("value")).where(F.col("value").isNotNull())
    counts = named.groupBy("batch_id", "table_name", "value").agg(
        F.count(F.lit(1)).alias("occurrences"))
    stored = stored_dimension_names(departments, jobs).distinct().select(
        "table_name", F.col("name").alias("value"), F.lit(True).alias("_stored"))
    return (counts.join(stored, ["table_name", "value"], "left")
            .select("batch_id", "table_name", "value", "occurrences",
                    F.col("_stored").isNotNull().alias("stored"))
            .where((F.col("occurrences") > 1) | F.col("stored")))


def project_columns(records: DataFrame) -> DataFrame:
    """Each record reduced to its table's insertable keys, values unchanged."""
    known = records_of_known_tables(records)
    reduced = F.coalesce(*[
        F.when(F.col("table_name") == t, rc.reduce_to_keys(F.col("record"), s.insertable))
        for t, s in SPECS.items()])
    return known.select("batch_id", "ordinal", reduced.alias("record"))

