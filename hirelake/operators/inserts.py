"""Evaluating JSON insert batches against the stored tables.

Each record of a batch meets the checks in a fixed order and the first failure is its outcome:

* ``missing_field``: a required key is absent (a key holding JSON null is present);
* ``bad_timestamp`` (hires): the time text fails the ISO-8601 grammar or names no real instant;
* ``unknown_reference`` (hires): a department or job id is JSON null or not stored.

Some faults abort the whole batch instead, so that nothing of it is written: a time that is not
text on a record reaching the time check; a reference that is not a JSON integer on a record
reaching the reference check; and, on a record passing every check, a name that is not text or
is longer than 255 code points, or (dimensions) a name already stored or repeated in the batch.

All of this is one projection plus joins against the dimension ids and names, then a
``groupBy(batch_id)`` for the verdict; partial aggregation keeps a batch of thousands of
records from landing on one task before the shuffle.

Applying many batches in order (each against the store the earlier ones left) is expressed the
same way. Hires never change what later batches may do except through ids, which are prefix
sums (see :mod:`hirelake.operators.ordering`). Dimension batches interact through names
(see :mod:`hirelake.operators.name_conflicts`).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions import records as rc
from hirelake.functions import timestamps as ts
from hirelake.functions.evaluation import evaluate_once, extend_once
from hirelake.operators.name_conflicts import settle_names
from hirelake.operators.ordering import global_position
from hirelake.operators.partitioning import materialize, spread_rows, stored
from hirelake.specs import DIMENSION_NAME, NAME_LIMIT, SPECS

HIRE_KEYS = ("name", "hire_datetime", "department_id", "job_id")
REJECT_REASONS = ("missing_field", "bad_timestamp", "unknown_reference")
REQUIRED_KEYS = {
    "hired_employees": list(HIRE_KEYS),
    "departments": ["department"],
    "jobs": ["job"],
}

def batch_order(prefix: str = "") -> Column:
    """Order of application: earliest delivery time, then batch_id."""
    return F.struct(F.col(f"{prefix}arrived_at").alias("arrived_at"),
                    F.col(f"{prefix}batch_id").alias("batch_id"))


def _all(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols)


def dimension_availability(dim: DataFrame, available_from: Column | None = None) -> DataFrame:
    """(id, _avail): when a dimension id may be referenced; null means stored from the start."""
    avail = available_from if available_from is not None else F.lit(None).cast(
        "struct<arrived_at:timestamp,batch_id:bigint>")
    return dim.select(F.col("id").cast("long").alias("id"), avail.alias("_avail"))


def _lookup(records: DataFrame, ids: DataFrame, ref: str, tag: str) -> DataFrame:
    d = ids.select(F.col("id").alias(f"_{tag}_id"), F.col("_avail").alias(f"_{tag}_avail"))
    cond = (F.col(ref) == F.col(f"_{tag}_id")) & (
        F.col(f"_{tag}_avail").isNull() | (F.col(f"_{tag}_avail") < batch_order()))
    return records.join(d, cond, "left").withColumn(
        f"_{tag}_ok", F.col(f"_{tag}_id").isNotNull()).drop(f"_{tag}_id", f"_{tag}_avail")


def parse_hires(records: DataFrame) -> DataFrame:
    """The fields of each hire record, and what their JSON types say about them."""
    fields = rc.with_fields(records, list(HIRE_KEYS))
    name, when_ = rc.Field("name"), rc.Field("hire_datetime")
    dep, job = rc.Field("department_id"), rc.Field("job_id")
    return evaluate_once(
        fields, "batch_id", "table_name", "arrived_at", "ordinal", "record",
        (~_all([rc.Field(k).present for k in HIRE_KEYS])).alias("_missing"),
        when_.is_text.alias("_time_text"),
        ts.parse_iso_instant(when_.text).alias("hire_instant"),
        dep.long.alias("department_ref"),
        job.long.alias("job_ref"),
        (~dep.is_integer & ~dep.is_null).alias("_dep_bad"),
        (~job.is_integer & ~job.is_null).alias("_job_bad"),
        name.text.alias("name_text"),
        name.is_text.alias("_name_text"))


def judge_hires(parsed: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Outcome and abort cause of each parsed hire record.

    ``departments`` and ``jobs`` come from :func:`dimension_availability`. A reference resolves
    when the id exists and was available before the record's batch.
    """
    looked = _lookup(_lookup(parsed, departments, "department_ref", "dep"), jobs, "job_ref", "job")
    missing = F.col("_missing")
    reach_time = ~missing
    time_abort = reach_time & ~F.col("_time_text")
    bad_time = reach_time & F.col("_time_text") & F.col("hire_instant").isNull()
    reach_ref = reach_time & F.col("_time_text") & F.col("hire_instant").isNotNull()
    ref_abort = reach_ref & (F.col("_dep_bad") | F.col("_job_bad"))
    resolved = F.col("_dep_ok") & F.col("_job_ok")
    unknown = reach_ref & ~ref_abort & ~resolved
    passing = reach_ref & ~ref_abort & resolved
    outcome = (F.when(missing, "missing_field").when(time_abort, "abort")
               .when(bad_time, "bad_timestamp").when(ref_abort, "abort")
               .when(unknown, "unknown_reference").otherwise("pass"))
    cause = (F.when(time_abort, "time_not_text").when(ref_abort, "reference_not_integer")
             .when(passing & ~F.col("_name_text"), "name_not_text")
             .when(passing & (F.char_length("name_text") > NAME_LIMIT), "name_too_long"))
    return looked.select(
        "batch_id", "table_name", "arrived_at", "ordinal", "record",
        outcome.alias("outcome"), cause.alias("abort_cause"), "name_text", "hire_instant",
        "department_ref", "job_ref")


DIMENSION_TABLES = tuple(DIMENSION_NAME)


def evaluate_dimensions(records: DataFrame) -> DataFrame:
    """Outcome and record-level abort cause of every department and job record, in one pass."""
    dims = records.where(F.col("table_name").isin(*DIMENSION_TABLES))
    chosen = F.coalesce(*[F.when(F.col("table_name") == t, rc.field(F.col("record"), key))
                          for t, key in DIMENSION_NAME.items()])
    picked = extend_once(dims, chosen.alias("_v_name"))
    picked = extend_once(picked, rc.json_type(F.col("_v_name")).alias("_t_name"))
    value = rc.Field("name")
    missing = ~value.present
    cause = (F.when(~missing & ~value.is_text, "name_not_text")
             .when(~missing & (F.char_length(value.text) > NAME_LIMIT), "name_too_long"))
    return picked.select(
        "batch_id", "table_name", "arrived_at", "ordinal", "record",
        F.when(missing, "missing_field").when(cause.isNotNull(), "abort").otherwise("pass")
        .alias("outcome"),
        cause.alias("abort_cause"), value.text.alias("name_text"),
        F.lit(None).cast("timestamp").alias("hire_instant"),
        F.lit(None).cast("long").alias("department_ref"),
        F.lit(None).cast("long").alias("job_ref"))


def stored_dimension_names(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """(table_name, name) of every stored department and job name."""
    return reduce(DataFrame.unionByName, [
        dim.select(F.lit(t).alias("table_name"), F.col(DIMENSION_NAME[t]).alias("name"))
        for t, dim in (("departments", departments), ("jobs", jobs))])


def repeated_names(evaluated: DataFrame) -> DataFrame:
    """(batch_id, abort_cause) for dimension batches naming one passing value twice."""
    passing = evaluated.where((F.col("outcome") == "pass") & F.col("name_text").isNotNull())
    return (passing.groupBy("batch_id", "name_text").agg(F.count(F.lit(1)).alias("_n"))
            .where("_n > 1").select("batch_id", F.lit("repeated_name").alias("abort_cause"))
            .distinct())


def stored_names(evaluated: DataFrame, names: DataFrame) -> DataFrame:
    """(batch_id, abort_cause) for dimension batches inserting a name already in ``names``
    (table_name, name) of their table."""
    passing = evaluated.where(F.col("outcome") == "pass")
    hit = passing.join(names.select("table_name", F.col("name").alias("name_text")).distinct(),
                       ["table_name", "name_text"], "left_semi")
    return hit.select("batch_id", F.lit("stored_name").alias("abort_cause")).distinct()


def verdicts(evaluated: DataFrame, batch_causes: DataFrame | None = None) -> DataFrame:
    """(batch_id, aborted) for every batch that has records."""
    causes = evaluated.select("batch_id", "abort_cause")
    if batch_causes is not None:
        causes = causes.unionByName(batch_causes)
    return causes.groupBy("batch_id").agg(
        F.max(F.col("abort_cause").isNotNull()).alias("aborted"))


def finalize(evaluated: DataFrame, verdict: DataFrame) -> DataFrame:
    """Outcome per record once the batch verdict is known: aborted, inserted or a reason."""
    v = verdict.select(F.col("batch_id").alias("_vb"), F.col("aborted").alias("_aborted"))
    joined = evaluated.join(v, evaluated.batch_id == v._vb, "left")
    aborted = F.coalesce(F.col("_aborted"), F.lit(False))
    final = (F.when(aborted, "aborted").when(F.col("outcome") == "pass", "inserted")
             .otherwise(F.col("outcome")))
    return joined.withColumn("outcome", final).withColumn("batch_aborted", aborted) \
        .drop("_vb", "_aborted")


def split_records(records: DataFrame, table: str) -> DataFrame:
    """The records for one table, dealt out evenly."""
    return spread_rows(records.where(F.col("table_name") == table))


def judge_alone(records: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every batch judged on its own against the stored tables.

    ``records`` holds the records of valid envelopes naming a known table. Returns the
    evaluated columns plus the final ``outcome`` and ``batch_aborted``.
    """
    dep_ids = dimension_availability(departments)
    job_ids = dimension_availability(jobs)
    hires = judge_hires(parse_hires(split_records(records, "hired_employees")), dep_ids, job_ids)
    dims = evaluate_dimensions(records)
    names = stored_dimension_names(departments, jobs)
    causes = repeated_names(dims).unionByName(stored_names(dims, names))
    evaluated = hires.unionByName(dims)
    return finalize(evaluated, verdicts(evaluated, causes))


def next_id(table_df: DataFrame, start: int) -> DataFrame:
    """One row, one column ``next_id``: highest id + 1, or ``start`` for an empty table."""
    return table_df.agg(F.coalesce(F.max("id") + 1, F.lit(start)).cast("long").alias("next_id"))


def number_records(rows: DataFrame, start: Column, per_table: bool = False) -> DataFrame:
    """Consecutive ids from ``start`` in batch order, then ordinal (dense, no gaps); with
    ``per_table`` the numbering restarts for each table_name."""
    keyed = rows.withColumn("_arr", F.col("arrived_at")).withColumn("_bid", F.col("batch_id"))
    parts = ["table_name"] if per_table else None
    return global_position(keyed, ["_arr", "_bid"], "ordinal", name="id", start=start,
                           partition_cols=parts).drop("_arr", "_bid")


def resolve_dimension_batches(evaluated: DataFrame, names: DataFrame) -> DataFrame:
    """(batch_id, aborted) for dimension batches applied in order against a growing name set.

    A batch aborts on a record-level fault, a repeated name, a name stored at the start (``names``),
    or a name that an earlier inserted batch added.
    """
    alone = materialize(verdicts(evaluated, repeated_names(evaluated).unionByName(stored_names(evaluated, names))))
    live = evaluated.where((F.col("outcome") == "pass") & F.col("name_text").isNotNull()).join(
        alone.where("not aborted"), "batch_id", "left_semi")
    return alone.join(settle_names(live), "batch_id", "left").select(
        "batch_id", (F.col("aborted") | F.coalesce("lost", F.lit(False))).alias("aborted"))


def resolve_references(hires: DataFrame, available: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The entries of ``available`` that the hires refer to, for each dimension.

    Each id is looked up once, however many hires have it. What is found is stored, so the planner
    knows its size and sends it to the hires, instead of gathering the hires by department and job.
    """
    refs = {"departments": "department_ref", "jobs": "job_ref"}
    used = hires.select(F.explode(F.array(*[F.struct(F.lit(t).alias("table_name"), F.col(ref).alias("id"))
                                            for t, ref in refs.items()])).alias("_r")).select("_r.*").distinct()
    known = reduce(DataFrame.unionByName, [df.withColumn("table_name", F.lit(t)) for t, df in available.items()])
    found = stored(used.join(known, ["table_name", "id"]), "references")
    return {t: found.where(F.col("table_name") == t).select("id", "_avail") for t in refs}


class Applied(NamedTuple):
    """Records after their batches were applied in order."""

    outcomes: DataFrame    # every record with its final outcome
    numbered: DataFrame    # the same, with the new id of each inserted record


def apply_in_order(records: DataFrame, departments: DataFrame, jobs: DataFrame,
                   hires: DataFrame) -> Applied:
    """Every batch applied once in (arrived_at, batch_id) order, each seeing the earlier ones.

    Dimension ids and names inserted by earlier batches count as stored for later ones; hire ids
    continue from the highest stored hire id. Records are kept as JSON text.
    """
    dims = materialize(evaluate_dimensions(records).withColumn("record", F.to_json("record")))
    verdict = resolve_dimension_batches(dims, stored_dimension_names(departments, jobs))
    final_dims = materialize(finalize(dims, verdict))
    return _with_hires(records, final_dims, departments, jobs, hires,
                       lambda judged: finalize(judged, stored(verdicts(judged), "verdicts")))


def _with_hires(records: DataFrame, final_dims: DataFrame, departments: DataFrame, jobs: DataFrame, hires: DataFrame,
                settle: Callable[[DataFrame], DataFrame]) -> Applied:
    """Numbers the settled dimension records, judges and settles the hires, and numbers those."""
    starts = {t: next_id(dim, SPECS[t].start_id).scalar()
              for t, dim in (("departments", departments), ("jobs", jobs))}
    start = F.when(F.col("table_name") == "departments", starts["departments"]) \
        .otherwise(starts["jobs"])
    inserted_dims = number_records(final_dims.where(F.col("outcome") == "inserted"), start,
                                   per_table=True)
    available = {
        t: dimension_availability(dim).unionByName(
            inserted_dims.where(F.col("table_name") == t).select("id", batch_order().alias("_avail")))
        for t, dim in (("departments", departments), ("jobs", jobs))}
    parsed = stored(parse_hires(split_records(records, "hired_employees")).withColumn("record", F.to_json("record")), "hires")
    referred = resolve_references(parsed, available)
    final = settle(judge_hires(parsed, referred["departments"], referred["jobs"]))
    start = next_id(hires, SPECS["hired_employees"].start_id).scalar()
    inserted = number_records(final.where(F.col("outcome") == "inserted"), start)
    rest = final.unionByName(final_dims).where(F.col("outcome") != "inserted").withColumn("id", F.lit(None).cast("long"))
    return Applied(final.unionByName(final_dims), reduce(DataFrame.unionByName, [inserted, inserted_dims, rest]))


def apply_acceptable(records: DataFrame, departments: DataFrame, jobs: DataFrame, hires: DataFrame) -> Applied:
    """Like :func:`apply_in_order`, but a record that would abort its batch is set aside as ``unacceptable``.

    Of records with the same new department or job name the first one passes. No batch can lose
    another's names this way, so nothing has to be settled between batches.
    """
    def settle(judged: DataFrame, refused: Column | None = None) -> DataFrame:
        bad = F.col("abort_cause").isNotNull() if refused is None else F.col("abort_cause").isNotNull() | refused
        outcome = F.when(bad, "unacceptable").when(F.col("outcome") == "pass", "inserted").otherwise(F.col("outcome"))
        return judged.withColumn("outcome", outcome).withColumn("batch_aborted", F.lit(False))

    dims = materialize(evaluate_dimensions(records).withColumn("record", F.to_json("record")))
    place = F.struct("arrived_at", "batch_id", "ordinal")
    names = dims.where("outcome = 'pass'").groupBy("table_name", "name_text").agg(F.min(place).alias("_first"))
    known = stored_dimension_names(departments, jobs).select("table_name", F.col("name").alias("name_text"))
    free = names.join(known, ["table_name", "name_text"], "left_anti")
    marked = dims.join(free, ["table_name", "name_text"], "left")
    refused = (F.col("outcome") == "pass") & ~F.col("_first").eqNullSafe(place)
    final_dims = materialize(settle(marked, refused).select(*dims.columns, "batch_aborted"))
    return _with_hires(records, final_dims, departments, jobs, hires, settle)


def envelope_failures(envelopes: DataFrame) -> DataFrame:
    """One aborted row (ordinal -1) per batch whose body is invalid or names an unknown table."""
    bad = envelopes.where(~F.col("valid") | ~F.col("table_name").isin(*SPECS))
    return bad.select("batch_id", "table_name", "arrived_at",
                      F.lit(-1).cast("int").alias("ordinal"),
                      F.lit("aborted").alias("outcome"),
                      F.lit(True).alias("batch_aborted"),
                      F.lit(None).cast("long").alias("id"))


def known_records(envelopes: DataFrame) -> DataFrame:
    """Records of valid envelopes naming exactly one of the stored tables."""
    ok = envelopes.where(F.col("valid") & F.col("table_name").isin(*SPECS))
    return ok.select("batch_id", "table_name", "arrived_at",
                     F.posexplode("data").alias("ordinal", "record")) \
        .withColumn("ordinal", F.col("ordinal").cast("int"))
