"""Departments and jobs that are stored twice under nearly the same name."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.partitioning import stored
from hirelake.specs import DIMENSION_NAME


def plain_name(name: str) -> str:
    """A name in Unicode normalization form C and lower case, with single spaces between its words."""
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def _with_plain_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        plain = [None if name is None else plain_name(name) for name in batch.column("name").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(plain, pa.string())], [*batch.schema.names, "plain"])


def kept_rows(dimensions: dict[str, DataFrame]) -> DataFrame:
    """``table_name, id, name, kept_id`` for every department and job; of twins the lowest id stays."""
    rows = None
    for table, df in dimensions.items():
        named = df.select(F.lit(table).alias("table_name"), "id", F.col(DIMENSION_NAME[table]).alias("name"))
        rows = named if rows is None else rows.unionByName(named)
    plain = rows.mapInArrow(_with_plain_names, "table_name string, id long, name string, plain string")
    first = plain.groupBy("table_name", "plain").agg(F.min("id").alias("kept_id"))
    return stored(plain.join(first, ["table_name", "plain"]).select("table_name", "id", "name", "kept_id"), "twin-names")


def merged_hires(hires: DataFrame, kept: DataFrame) -> DataFrame:
    """The hires, those of a deleted department or job referring to its twin instead.

    Only the deleted rows are looked up. They are few and their size is known, so hires stay in place.
    """
    for table, column in (("departments", "department_id"), ("jobs", "job_id")):
        moved = kept.where((F.col("table_name") == table) & (F.col("id") != F.col("kept_id"))).select(
            F.col("id").alias("_old"), F.col("kept_id").alias("_new"))
        hires = hires.join(moved, F.col(column) == F.col("_old"), "left").withColumn(
            column, F.coalesce("_new", column)).drop("_old", "_new")
    return hires


def referring_hires(hires: DataFrame, kept: DataFrame) -> DataFrame:
    """``kept`` with the number of ``hires`` that refer to each row."""
    counts = hires.groupBy(F.col("department_id").alias("id")).count().withColumn("table_name", F.lit("departments")).unionByName(
        hires.groupBy(F.col("job_id").alias("id")).count().withColumn("table_name", F.lit("jobs")))
    return kept.join(counts, ["table_name", "id"], "left").select(
        "table_name", "id", "name", "kept_id", F.coalesce("count", F.lit(0).cast("long")).alias("hires"))
