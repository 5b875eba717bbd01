"""Reading stored tables with their declared columns and types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.specs import TableSpec, spec_for


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns in declared order with declared types; nothing added, dropped or repeated."""
    return df.select([F.col(c).cast(t).alias(c) for c, t in spec.columns])


def read_table(spark: SparkSession, path: str, spec: TableSpec | None = None) -> DataFrame:
    """Read a whole Parquet table; with a spec, in declared column order and types."""
    df = spark.read.parquet(path)
    return conform(df, spec) if spec is not None else df


def read_stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One of the stored hiring tables kept as ``<root>/<table>.parquet``."""
    return read_table(spark, table_path(root, table), spec_for(table))


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Any table kept as ``<root>/<table>.parquet``, as it is."""
    return spark.read.parquet(table_path(root, table))
