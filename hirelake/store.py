"""The stored hiring tables: Parquet tables, and one log of everything that loads did to them.

Spark's file tables can't update rows, and a crash between two writes would leave one table ahead
of another. So a load writes once. Its new rows for all tables, the records it turned down and the
summaries of its batches go to the log as one partition, which Spark moves into place as a whole when
all of its files are written. A load that was stopped earlier leaves nothing that readers see, and
one that is repeated finds its batches in the log. A table is its Parquet table and the log's rows.

Changes to stored rows (restores, deletions, merged names) write the new tables to a fresh folder,
which the store then reads. Nothing is overwritten or deleted, so running plans stay valid.

One writer at a time is assumed. Moving a folder is one step on HDFS and local disks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.specs import DIMENSION_NAME, SPECS, TABLE_ORDER

SUMMARY_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("aborted", T.BooleanType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("message", T.StringType()),
])

#: A log row is a record with its outcome or, where ``summary`` isn't null, a batch.
LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("batch_aborted", T.BooleanType()),
    T.StructField("id", T.LongType()),
    T.StructField("record_json", T.StringType()),
    T.StructField("name_text", T.StringType()),
    T.StructField("hire_instant", T.TimestampType()),
    T.StructField("department_ref", T.LongType()),
    T.StructField("job_ref", T.LongType()),
    T.StructField("summary", SUMMARY_SCHEMA),
])

#: Where the log keeps the columns of the tables.
_LOGGED_AS = {"id": "id", "hire_datetime": "hire_instant", "department_id": "department_ref", "job_id": "job_ref",
              "name": "name_text", **{name: "name_text" for name in DIMENSION_NAME.values()}}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark knows."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found))


def newest_part(spark: SparkSession, folder: str) -> str | None:
    """The last partition of the table in ``folder`` by name, or None."""
    if not path_exists(spark, folder):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [status.getPath().getName() for status in listed if status.isDirectory()]
    return max((name.removeprefix("part=") for name in names if name.startswith("part=")), default=None)


def next_part(spark: SparkSession, folder: str) -> str:
    """A name for a new last partition: the time, or a later name if the clock was set back."""
    return max(f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}", (newest_part(spark, folder) or "") + "0")


@contextmanager
def _timestamps_as_micros(spark: SparkSession):
    """Writes Parquet times so that readers can skip row groups by them; Spark's default can't."""
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_part(df: DataFrame, folder: str, part: str, fmt: str = "parquet", **options: str) -> None:
    """Writes ``df`` as partition ``part`` of the table in ``folder``; it appears as a whole or not at all."""
    with _timestamps_as_micros(df.sparkSession):
        (df.withColumn("part", F.lit(part)).write.format(fmt).options(**options).partitionBy("part")
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").save(folder))


def conformed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns of ``schema``; those it lacks are null."""
    return df.select([(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def added_rows(log: DataFrame, table: str) -> DataFrame:
    """The rows of ``table`` among the inserted records of a log, in declared column order."""
    inserted = log.where((F.col("outcome") == "inserted") & (F.col("table_name") == table))
    return inserted.select([F.col(_LOGGED_AS[c]).alias(c) for c in SPECS[table].column_names])


class Store:
    """The hiring tables kept in ``folder``, at first those in ``tables`` (Parquet paths by name)."""

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, str] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        #: The Parquet tables to read besides the log in ``state``. To open this state of the store
        #: again, pass both: ``Store(spark, store.state, store.tables)``.
        self.tables = dict(tables or {})
        self.state = self.folder

    @property
    def _log(self) -> str:
        return f"{self.state}/log"

    def log(self, load: str | None = None) -> DataFrame:
        """All rows of the log, or those that one load wrote."""
        if not path_exists(self.spark, self._log):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        rows = self.spark.read.schema(T.StructType([*LOG_SCHEMA, T.StructField("part", T.StringType())])).parquet(self._log)
        return (rows if load is None else rows.where(F.col("part") == load)).drop("part")

    def outcomes(self, load: str | None = None) -> DataFrame:
        """The records of all insert batches, or of one load's, each with its outcome."""
        return self.log(load).where("summary is null and batch_id is not null").drop("summary")

    def summaries(self) -> DataFrame:
        """One row for every insert batch applied so far."""
        return self.log().where("summary is not null").select("summary.*")

    def read(self, table: str) -> DataFrame:
        """The current rows of a table."""
        schema = SPECS[table].schema
        kept = [conformed(self.spark.read.parquet(self.tables[table]), schema)] if table in self.tables else []
        logged = [added_rows(self.log(), table)] if path_exists(self.spark, self._log) else []
        parts = [*kept, *logged] or [self.spark.createDataFrame([], schema)]
        return reduce(DataFrame.unionByName, parts)

    def read_all(self) -> dict[str, DataFrame]:
        return {table: self.read(table) for table in TABLE_ORDER}

    def write_log(self, rows: DataFrame) -> str:
        """Adds the rows of one load to the log, all at once; returns the load's name."""
        load = uuid.uuid4().hex
        write_part(conformed(rows, LOG_SCHEMA), self._log, load)
        return load

    def add(self, rows: dict[str, DataFrame]) -> None:
        """Adds new rows to one or more tables, all at once."""
        self.write_log(reduce(DataFrame.unionByName, [
            conformed(df.select(F.lit(table).alias("table_name"), F.lit("inserted").alias("outcome"),
                                *[F.col(c).alias(_LOGGED_AS[c]) for c in SPECS[table].column_names]), LOG_SCHEMA)
            for table, df in rows.items()]))

    def replace(self, tables: dict[str, DataFrame], check: Callable[[dict[str, DataFrame]], None] | None = None) -> None:
        """Makes ``tables`` the new state of these tables, all at once.

        They are written to a fresh folder first, together with any others that the log has added to.
        Then ``check`` gets them as written; if it raises, the store stays as it was.
        """
        state, logged = f"{self.folder}/{uuid.uuid4().hex}", path_exists(self.spark, self._log)
        paths = dict(self.tables)
        with _timestamps_as_micros(self.spark):
            for table in TABLE_ORDER:
                if table in tables or logged:
                    paths[table] = f"{state}/{table}"
                    conformed(tables.get(table, self.read(table)), SPECS[table].schema).write.parquet(paths[table])
        if check:
            check({table: self.spark.read.parquet(paths[table]) for table in tables})
        if logged:  # So that no batch is applied twice.
            batches = self.log().where("summary is not null")
            write_part(conformed(batches, LOG_SCHEMA), f"{state}/log", "earlier")
        self.tables, self.state = paths, state


def any_row(checks: dict[str, DataFrame]) -> list[str]:
    """The names of the ``checks`` that have a row, in order."""
    probes = [df.select(F.lit(name).alias("name")).limit(1) for name, df in checks.items()]
    return sorted(row["name"] for row in reduce(DataFrame.unionByName, probes).collect())
