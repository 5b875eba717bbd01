"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.session import new_run_folder

#: Words are runs of characters other than space and U+0009 to U+000D.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts sent to a Python worker at once.
TEXTS_PER_BATCH = 1000

#: Columns of a document table, in order.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The document table in folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Cuts the lineage, so a lost executor costs a read and not a recomputation, and a result that
    depends on how rows were dealt to tasks is fixed before two steps use it.
    """
    return _stored_in(new_run_folder(df.sparkSession, label), df)


@contextmanager
def stored_for_now(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`stored`, for a table that only the ``with`` block reads: its files go with it."""
    spark = df.sparkSession
    folder = new_run_folder(spark, label)
    try:
        yield _stored_in(folder, df)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _stored_in(folder: str, df: DataFrame) -> DataFrame:
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def whole_text(column: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def with_text_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_text_key``, which tells rows apart that share an id but not a text."""
    return docs.withColumn("_text_key", F.xxhash64(whole_text()))


def without_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows that equal one of ``rejected`` in all of its columns, nulls included.

    ``rejected`` has ``_text_key`` and some columns of ``docs``, so each row's own verdict decides.
    """
    names = rejected.columns
    gone = rejected.distinct().select([F.col(name).alias(f"_gone_{name}") for name in names])
    same = [F.col(name).eqNullSafe(F.col(f"_gone_{name}")) for name in names]
    return with_text_key(docs).join(gone, same, "left_anti").select(*docs.columns)


def map_texts(texts: DataFrame, function, schema: str) -> DataFrame:
    """``texts.mapInArrow`` with few rows in each Arrow batch.

    The session's default of 10,000 rows suits numbers; as many texts of some kilobytes would fill
    a Python worker's memory. The setting stays on the session, as Spark reads it when a plan runs.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    return texts.mapInArrow(function, schema)
