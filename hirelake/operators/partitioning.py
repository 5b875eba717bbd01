"""Partitioning helpers for CPU-heavy row work, and results that are computed once.

Parsing CSV lines, JSON bodies and timestamp text costs CPU per row, not I/O, and an input can arrive
as a single split (one Parquet row group). Adaptive execution then sizes the parts of a rebalanced
table to the data and to the cores at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirelake.session import new_run_folder, work_root


def work_partitions(df: DataFrame) -> int:
    """The larger of the default parallelism and the session's shuffle partition count, which is
    sized to the data on a cluster."""
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread_rows(df: DataFrame) -> DataFrame:
    """``df`` dealt out evenly, also where one key or one split holds most of it."""
    return df.hint("rebalance")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint lives in the shared folder named by ``spark.checkpoint.dir``, so it survives
    lost executors; later steps read it instead of recomputing the parse.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Unlike a checkpoint it is read by column, and its size is known when a join is planned.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
