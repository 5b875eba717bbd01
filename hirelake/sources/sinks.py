"""Sinks: the CSV reject log and newline-delimited JSON report files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.ordering import global_position
from hirelake.store import path_exists, write_part

# Reject logs keep the original line text exactly: quote what needs quoting, double inner
# quotes, and never trim spaces.
REJECT_LOG_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}

REJECT_LOG_SCHEMA = "line_no bigint, line string, reason string"


def write_reject_log(rejected: DataFrame, log_path: str) -> bool:
    """Append rejected rows (line_no, line, reason) as headerless CSV; nothing when empty."""
    if rejected.isEmpty():
        return False
    write_part(rejected.select("line_no", "line", "reason"), log_path, uuid.uuid4().hex, "csv", **REJECT_LOG_OPTIONS)
    return True


def read_reject_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Every row written to a reject log so far."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], REJECT_LOG_SCHEMA)
    rows = spark.read.options(**REJECT_LOG_OPTIONS).schema(f"{REJECT_LOG_SCHEMA}, part string").csv(log_path)
    return rows.select("line_no", F.coalesce("line", F.lit("")).alias("line"), "reason")


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write an ordered DataFrame as JSON-lines part files whose names follow the order.

    A sort leaves range partitions in order; each task writes its partition to the part file
    numbered after it, so reading the parts by number and the lines in order keeps the order.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """(position, record): each line of the part files with its 1-based place across files.

    Part files are ordered by the task number in their name; inside a file, by byte offset of
    the split and then by the row order within the split.
    """
    raw = (spark.read.text(path)
           .select(F.col("value").alias("record"),
                   F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1)
                   .cast("long").alias("_part"),
                   F.col("_metadata.file_name").alias("_file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_row"))
           .where(F.col("record") != ""))
    return global_position(raw, ["_part", "_file", "_block"], "_row") \
        .select("position", "record")
