"""CSV drops: headerless UTF-8 files whose columns follow a table's declared order.

A drop is handled as a DataFrame of ``(line_no, line)``: one raw line per row, without its line
break. Fields are split with Spark's CSV parser (``from_csv``), so quoting follows the usual
rules: commas separate fields, double quotes enclose a field, and a doubled quote inside quotes
is one quote. Empty lines give no row, missing trailing fields are null, and empty fields and
missing-value tokens are null whether quoted or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions import text as tx
from hirelake.functions.evaluation import evaluate_once
from hirelake.operators.partitioning import spread_rows
from hirelake.specs import TableSpec


def parse_lines(lines: DataFrame, spec: TableSpec,
                tokens: tuple[str, ...] = tx.MISSING_TOKENS) -> DataFrame:
    """One row per non-empty line: line_no, the table's columns as text, field_count and line.

    field_count is exact up to the table's width; one more stands for any greater number.
    """
    names = spec.column_names
    source = spread_rows(lines.where(F.col("line") != ""))
    split = evaluate_once(
        source, "line_no", "line",
        tx.marked_csv_fields(F.col("line"), len(names)).alias("_marked"),
        tx.csv_fields(F.col("line"), names).alias("_f"))
    fields = evaluate_once(split, "line_no", "line",
                           tx.csv_field_count(F.col("line"), F.col("_marked"), len(names)).alias("field_count"),
                           *[F.col(f"_f.{n}").alias(n) for n in names])
    return evaluate_once(
        fields, "line_no", *[tx.missing_to_null(F.col(n), tokens).alias(n) for n in names],
        "field_count", "line")


def csv_scan(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Fields of a drop as text, failing when any line has more fields than the table."""
    parsed = parse_lines(lines, spec)
    width = len(spec.column_names)
    checked = parsed.withColumn(
        "_ok", F.when(F.col("field_count") > width,
                      F.raise_error(F.concat(F.lit(f"CSV line has more than {width} fields: "),
                                             F.col("line_no").cast("string"))))
        .otherwise(F.lit(True)))
    return checked.select("line_no", *spec.column_names).where(F.col("_ok"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """CSV files as ``(file, line_no, line)``, numbering each file's lines from 1 in order.

    Spark splits a large file across tasks; line numbers come from each split's byte offset and
    the row order inside the split, then a distributed prefix count per file.
    """
    from hirelake.operators.ordering import global_position

    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_row")))
    raw = raw.withColumn("line", F.regexp_replace("line", "\r$", ""))
    numbered = global_position(raw, ["_block"], "_row", name="line_no", partition_cols=["file"])
    return numbered.select("file", "line_no", "line")


def drops_from_files(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """``{table: (line_no, line)}`` for the CSV file of each table, ready for a migration."""
    return {t: read_text_lines(spark, p).select("line_no", "line") for t, p in paths.items()}
