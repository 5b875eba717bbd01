"""Avro backups: one folder of Avro part files per table, schema derived from the TableSpec.

The record type is named after the table; fields follow the declared column order and none is
nullable. 64-bit integers stay ``long``, text stays ``string`` and timestamps are written as UTC
text (see :func:`hirelake.functions.timestamps.encode_backup_text`).

Spark ships the Avro file format inside ``spark-sql``; the short name ``avro`` only resolves
when the separate spark-avro module is on the class path, so the class name is the fallback.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions.timestamps import encode_backup_text
from hirelake.specs import TableSpec

AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

_AVRO_TYPES = {"long": "long", "integer": "int", "double": "double", "float": "float",
               "boolean": "boolean"}


def avro_format(spark: SparkSession) -> str:
    """``avro`` when the spark-avro module is present, else the built-in class name."""
    jvm = spark.sparkContext._jvm
    try:
        jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
            "avro", spark._jsparkSession.sessionState().conf())
        return "avro"
    except Exception:
        return AVRO_CLASS


def avro_schema(spec: TableSpec) -> dict:
    """The Avro record schema of a table: named after it, fields in order, none nullable."""
    fields = [{"name": c, "type": _AVRO_TYPES.get(t.typeName(), "string")}
              for c, t in spec.columns]
    return {"type": "record", "name": spec.name, "fields": fields}


def backup_rows(df: DataFrame, spec: TableSpec, legacy: bool = False) -> DataFrame:
    """The table's rows as backup values: timestamps as UTC text, the rest unchanged."""
    cols = []
    for c, t in spec.columns:
        if isinstance(t, T.TimestampType):
            cols.append(encode_backup_text(F.col(c), legacy).alias(c))
        else:
            cols.append(F.col(c).cast(t).alias(c))
    return df.select(cols)


def writer_options(spec: TableSpec) -> dict:
    return {"avroSchema": json.dumps(avro_schema(spec)), "recordName": spec.name}


def change_writer_options(spec: TableSpec) -> dict:
    """For rows with a ``change`` beside the key, whose other fields are null where a row was deleted."""
    key, *others = avro_schema(spec)["fields"]
    optional = [{"name": f["name"], "type": [f["type"], "null"]} for f in others]
    fields = [key, {"name": "change", "type": "string"}, *optional]
    name = f"{spec.name}_change"
    return {"avroSchema": json.dumps({"type": "record", "name": name, "fields": fields}), "recordName": name}


def read_avro(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read Avro files with the schema embedded in them."""
    return spark.read.format(avro_format(spark)).load(paths)
