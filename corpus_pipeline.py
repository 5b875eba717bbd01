"""From raw documents to training sequences: rules, exact and near copies, source mix, packing.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; all but the last return the
columns of the document table. The caller stores each result and passes it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm.exact_dedup import drop_exact_copies
from hirelake.llm.mixing import mix_documents
from hirelake.llm.packing import pack
from hirelake.llm.quality_rules import drop_low_quality
from hirelake.llm.simhash import drop_near_copies
from hirelake.llm.tables import documents, stored


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the base rule and the cutoffs certified on the labelled documents."""
    return drop_low_quality(docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))


def exact_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or thinned so that the sources meet their target weights."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of the permitted lengths."""
    return pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the document table in folder ``root``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
