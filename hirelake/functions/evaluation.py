"""Computing expensive expressions once per row.

Catalyst inlines a projected expression into every later expression that uses it, and common
subexpressions inside CASE WHEN branches are not shared, so a parsed CSV field or a JSON lookup
used in several tests is recomputed for each. A generator is never inlined: projecting through
``inline(array(struct(...)))`` evaluates each expression once, and later projections read plain
columns. It adds no shuffle and keeps every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """``df.select(*columns)``, with every column computed exactly once per row."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.array(F.struct(*cols))))


def extend_once(df: DataFrame, *columns: Column) -> DataFrame:
    """``df`` with ``columns`` added, each computed exactly once per row."""
    return evaluate_once(df, *df.columns, *columns)
