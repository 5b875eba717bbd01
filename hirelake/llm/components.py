"""Connected components of a link table that no machine has to hold.

Each round makes two passes over the links. The first points every node's larger neighbours at the
smallest node in sight, the second points the node and its smaller neighbours there; after a few
rounds every component is a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.tables import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``, both comparable, not null).

    ``component`` is the smallest node reachable. Repeated links, links in both directions and
    links of a node to itself are allowed.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "links")
    state = _state(stars)
    while True:
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            stars.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("top"))
        large = (both.where("other > node").join(least, "node")
                 .select(F.col("other").alias("high"), F.col("top").alias("low")).distinct())
        least = large.groupBy("high").agg(F.min("low").alias("top"))
        joined = large.join(least, "high")
        small = joined.select(F.explode(F.array(
            F.struct(F.col("high"), F.col("top").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("top").alias("low")))).alias("link")).select("link.*")
        stars = stored(small.where("high <> low").distinct(), "links")
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
