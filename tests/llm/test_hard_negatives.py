"""Hard negatives against brute force on small vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import hard_negatives
from hirelake.llm.hard_negatives import Packing, mine_hard_negatives, scaled

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def expected(rows, is_anchor, n_positives, n_negatives, percent):
    rows = [r for r in rows if None not in r[:3] and None not in r[2]]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for anchor, label, vector in (r[:3] for r in rows if is_anchor(r[0])):
        ranked = sorted((-dot(vector, r[2]), r[0], r[1]) for r in rows)
        for minus, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:n_positives]:
            near = [r for r in ranked if r[2] != label and percent[0] * -minus <= -100 * r[0] <= percent[1] * -minus]
            out += [(anchor, positive, i, r[1], -minus, -r[0]) for i, r in enumerate(near[:n_negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("largest", [3, 200, 2**20, 2**29])
def test_equal_to_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 25)
    draw = np.random.default_rng(largest)
    rows = [(i, int(draw.integers(0, 3)), draw.integers(-largest // 2, largest + 1, 5).tolist(), "z") for i in range(90)]
    rows += [(100 + i, i % 3, [largest] * 5, "z") for i in range(20)]  # many ties
    rows += [(6, 0, None, "z"), (None, 1, [1] * 5, "z"), (12, None, [1] * 5, "z"), (18, 1, [1, None, 1, 1, 1], "z"), (200, 1, [largest], "z")]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, components array<long>, tile string")
    got = mine_hard_negatives(vectors, F.col("vec_id") % 6 == 0, 3, 4, (30, 90))
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == expected(rows, lambda i: i % 6 == 0, 3, 4, (30, 90))


def test_packed_scores_are_exact():
    draw = np.random.default_rng(2)
    for largest, fields in ((1, 10), (100, 2), (10_000, 1), (2**40, 1)):
        packing = Packing(largest, 7)
        assert packing.fields == fields
        anchors, candidates = (draw.integers(-min(largest, 2**29), min(largest, 2**29) + 1, (n, 7)) for n in (4, 11))
        scores = packing.scores(anchors, packing.pack(candidates), candidates.sum(axis=1))
        assert (scores == anchors @ candidates.T).all()


def test_tables_without_rows_or_anchors(spark):
    vectors = spark.createDataFrame([(1, 0, [1, 2])], "vec_id long, label int, components array<long>")
    assert mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(vectors, F.lit(False)).count() == 0
    assert mine_hard_negatives(vectors, F.lit(None).cast("boolean")).count() == 0


def test_components_are_scaled_and_rounded_down(spark):
    rows = [([0.5, -0.001, 1.0],), ([float("nan")],), ([float("-inf"), 1.0],), ([None, 1.0],), (None,)]
    got = spark.createDataFrame(rows, "v array<float>").select(scaled("v")).collect()
    assert [r[0] for r in got] == [[128, -1, 256], None, None, None, None]
