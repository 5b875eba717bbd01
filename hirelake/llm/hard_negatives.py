"""Hard negatives: rows of another label that score close to an anchor's positives.

Scores are exact inner products of integer vectors, and every anchor is compared with every row, in
tiles of bounded size that Spark joins and spreads. Inside a tile the products are Kronecker-packed:
the components of several candidates, biased so that none is negative, lie in separate fields of one
wide integer. One multiplication with an anchor's component then serves them all, and each
candidate's score is read from its field of the sum. The wide integers have at most 53 bits, so a
double holds them exactly and the products run as an ordinary matrix multiplication.

Two passes are made over the tiles. The first finds each anchor's positives. Their scores set the
range for its negatives, which the second pass collects. A pair of tiles sends on at most the best
few rows for each anchor, and these are ranked once more over all tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.evaluation import evaluate_once
from hirelake.llm.tables import stored
from hirelake.operators.partitioning import work_partitions

#: Rows of a tile, about; bounds a task's memory.
TILE_ROWS = 8192
#: Anchors multiplied at once.
ANCHOR_ROWS = 128
#: Bytes of tiles sent to a Python worker at once.
BATCH_BYTES = 16 << 20
#: Bits of an integer that a double holds exactly.
EXACT_BITS = 53

TILE = "tile long, ids binary, labels binary, components binary, width int"


def scaled(vector: str | Column, factor: int = 256) -> Column:
    """Components as integers, rounded down; null if any of them is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    # A number that isn't finite gives no zero when multiplied by zero.
    finite = F.forall(vector, lambda x: F.coalesce(x.cast("double") * 0 == 0, F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


class Packing:
    """How components are packed: candidates per wide integer, bits of a field, and the bias."""

    def __init__(self, largest: int, length: int) -> None:
        self.bias = largest
        self.bits = max(1, (length * (2 * largest) ** 2).bit_length())
        self.fields = EXACT_BITS // self.bits
        if self.fields == 0:  # Too wide for a double: 64-bit integers, one candidate each.
            self.bias, self.fields = 0, 1

    def pack(self, candidates: np.ndarray) -> np.ndarray:
        """Wide integers of all candidates (rows), one column for each ``fields`` of them."""
        if not self.bias:
            return candidates.T
        rows = -(-len(candidates) // self.fields) * self.fields
        biased = np.zeros((rows, candidates.shape[1]), np.int64)
        biased[:len(candidates)] = candidates + self.bias
        shifts = np.arange(self.fields) * self.bits
        return (biased.reshape(-1, self.fields, candidates.shape[1]) << shifts[:, None]).sum(axis=1).T.astype(np.float64)

    def scores(self, anchors: np.ndarray, packed: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Inner products of anchors (rows) and packed candidates, whose components add up to ``sums``."""
        if not self.bias:
            return anchors @ packed
        wide = ((anchors + self.bias).astype(np.float64) @ packed).astype(np.int64)
        shifts = np.arange(self.fields) * self.bits
        fields = (wide[:, :, None] >> shifts) & ((1 << self.bits) - 1)
        products = fields.reshape(len(anchors), -1)[:, :len(sums)]
        # (a + b)(c + b) = ac + b(a + c) + bb, summed over the components.
        return products - self.bias * (anchors.sum(axis=1)[:, None] + sums + self.bias * anchors.shape[1])


def best(scores: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` of ``rows`` (ascending) with the highest scores, best first, ties by place."""
    if len(rows) > n:
        found = scores[rows]
        rows = rows[found >= np.partition(found, len(found) - n)[len(found) - n]]
    return rows[np.argsort(-scores[rows], kind="stable")[:n]]


class Tile:
    """Some vectors with their ids and labels, ordered by id."""

    def __init__(self, row: dict, prefix: str = "") -> None:
        self.ids, self.labels = (np.frombuffer(row[prefix + name], np.int64) for name in ("ids", "labels"))
        stored_as = np.dtype(f"i{row[prefix + 'width']}")
        self.components = np.frombuffer(row[prefix + "components"], stored_as).astype(np.int64).reshape(len(self.ids), -1)


def _make_tile(largest: int, length: int) -> Callable[[tuple, pa.Table], pa.Table]:
    narrow = np.min_scalar_type(-largest)

    def make(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        vectors = np.zeros((rows.num_rows, length), narrow)
        for i, vector in enumerate(rows.column("components")):
            vectors[i, :len(vector)] = vector.values.to_numpy()
        ids, labels = (rows.column(name).to_numpy() for name in ("id", "label"))
        return pa.table({"tile": pa.array([key[0].as_py()], pa.int64()), "ids": [ids.tobytes()], "labels": [labels.tobytes()],
                         "components": [vectors.tobytes()], "width": pa.array([narrow.itemsize], pa.int32())})
    return make


def _tiles(rows: DataFrame, n_rows: int, largest: int, length: int) -> DataFrame:
    number = F.pmod("dealt", F.lit(max(1, -(-n_rows // TILE_ROWS))))
    return rows.withColumn("tile", number).groupBy("tile").applyInArrow(_make_tile(largest, length), TILE)


def _pairs(anchors: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every tile of anchors beside every tile of candidates, spread over all tasks."""
    def numbered(tiles: DataFrame, others: DataFrame, name: str, prefix: str) -> DataFrame:
        renamed = tiles.select([F.col(c).alias(c if c == "found" else prefix + c) for c in tiles.columns])
        last = others.agg(F.max("tile")).scalar()
        return renamed.withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), last)))
    left = numbered(anchors, candidates, "tile", "anchor_")
    right = numbered(candidates, anchors, "anchor_tile", "")
    spread = work_partitions(anchors), "anchor_tile", "tile"
    return left.repartition(*spread).join(right.repartition(*spread), ["anchor_tile", "tile"])


def _search(packing: Packing, choose: Callable[[Tile, Tile, dict], Callable[[int, np.ndarray], Iterator[tuple]]]):
    """A function for pairs of tiles that gives ``choose``'s rows for each anchor and its scores."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            anchors, candidates = Tile(row, "anchor_"), Tile(row)
            packed, sums = packing.pack(candidates.components), candidates.components.sum(axis=1)
            chosen, out = choose(anchors, candidates, row), []
            for start in range(0, len(anchors.ids), ANCHOR_ROWS):
                products = packing.scores(anchors.components[start:start + ANCHOR_ROWS], packed, sums)
                for place, scores in enumerate(products, start):
                    for group, rows in chosen(place, scores):
                        out.append((np.full(len(rows), place), np.full(len(rows), group), candidates.ids[rows], scores[rows]))
            columns = [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0, np.int64)] * 4
            n = len(columns[0])
            yield pa.RecordBatch.from_pydict({
                "anchor_tile": pa.array(np.full(n, row["anchor_tile"]), pa.int64()),
                **{name: pa.array(x, pa.int64()) for name, x in zip(("place", "group", "id", "score"), columns)}})
    return search


def _ranked(found: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of each anchor and group over all tiles, with their ``rank``."""
    order = Window.partitionBy("anchor_tile", "place", "group").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


FOUND = "anchor_tile long, place long, group long, id long, score long"


def mine_hard_negatives(vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 10,
                        percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """Each anchor's positives, each with the best negatives that score within ``percent`` of it.

    ``vectors`` has ``vec_id``, ``label`` and ``components`` (integers); the rows where ``anchors``
    holds are anchors. Positives are the ``n_positives`` best other rows of the anchor's label.
    Columns: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Higher
    scores come first, then smaller ids. A positive without negatives has no row.

    Rows with a null id, label or vector, or a null component, take no part. Rows that repeat an id
    count each for itself, but none is a positive of its own id. Shorter vectors are filled up with
    zeros. Scores are exact within 64 bits. Further columns are left out.
    """
    usable = F.forall("components", lambda x: x.isNotNull()) & F.col("label").isNotNull() & F.col("id").isNotNull()
    rows = stored(evaluate_once(
        vectors, F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.col("components").cast("array<long>").alias("components"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
        F.xxhash64(F.monotonically_increasing_id()).alias("dealt")).where(usable), "vectors")
    size = rows.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("components")), F.max(F.array_max("components")),
                    F.min(F.array_min("components"))).first()
    n_rows, n_anchors, length, highest, lowest = (x or 0 for x in size)
    largest = max(highest, -lowest, 1)
    packing = Packing(largest, length)
    candidates = stored(_tiles(rows, n_rows, largest, length), "candidate-tiles")
    anchor_tiles = stored(_tiles(rows.where("anchor"), n_anchors, largest, length), "anchor-tiles")
    # Rows of tiles are large; some at once suffice for a Python worker.
    vectors.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def positives(anchor: Tile, other: Tile, _: dict):
        same = {label: np.flatnonzero(other.labels == label) for label in np.unique(anchor.labels).tolist()}

        def choose(place: int, scores: np.ndarray) -> Iterator[tuple]:
            alike = same[int(anchor.labels[place])]
            yield 0, best(scores, alike[other.ids[alike] != anchor.ids[place]], n_positives)
        return choose

    def negatives(anchor: Tile, other: Tile, row: dict):
        different = {label: np.flatnonzero(other.labels != label) for label in np.unique(anchor.labels).tolist()}
        found: dict[int, list] = {}
        for x in row["found"]:
            found.setdefault(x["place"], []).append((x["rank"], x["score"]))

        def choose(place: int, scores: np.ndarray) -> Iterator[tuple]:
            unlike = different[int(anchor.labels[place])]
            for rank, score in found.get(place, ()):
                low, high = -(-percent[0] * score // 100), percent[1] * score // 100
                within = (scores[unlike] >= low) & (scores[unlike] <= high)
                yield rank, best(scores, unlike[within], n_negatives)
        return choose

    pairs = _pairs(anchor_tiles, candidates)
    best_positives = stored(_ranked(pairs.mapInArrow(_search(packing, positives), FOUND), n_positives), "positives")
    # At most n_positives for each row of a tile.
    by_tile = best_positives.groupBy("anchor_tile").agg(F.collect_list(F.struct("place", "rank", "score")).alias("found"))
    searched = anchor_tiles.join(by_tile.withColumnRenamed("anchor_tile", "tile"), "tile")
    best_negatives = _ranked(_pairs(searched, candidates).mapInArrow(_search(packing, negatives), FOUND), n_negatives)
    ids = anchor_tiles.mapInArrow(_anchor_ids, "anchor_tile long, place long, anchor_id long")
    positive = best_positives.select("anchor_tile", "place", F.col("rank").cast("long").alias("group"),
                                     F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return best_negatives.join(positive, ["anchor_tile", "place", "group"]).join(ids, ["anchor_tile", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _anchor_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile, ids in zip(batch.column("tile"), batch.column("ids")):
            ids = np.frombuffer(ids.as_py(), np.int64)
            yield pa.RecordBatch.from_pydict({"anchor_tile": pa.array([tile.as_py()] * len(ids), pa.int64()),
                                              "place": pa.array(np.arange(len(ids))), "anchor_id": pa.array(ids)})
