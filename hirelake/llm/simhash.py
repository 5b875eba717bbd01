"""Near duplicates by SimHash fingerprints, found with an index in Gray-code order.

A fingerprint's bit is set when more than half of the hashes of its text's word shingles have it.
Two of 64 bits within distance 3 agree on at least one of four 16-bit bands, so every distinct
fingerprint is dealt out once per band and compared only where a band is equal. Each task sorts its
fingerprints by Gray rank, which puts codes with few differing bits side by side, and builds a tree
over them: a node keeps the bits that all codes below it share. Two nodes whose shared bits already
differ too often are dropped with everything below them. Codes that are linked by then, directly or
through others, aren't compared again, so a large group of near copies yields one link per code and
not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.components import connected_components
from hirelake.llm.tables import documents, map_texts, stored, whole_text, with_text_key, without_rows

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BITS = 64
#: Children of an index node.
FANOUT = 8
#: Node pairs compared at once; bounds memory.
PAIRS_AT_ONCE = 1 << 18
#: Fingerprints indexed at once, cut at the end of a band value.
CODES_AT_ONCE = 1 << 19


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text over shingles of lower-cased words (A to Z only), 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(width)))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], dtype=">u8")
    set_bits = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # bits take 64 times the room of their hash
        part = hashes[start:start + (1 << 16)]
        set_bits += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep`` and ``code``, the fingerprint as a signed long, for every row.

    A null text counts as empty.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_pydict({**{name: batch.column(name) for name in ("doc_id", *keep)},
                                              "code": pa.array(codes.view(np.int64))})

    kept = ", ".join(f"{name} {docs.schema[name].dataType.simpleString()}" for name in ("doc_id", *keep))
    return map_texts(docs.select("doc_id", *keep, whole_text().alias("text")), compute, f"{kept}, code long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's place in the sequence of Gray codes, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _union(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of ``a`` and ``b`` in place; a group's label is its first member."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (jumped := labels[labels] != labels).any():
            labels[jumped] = labels[labels[jumped]]


class GrayIndex:
    """A tree over codes in Gray order, separately for each run of equal ``group``.

    ``levels[0]`` are the codes. A node above covers up to ``FANOUT`` nodes below and keeps the
    bits set in all (``ones``) and in any (``any``) of its codes.
    """

    def __init__(self, group: np.ndarray, codes: np.ndarray):
        self.n = len(codes)
        self.levels = [{"ones": codes, "any": codes, "first": np.arange(self.n + 1), "group": group}]
        while len(group) > 1 and (group[1:] == group[:-1]).any():
            below = self.levels[-1]
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            place = np.arange(len(group)) - np.repeat(starts, np.diff(np.r_[starts, len(group)]))
            child = np.flatnonzero(place % FANOUT == 0)
            group = group[child]
            self.levels.append({"ones": np.bitwise_and.reduceat(below["ones"], child),
                                "any": np.bitwise_or.reduceat(below["any"], child),
                                "first": np.r_[child, len(below["group"])], "group": group,
                                "codes": np.r_[below["codes"][child] if "codes" in below else child, self.n]})

    def _linked(self, level: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Whether all codes below both nodes are in one group already."""
        if not level:
            return labels[a] == labels[b]
        if self.spans[level] is None:
            start = self.levels[level]["codes"][:-1]
            self.spans[level] = np.minimum.reduceat(labels, start), np.maximum.reduceat(labels, start)
        low, high = self.spans[level]
        return (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])

    def link(self, distance: int) -> np.ndarray:
        """For each code the first code that it reaches in steps of at most ``distance`` bits."""
        labels, codes = np.arange(self.n), self.levels[0]["ones"]
        group = self.levels[0]["group"]
        side = np.flatnonzero((group[1:] == group[:-1]) & (np.bitwise_count(codes[1:] ^ codes[:-1]) <= distance))
        _union(labels, side, side + 1)
        self.spans = [None] * len(self.levels)
        top = np.arange(len(self.levels[-1]["group"]))
        stack = [(len(self.levels) - 1, top, top)]
        while stack:
            level, a, b = stack.pop()
            if len(a) > PAIRS_AT_ONCE:
                stack += [(level, a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE])
                          for i in range(0, len(a), PAIRS_AT_ONCE)]
                continue
            node = self.levels[level]
            apart = np.bitwise_count((node["ones"][a] & ~node["any"][b]) | (node["ones"][b] & ~node["any"][a]))
            near = (apart <= distance) & ~self._linked(level, a, b, labels)
            a, b = a[near], b[near]
            if not level:
                _union(labels, a, b)
                self.spans = [None] * len(self.levels)
            elif len(a):
                first = node["first"]
                wide, high = first[a + 1] - first[a], first[b + 1] - first[b]
                pair = np.repeat(np.arange(len(a)), wide * high)
                place = np.arange(len(pair)) - np.repeat(np.cumsum(wide * high) - wide * high, wide * high)
                x, y = first[a][pair] + place // high[pair], first[b][pair] + place % high[pair]
                once = (x < y) | ((x == y) & (level > 1))
                stack.append((level - 1, x[once], y[once]))
        return labels


def _band_links(distance: int):
    """Links within runs of equal (band, value) of the rows (band, code, node), sorted by both."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def index(parts) -> pa.RecordBatch:
            group, codes, nodes = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((gray_rank(codes), group))
            first = GrayIndex(group[order], codes[order]).link(distance)
            linked = np.flatnonzero(first != np.arange(len(first)))
            return pa.RecordBatch.from_pydict({"a": pa.array(nodes[order[linked]]), "b": pa.array(nodes[order[first[linked]]])})

        for batch in batches:
            group, codes, nodes = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("run", "code", "node"))
            if not len(group):
                continue
            held.append((group, codes.view(np.uint64), nodes))
            if sum(len(x[0]) for x in held) >= CODES_AT_ONCE:
                whole = int(np.searchsorted(group, group[-1]))  # the last run may go on
                if whole or held[0][0][0] != group[-1]:
                    parts = [tuple(x[:whole] for x in held.pop())]
                    kept = tuple(x[whole:] for x in (group, codes.view(np.uint64), nodes))
                    while held and held[-1][0][-1] == kept[0][0]:
                        last = held.pop()
                        cut = int(np.searchsorted(last[0], kept[0][0]))
                        parts.append(tuple(x[:cut] for x in last))
                        kept = tuple(np.concatenate(x) for x in zip(tuple(x[cut:] for x in last), kept))
                    yield index(held + parts[::-1])
                    held = [kept]
        if held:
            yield index(held)

    return link


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, code, component_id`` and the columns ``keep`` for every row of ``docs`` (``doc_id`` an integer, ``text``).

    Documents whose fingerprints differ in at most ``distance`` bits are linked; ``component_id``
    is the smallest ``doc_id`` reachable over links. Texts without words have fingerprint zero and
    are linked like others. Rows without an id get the component of their fingerprint, and a
    fingerprint that only such rows have links nothing (its component is null).
    """
    bands = distance + 1
    width = -(-BITS // bands)
    coded = stored(fingerprints(docs, shingle_words, keep), "fingerprints")
    distinct = coded.groupBy("code").agg(F.min("doc_id").cast("long").alias("node")).where("node is not null")
    runs = [(F.shiftrightunsigned("code", band * width).bitwiseAND(F.lit((1 << width) - 1))
             + F.lit(band << width)).cast("long") for band in range(bands)]
    dealt = distinct.select("code", "node", F.explode(F.array(*runs)).alias("run"))
    links = dealt.repartition("run").sortWithinPartitions("run").mapInArrow(_band_links(distance), "a long, b long")
    components = connected_components(links)
    found = distinct.join(components, "node", "left").select(
        "code", F.coalesce("component", "node").alias("component_id"))
    return coded.join(found, "code", "left").select("doc_id", "code", "component_id", *keep)


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id.

    Rows without an id stay.
    """
    grouped = near_copies(with_text_key(docs), shingle_words, distance, ("_text_key",))
    return without_rows(docs, grouped.where("doc_id <> component_id").select("doc_id", "_text_key"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and near-copy group of every document."""
    return near_copies(documents(spark, root)).select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
