"""Periodic runs of words, found while the words arrive.

A run is a stretch that repeats itself at least once, as "so on and so on and" does with period 3,
and that no neighbouring word continues. Scraped pages are full of them: menus, tickers, generated
text. ``collapse_runs`` finds every run and leaves one round of each.

A run starts with a square, some words twice in a row. :class:`SquareCatcher` keeps a catcher for
every completed block of 1, 2, 4, ... words. The first half of a square of period p wholly holds a
block of b words, b being the power of two with 2b - 1 <= p <= 4b - 2, so only the catchers of that
size need to look for p, and only while the next 4b words arrive. A new word thus completes, for
each block size, one window that is compared with two blocks. Where they are equal, the comparison
is carried on word by word to both sides, which yields the run that the square belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.tables import map_texts, whole_text

#: A run has at least this many words.
MIN_WORDS = 12
#: Words that one catcher follows before a new one takes over at the next document; bounds memory.
STREAM_WORDS = 1 << 18

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
#: Odd factors that mix the names of two halves into the name of a window.
_LEFT, _RIGHT, _WHOLE = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of windows from the names of their halves; equal windows have equal names."""
    name = left * _LEFT + right * _RIGHT
    name ^= name >> np.uint64(32)
    name *= _WHOLE
    return name ^ (name >> np.uint64(29))


class SquareCatcher:
    """Follows a growing sequence of words, given as unsigned 64-bit numbers, and collects its runs.

    Runs of more than ``longest`` words may be missed. Windows are compared by 64-bit names.
    """

    def __init__(self, longest: int) -> None:
        self.size = 0
        #: For each block size (1, 2, 4, ...), the names of all windows of that many words.
        self.names = [np.empty(0, np.uint64) for _ in range(max(1, (longest // 2 + 1).bit_length() - 1))]
        #: Stretches still growing, and the runs that have ended: rows of start, end and period.
        self.open = np.empty((0, 3), np.int64)
        self.ended = [self.open]

    def append(self, words: np.ndarray) -> None:
        """Takes the next words, one or many."""
        known = [len(names) for names in self.names]
        self.size += len(words)
        for level, (names, n) in enumerate(zip(self.names, known)):
            if level == 0:
                new = words.astype(np.uint64)
            else:
                half, lower = 1 << (level - 1), self.names[level - 1]
                new = _joined(lower[n:max(n, len(lower) - half)], lower[n + half:])
            self.names[level] = np.concatenate([names, new]) if n else new
        caught = [self._caught(level, n) for level, n in enumerate(known)]
        stretches = self._continued(np.concatenate([self.open, *caught]))
        growing = stretches[:, 1] == self.size
        self.open = stretches[growing]
        self.ended.append(_squares(stretches[~growing]))

    def _caught(self, level: int, known: int) -> np.ndarray:
        """Stretches that start to repeat in the windows from number ``known`` on."""
        size, names, out = 1 << level, self.names[level], []
        window = np.arange(max(known, 2 * size - 1), len(names))
        nearest = (window - (2 * size - 1)) >> level << level
        for block in (nearest, nearest - size):
            found = np.flatnonzero((names[window] == names[block]) & (block >= 0))
            at, start = window[found], block[found]
            # If the block before repeats at the same distance, its catcher has this stretch already.
            first = (start < size) | (names[at - size] != names[start - size])
            at, start = at[first], start[first]
            period = at - start
            for below in reversed(range(level)):
                step = 1 << below
                moved = np.maximum(start - step, 0)
                same = (start >= step) & (self.names[below][moved] == self.names[below][moved + period])
                start = np.where(same, moved, start)
            out.append(np.stack([start, at + size, period], axis=1))
        return np.concatenate(out)

    def _continued(self, stretches: np.ndarray) -> np.ndarray:
        """The stretches, each as far as the words so far repeat."""
        start, end, period = stretches.T
        for level in reversed(range(len(self.names))):
            step, names = 1 << level, self.names[level]
            more = np.arange(len(end))
            while len(more := more[end[more] + step <= self.size]):
                more = more[names[end[more]] == names[end[more] - period[more]]]
                end[more] += step
        return np.stack([start, end, period], axis=1)

    def runs(self) -> np.ndarray:
        """The runs so far by start and end: rows of start, end and smallest period."""
        found = np.concatenate([*self.ended, _squares(self.open)])
        found = found[np.lexsort(found.T[::-1])]
        # A stretch that repeats after p words also does after 2p, 3p, ...: the smallest counts.
        new = np.ones(len(found), bool)
        new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
        return found[new]


def _squares(stretches: np.ndarray) -> np.ndarray:
    return stretches[stretches[:, 1] - stretches[:, 0] >= 2 * stretches[:, 2]]


def _collapse(ids: list, texts: list[list[bytes]], schema: pa.Schema) -> pa.RecordBatch:
    """Runs and collapsed text of some documents, given as lists of words."""
    sizes = np.array([len(words) for words in texts])
    coded = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode()
    # One catcher follows all texts. After each comes a number of its own, which nothing repeats.
    ends = np.cumsum(sizes + 1) - 1
    stream = np.empty(ends[-1] + 1, np.uint64)
    stream[ends] = np.arange(len(texts)) + len(coded.dictionary)
    inside = np.ones(len(stream), bool)
    inside[ends] = False
    stream[inside] = coded.indices.to_numpy()
    catcher = SquareCatcher(int(sizes.max()))
    catcher.append(stream)
    runs = catcher.runs()
    runs = runs[runs[:, 1] - runs[:, 0] >= MIN_WORDS]
    doc = np.searchsorted(ends, runs[:, 0])
    change = np.zeros(len(stream) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    collapsed = [b" ".join(words) for words in texts]
    for i in np.unique(doc).tolist():
        here = kept[ends[i] - sizes[i]:ends[i]]
        collapsed[i] = b" ".join([texts[i][place] for place in np.flatnonzero(here)])
    order = np.lexsort((runs[:, 2], runs[:, 0]))
    start, end, period = runs[order].T
    columns = [pa.array(x) for x in (start - (ends - sizes)[doc[order]], end - start, period)]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(texts)))])
    listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(RUN)))
    return pa.RecordBatch.from_arrays([pa.array(ids, schema.field(0).type), listed,
                                       pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def _collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, held = [], [], 0
        for doc, text in zip(*batch.columns):
            ids.append(doc.as_py())
            texts.append(text.as_py().encode().split())
            held += len(texts[-1])
            if held >= STREAM_WORDS:
                yield _collapse(ids, texts, batch.schema)
                ids, texts, held = [], [], 0
        if ids:
            yield _collapse(ids, texts, batch.schema)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text with one round of each left.

    ``doc_id``, ``runs`` (by start, then period: ``start`` counted in words from 0, ``length`` and
    smallest ``period``) and ``collapsed`` (the words left, joined by one space) for every row of
    ``docs`` (``doc_id``, ``text``). Words are divided by spaces and U+0009 to U+000D. A run has at
    least ``MIN_WORDS`` words and twice its period. A null text counts as empty and has no runs. Rows
    with null or repeated ids are treated like others; further columns are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", whole_text().alias("text")), _collapse_batches,
                     f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text, for each row."""
    found = collapse_runs(docs)
    # Of equally long runs the first one counts, then that of the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
