"""Removes passages that texts repeat, found with suffix arrays over shards of like-keyed windows.

A run of ``length`` bytes is repeated when the same bytes start anywhere else, in the same text or
another. Texts are cut into runs of windows keyed by their content (``repeat_windows``), so that equal
windows share a key. Only keys that occur twice go on. Their windows are shuffled by key into shards;
each shard's suffix array (``suffix_array``) tells which windows start twice. A content that many texts
share enters an array once, with its count, so groups of copies cost no more than one text.

A key held by very many different contents would fill a task. Its windows are compared one by one
instead, by 128 bits of hash, counted before and after a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.repeat_windows import keyed_windows
from hirelake.llm.suffix_array import repeated_starts
from hirelake.llm.tables import documents, map_texts, stored, stored_for_now, whole_text

LENGTH = 400
#: Bytes keyed together, and bytes sorted in one array (more only for a single key or text).
BYTES_AT_ONCE = 2 << 20
ARRAY_BYTES = 1 << 20
#: Different contents that one key may bring to an array.
CONTENTS_PER_KEY = 1000

WINDOWS = "row long, first int, last int, key long, content long"
FIELDS = ("key", "content", "copies", "crowded")
FOUND = "key long, content long, from int, to int"


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a string or binary column without nulls, and where each value ends."""
    _, offsets, data = column.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _find_windows(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _bytes(batch.column("text"))
            rows = batch.column("row").to_numpy()
            start = 0
            while start < len(rows):
                end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BYTES_AT_ONCE, "right")) - 1)
                at = offsets[start:end + 1] - offsets[start]
                first, last, key, content = keyed_windows(data[offsets[start]:offsets[end]], at[1:], length)
                text = np.searchsorted(at, first, "right") - 1
                yield pa.RecordBatch.from_pydict({
                    "row": rows[start + text], "first": (first - at[text]).astype(np.int32),
                    "last": (last - at[text]).astype(np.int32), "key": key.view(np.int64),
                    "content": content.view(np.int64)})
                start = end
    return find


def _cut_windows(length: int):
    """The bytes of each listed run of windows."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch.column("text"), batch.column("places")):
                data, places = text.as_buffer().to_pybytes(), places.values
                for start in range(0, len(places), 5000):
                    found = places.slice(start, 5000)
                    first, last = found.field("first").to_pylist(), found.field("last").to_pylist()
                    yield pa.RecordBatch.from_pydict({name: found.field(name) for name in FIELDS} | {
                        "bytes": pa.array([data[a:b + length] for a, b in zip(first, last)], pa.binary())})
    return cut


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2] - 1


def _sort_shard(keys: list, contents: list, copies: list, texts: list, length: int) -> pa.RecordBatch:
    """Which windows of the texts occur twice, each text counted as often as it has copies."""
    ends = np.cumsum([len(text) + 1 for text in texts])
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.uint16) + np.uint16(1)
    symbols[ends - 1] = 0
    repeated = repeated_starts(symbols, length)
    begins = np.append(0, ends[:-1])
    for i in np.flatnonzero(np.array(copies) > 1):
        repeated[begins[i]:ends[i] - length] = True
    from_, to = _runs(repeated)
    text = np.searchsorted(ends, from_, "right")
    begin = begins[text]
    return pa.RecordBatch.from_pydict({
        "key": np.array(keys, np.int64)[text], "content": np.array(contents, np.int64)[text],
        "from": (from_ - begin).astype(np.int32), "to": (to - begin).astype(np.int32)})


def _sort_shards(length: int):
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = ([], [], [], []), 0
        for batch in batches:
            for row in zip(*(batch.column(name).to_pylist() for name in ("key", "content", "copies", "bytes"))):
                if size > ARRAY_BYTES and row[0] != shard[0][-1]:
                    yield _sort_shard(*shard, length)
                    shard, size = ([], [], [], []), 0
                for values, value in zip(shard, row):
                    values.append(value)
                size += len(row[3])
        if size:
            yield _sort_shard(*shard, length)
    return sort


def _hash_windows(length: int):
    """Each single window of the texts, with 128 bits of hash."""
    def hash_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("bytes").to_pylist()
            counts = [len(text) - length + 1 for text in texts]
            windows = [text[i:i + length] for text, n in zip(texts, counts) for i in range(n)]
            of = pa.array(np.repeat(np.arange(len(texts)), counts))
            yield pa.RecordBatch.from_pydict({name: batch.column(name).take(of) for name in FIELDS[:3]} | {
                "at": pa.array([i for n in counts for i in range(n)], pa.int32()),
                "digest": pa.array([hashlib.blake2b(w, digest_size=16).digest() for w in windows], pa.binary())})
    return hash_


def repeated_spans(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """``row, start, end``: bytes of ``rows`` (``row`` unique, ``text`` not null) that are repeated.

    Spans may touch or overlap; together they cover each byte of every repeated window.
    """
    with ExitStack() as steps:
        with stored_for_now(map_texts(rows.select("row", "text"), _find_windows(length), WINDOWS), "windows") as every:
            # Most keys occur once; their windows are left out before anything else is gathered.
            often = every.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
            windows = stored(every.join(often, "key", "left_semi"), "like-keyed-windows")
        grouped = windows.groupBy("key", "content").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "first", "last")).alias("place"))
        contents = steps.enter_context(
            stored_for_now(grouped.select("key", "content", "copies", "place.*"), "window-contents"))
        crowds = steps.enter_context(stored_for_now(contents.groupBy("key").agg(F.count(F.lit(1)).alias("n_contents")).where(
            F.col("n_contents") > CONTENTS_PER_KEY), "crowded-keys"))
        shared = contents.join(crowds, "key", "left").withColumn("crowded", F.col("n_contents").isNotNull())
        # The list of a text's windows is never longer than the text.
        places = shared.groupBy("row").agg(F.collect_list(F.struct(*FIELDS, "first", "last")).alias("places"))
        cut = steps.enter_context(stored_for_now(
            map_texts(rows.join(places, "row").select("text", "places"), _cut_windows(length),
                      "key long, content long, copies long, crowded boolean, bytes binary"), "shared-windows"))

        sorted_ = cut.where("not crowded").repartition("key").sortWithinPartitions("key").mapInArrow(
            _sort_shards(length), FOUND)
        single = map_texts(cut.where("crowded"), _hash_windows(length),
                           "key long, content long, copies long, at int, digest binary")
        twice = single.groupBy("digest").agg(F.sum("copies").alias("n")).where("n > 1").select("digest")
        compared = single.join(twice, "digest").select(
            "key", "content", F.col("at").alias("from"), F.col("at").alias("to"))
        found = stored(sorted_.unionByName(compared), "repeated-windows")
    return windows.join(found, ["key", "content"]).select(
        "row", (F.col("first") + F.col("from")).alias("start"), (F.col("first") + F.col("to") + length).alias("end"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            data, at, parts, runs = text.as_buffer().to_pybytes(), 0, [], []
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if runs and start <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], end)
                else:
                    runs.append({"start": start, "end": end})
            for run in runs:
                parts.append(data[at:run["start"]])
                at = run["end"]
            kept.append(b"".join([*parts, data[at:]]))
            removed.append(runs)
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(
            [len(t.as_buffer()) for t in batch.column("text")], pa.int64()), "kept": pa.array(kept, pa.binary()),
            "removed": pa.array(removed, spans_type)})


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, kept, removed`` for every row of ``docs`` (``doc_id``, ``text``).

    ``removed`` lists the maximal runs of bytes that repeated windows cover; ``kept`` holds the other
    bytes joined, which may split a character. A null text counts as empty; texts shorter than
    ``length`` stay whole. Rows that repeat a text, an id or both each count as a text of their own, so
    they lose all that they share. Other columns are ignored.
    """
    rows = stored(docs.select("doc_id", whole_text().alias("text"), F.monotonically_increasing_id().alias("row")), "texts")
    spans = repeated_spans(rows, length).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(rows.join(spans, "row", "left").select("doc_id", "text", "spans"), _remove,
                     f"doc_id {id_type}, n_bytes long, kept binary, removed array<struct<start:int,end:int>>")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and the SHA-256 of what is left."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return remove_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
