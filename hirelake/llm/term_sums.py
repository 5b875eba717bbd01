"""Per-document sums of values that depend on the term alone.

Many document measures are sums over terms: token counts over pre-tokens, log probabilities over
words. Working out the values once per distinct term, instead of once per occurrence, takes three
steps, none of which holds the corpus vocabulary in one place:

1. ``count_terms`` splits batches of texts. A batch keeps its distinct terms once, and for every
   document the places of its terms in that list with their frequencies.
2. ``term_values`` deals the batches' terms out by hash, so each distinct term meets one task,
   which values it once and answers every batch that holds it. A frequent term costs one entry
   per batch, not one per occurrence.
3. ``sum_terms`` joins the answers to their batch and sums frequency times value per document.

Long columns travel as compressed Arrow arrays. Documents are told apart by their place in the
batch, so null or repeated ids need no care.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelake.llm.tables import map_texts, stored, whole_text

#: Bytes of text whose terms one batch holds; bounds a Python worker's memory.
BATCH_BYTES = 16 << 20
#: Hash groups of terms for each shuffle partition, so that partitions come out even.
GROUPS_PER_PARTITION = 4
#: Batch number of vocabulary rows.
VOCABULARY = -1


def packed(values: pa.Array) -> bytes:
    """One Arrow array, compressed."""
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays([values], ["v"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.Array:
    with pa.ipc.open_stream(data) as stream:
        return stream.read_next_batch().column(0)


def _narrow(values: np.ndarray) -> pa.Array:
    """Non-negative integers in the smallest type that holds them."""
    return pa.array(values.astype(np.min_scalar_type(int(values.max(initial=0)))))


def _gathered(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[list[pa.RecordBatch]]:
    """Runs of consecutive batches that hold ``limit`` bytes of text or a little more."""
    held, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 100):
            held.append(batch.slice(start, 100))
            size += pc.sum(held[-1].column("n_bytes")).as_py()
            if size >= limit:
                yield held
                held, size = [], 0
    if held:
        yield held


def count_terms(docs: DataFrame, make_split: Callable[[], Callable[[str], list[str]]],
                label: str, counted: Column | None = None,
                tally: Callable[..., np.ndarray] | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Batches of documents with their distinct terms and per-document frequencies, stored.

    ``make_split`` is called once per task and returns the function that splits a text. With
    ``counted``, a condition on documents, ``tally`` sums those documents up: it gets the document,
    term and frequency of each of their pairs and the number of terms, and returns an integer row
    for every term.
    """
    texts = docs.select("doc_id", whole_text().alias("text"),
                        F.octet_length(whole_text()).cast("long").alias("n_bytes"),
                        (F.lit(False) if counted is None else counted).alias("counted"))
    groups = GROUPS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_totals = counted is not None
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = (f"batch long, doc_id array<{id_type}>, n_bytes array<long>, n_terms int, "
              "terms array<binary>, totals array<binary>, gaps binary, counts binary")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = make_split()
        first = TaskContext.get().partitionId() << 32
        for number, parts in enumerate(_gathered(batches, batch_bytes)):
            chunks, sizes = [], []
            for text in (text for part in parts for text in part.column("text")):
                terms = split(text.as_py())
                chunks.append(pa.array(terms, pa.string()))
                sizes.append(len(terms))
            documents = {name: pa.concat_arrays([part.column(name) for part in parts]) for name in ("doc_id", "n_bytes")}
            coded = pa.concat_arrays(chunks).dictionary_encode()
            terms = coded.dictionary
            group = np.fromiter((zlib.crc32(t.encode()) % groups for t in terms.to_pylist()), np.int64, len(terms))
            order = np.argsort(group, kind="stable")
            terms, ends = terms.take(pa.array(order)), np.cumsum(np.bincount(group, minlength=groups))
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            places = np.repeat(np.arange(len(sizes), dtype=np.int64), sizes) * max(1, len(terms))
            places += rank[coded.indices.to_numpy()]
            places, counts = np.unique(places, return_counts=True)
            cuts = [(a, b) for a, b in zip([0, *ends], ends)]
            totals = [None] * len(cuts)
            if with_totals:
                owner, term = np.divmod(places, max(1, len(terms)))
                chosen = pa.concat_arrays([part.column("counted") for part in parts]).to_numpy(zero_copy_only=False)
                pair = chosen[owner].astype(bool)
                total = tally(owner[pair], term[pair], counts[pair], len(terms))
                totals = [packed(_narrow(total[a:b].ravel())) if b > a else None for a, b in cuts]
            yield pa.RecordBatch.from_pydict({
                "batch": pa.array([first + number]),
                **{name: pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), column)
                   for name, column in documents.items()},
                "n_terms": pa.array([len(terms)], pa.int32()),
                "terms": pa.array([[packed(terms[a:b]) if b > a else None for a, b in cuts]], pa.list_(pa.binary())),
                "totals": pa.array([totals], pa.list_(pa.binary())),
                "gaps": pa.array([packed(_narrow(np.diff(places, prepend=0)))]),
                "counts": pa.array([packed(_narrow(counts))])})
            del chunks, parts, coded, terms, places
            pa.default_memory_pool().release_unused()

    return stored(map_texts(texts, count, schema), label)


def _dealt(batches: DataFrame) -> DataFrame:
    """One row per batch and hash group of terms."""
    both = F.posexplode(F.arrays_zip("terms", "totals")).alias("group", "part")
    return batches.select("batch", both).select("batch", "group", "part.*").where("terms is not null")


def vocabulary(batches: DataFrame, label: str) -> DataFrame:
    """The distinct terms of all batches with their total frequencies, by hash group, stored."""
    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[int, tuple[dict[str, int], list[np.ndarray]]] = {}
        for row in (r for batch in rows for r in batch.to_pylist()):
            place, sums = groups.setdefault(row["group"], ({}, [np.empty((0, 1), np.int64)]))
            terms = unpacked(row["terms"]).to_pylist()
            more = unpacked(row["totals"]).to_numpy().astype(np.int64).reshape(len(terms), -1)
            at = np.fromiter((place.setdefault(term, len(place)) for term in terms), np.int64, len(terms))
            if len(place) > len(sums[0]):
                grown = np.zeros((2 * len(place), more.shape[1]), np.int64)
                grown[:len(sums[0])] = sums[0]
                sums[0] = grown
            sums[0][at] += more  # a batch has each term once
        for group, (place, sums) in groups.items():
            yield pa.RecordBatch.from_pydict({
                "batch": [VOCABULARY], "group": pa.array([group], pa.int32()),
                "terms": [packed(pa.array(place, pa.string()))], "totals": [packed(_narrow(sums[0][:len(place)].ravel()))]})

    schema = "batch long, group int, terms binary, totals binary"
    return stored(_dealt(batches).repartition("group").mapInArrow(add, schema), label)


def term_values(batches: DataFrame, make_value: Callable[[], Callable[..., np.ndarray]],
                words: DataFrame | None = None) -> DataFrame:
    """(batch, group, found): the values of each batch's terms, each distinct term valued once.

    ``make_value`` is called once per task and returns a function from terms to an array with one
    row for each. With ``words``, a :func:`vocabulary`, that function also gets the terms' totals.
    """
    dealt = _dealt(batches)
    if words is None:
        dealt = dealt.repartition("group")
    else:  # a group's vocabulary comes before the batches that ask for it
        dealt = dealt.unionByName(words).repartition("group").sortWithinPartitions("group", "batch")

    def answer(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value, place, found = make_value(), {}, None
        for row in (r for batch in rows for r in batch.to_pylist()):
            terms = unpacked(row["terms"]).to_pylist()
            if row["batch"] == VOCABULARY:
                place = dict(zip(terms, range(len(terms))))
                found = value(terms, unpacked(row["totals"]).to_numpy().astype(np.int64).reshape(len(terms), -1))
                continue
            if new := [term for term in terms if term not in place]:
                place.update(zip(new, range(len(place), len(place) + len(new))))
                more = value(new)
                if found is None:
                    found = np.empty((0, *more.shape[1:]), more.dtype)
                if len(place) > len(found):  # room for twice as many, so that growing stays linear
                    found = np.concatenate([found, np.empty((len(place), *more.shape[1:]), more.dtype)])
                found[len(place) - len(new):len(place)] = more
            values = found[np.fromiter(map(place.__getitem__, terms), np.int64, len(terms))]
            yield pa.RecordBatch.from_pydict({"batch": [row["batch"]], "group": pa.array([row["group"]], pa.int32()),
                                              "found": [packed(pa.array(values.ravel()))]})

    return dealt.mapInArrow(answer, "batch long, group int, found binary")


def sum_terms(batches: DataFrame, values: DataFrame,
              measure: Callable[[np.ndarray, np.ndarray, np.ndarray, int], dict[str, np.ndarray]],
              columns: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` and what ``measure`` makes of its terms.

    ``measure`` gets, for every pair of document and distinct term, the document's place, the
    frequency and the term's values, and the number of documents; it returns one array per column
    named in ``columns``.
    """
    gathered = values.groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("group", "found"))).alias("found"))
    joined = batches.drop("terms", "totals").join(gathered.select("batch", F.col("found.found").alias("found")), "batch", "left")
    id_type = batches.schema["doc_id"].dataType.elementType.simpleString()
    names = StructType.fromDDL(columns).names

    def add_up(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rows:
            for i in range(chunk.num_rows):
                row = {name: chunk.column(name)[i] for name in chunk.schema.names}
                ids, width = row["doc_id"].values, row["n_terms"].as_py()
                places = np.cumsum(unpacked(row["gaps"].as_py()).to_numpy(), dtype=np.int64)
                counts = unpacked(row["counts"].as_py()).to_numpy().astype(np.int64)
                found = np.concatenate([unpacked(x).to_numpy() for x in row["found"].as_py() or ()] or [np.empty(0)])
                owner, term = np.divmod(places, max(1, width))
                value = found.reshape(width, -1)[term] if width else np.empty((0, 1))
                sums = measure(owner, counts, value, len(ids))
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "n_bytes": row["n_bytes"].values}
                                                 | {name: pa.array(sums[name]) for name in names})

    return joined.mapInArrow(add_up, f"doc_id {id_type}, n_bytes long, {columns}")
