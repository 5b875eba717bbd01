"""Token ids of documents in Parquet files that can be read in part.

One row per document, in ascending id order over all files: its id, its token count, its offset in
the file, and a list column with the ids. The ids are dictionary-encoded (16 bits each for a
vocabulary of 50,000), the other columns delta-encoded. Row groups are small and pages hold few
rows, so with Parquet's page index a reader that wants some documents, or only the counts, skips
the rest.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.pretokens import PIECE, PLAIN, Memo, byte_characters, load_tokenizer, special_tokens, splitter
from hirelake.llm.tables import documents, map_texts, whole_text
from hirelake.llm.token_counts import read_tokenizer
from hirelake.session import new_run_folder

#: Id appended to every document.
END_ID = 0
#: Pieces, and pre-tokens of other texts, whose ids a worker remembers before it starts afresh.
PIECES_REMEMBERED = 1_000_000
TERMS_REMEMBERED = 200_000

#: Texts encoded together.
TEXTS_AT_ONCE = 500

FILE_OPTIONS = {
    "parquet.writer.version": "v2",  # delta encoding for integers without a dictionary
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}

#: Encoders of this worker process, by tokenizer definition; they outlive a task.
_encoders: dict[str, Callable[[str], bytes]] = {}


def encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian 32-bit integers.

    Each different part of a text is encoded once and remembered. Plain texts are cut into pieces,
    which the tokenizer's model encodes alone; pre-tokens of others go through the whole tokenizer.
    """
    tokenizer, specials = load_tokenizer(tokenizer_json), special_tokens(tokenizer_json)
    split, model, characters = splitter(specials), tokenizer.model, byte_characters()

    def encode_piece(piece: str) -> bytes:
        spelled = piece.encode().decode("latin-1").translate(characters)
        return array("I", [token.id for token in model.tokenize(spelled)]).tobytes()

    def encode_term(term: str) -> bytes:
        return array("I", tokenizer.encode(term, add_special_tokens=False).ids).tobytes()

    pieces, terms = Memo(encode_piece, PIECES_REMEMBERED), Memo(encode_term, TERMS_REMEMBERED)

    def encode(text: str) -> bytes:
        if PLAIN.fullmatch(text) and not any(special in text for special in specials):
            return b"".join(map(pieces.__getitem__, PIECE.findall(text)))
        return b"".join(map(terms.__getitem__, split(text)))

    return encode


def write_token_ids(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = END_ID) -> None:
    """Writes the ids of every row of ``docs`` (``doc_id``, ``text``) to ``folder``.

    A null text counts as empty and holds only the end id. Rows without an id come first; rows
    that repeat an id follow each other, ordered by text.
    """
    end = np.array([end_id], "<u4").tobytes()
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoders.get(tokenizer_json) or _encoders.setdefault(tokenizer_json, encoder(tokenizer_json))
        offset, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE)
                coded = [encode(text) + end for text in rows.column("text").to_pylist()]
                sizes = np.array([len(c) // 4 for c in coded], np.int64)
                ends = np.cumsum(sizes)
                ids = pa.array(np.frombuffer(b"".join(coded), "<i4"))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "part": pa.array(np.full(len(sizes), part, np.int32)),
                    "offset": pa.array(offset + ends - sizes), "n_tokens": pa.array(sizes),
                    "ids": pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), ids)})
                offset += int(ends[-1])

    ordered = docs.select("doc_id", whole_text().alias("text")).repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text")
    coded = map_texts(ordered, encode_split, f"doc_id {id_type}, part int, offset long, n_tokens long, ids array<int>")
    coded.write.options(**FILE_OPTIONS).parquet(folder)


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in ``folder``.

    ``start`` counts the ids of all documents before it. It is summed from one row per part, so
    reading counts and starts doesn't touch the ids.
    """
    rows = spark.read.parquet(folder)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    # One row per writing task, so its size is bounded by the session's partition count; joining by
    # shuffle would move all ids.
    return rows.join(F.broadcast(starts), "part").select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with the CRC-32 of each row's ids (little-endian, 32 bits) in place of ``ids``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            columns = {name: batch.column(name) for name in batch.schema.names if name != "ids"}
            yield pa.RecordBatch.from_pydict(columns | {"ids_crc32": pa.array(sums, pa.int64())})

    kept = tokens.drop("ids").schema
    return tokens.mapInArrow(check, kept.add("ids_crc32", "long"))


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Writes the token ids of all documents and returns their places and checksums as read back."""
    folder = new_run_folder(spark, "token-ids")
    write_token_ids(documents(spark, root), read_tokenizer(), folder)
    return checksums(read_token_ids(spark, folder))
