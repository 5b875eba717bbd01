"""Best-fit packing of documents into sequences of several permitted lengths, measured in tokens.

Each task packs the documents of its own input split, longest first within a window, so packing
needs no shuffle and no group can grow large. A document goes to the open sequence that it fills
best. If none has room, a new one opens. All permitted lengths are weighed for it together: each is
filled, as a trial, with documents that no open sequence counts on yet, and the one that costs least
for each token is opened. Once packing ends every sequence shrinks to the shortest permitted length
that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from hirelake.llm.pretokens import PIECE, PLAIN, Memo, byte_characters, load_tokenizer, special_tokens, splitter
from hirelake.llm.tables import documents, map_texts, whole_text
from hirelake.llm.token_counts import read_tokenizer

#: Permitted sequence lengths, in tokens.
LENGTHS = (512, 1024, 2048, 4096)
#: Cost of a sequence of n tokens: n * (1 + n / ATTENTION_TOKENS), as attention grows with the square.
ATTENTION_TOKENS = 16_384
#: Cost of starting a sequence, in tokens: kernel launches and padding to whole tiles.
SEQUENCE_COST = 64
#: Bytes of text packed together; bounds a Python worker's memory.
WINDOW_BYTES = 16 << 20
#: Pieces of text whose token counts a worker remembers before it starts afresh.
PIECES_REMEMBERED = 1_000_000

SEQUENCE = ("sequence_id long, capacity int, used int, "
            "parts array<struct<doc_id:{id},first_token:long,n_tokens:int,text:string>>")

#: Token counters of this worker process, by tokenizer definition; they outlive a task.
_counters: dict[str, TokenCounter] = {}


def sequence_cost(length: int) -> float:
    return SEQUENCE_COST + length * (1 + length / ATTENTION_TOKENS)


class TokenCounter:
    """Counts a text's tokens from those of its pieces, each of which is tokenized once."""

    def __init__(self, tokenizer_json: str) -> None:
        tokenizer, self.specials = load_tokenizer(tokenizer_json), special_tokens(tokenizer_json)
        model, characters = tokenizer.model, byte_characters()
        self.split = splitter(self.specials)
        self.pieces = Memo(lambda piece: len(model.tokenize(piece.encode().decode("latin-1").translate(characters))),
                           PIECES_REMEMBERED)
        self.terms = Memo(lambda term: len(tokenizer.encode(term, add_special_tokens=False)), PIECES_REMEMBERED)

    def count(self, text: str) -> int:
        if PLAIN.fullmatch(text) and not any(special in text for special in self.specials):
            return sum(map(self.pieces.__getitem__, PIECE.findall(text)))
        return sum(map(self.terms.__getitem__, self.split(text)))

    def cut(self, text: str, longest: int) -> Iterator[tuple[str, int]]:
        """Parts of at most ``longest`` tokens each, and their token counts.

        Parts end between pre-tokens. One that is too long itself is cut every ``longest`` / 4
        characters, which can't have more tokens than bytes.
        """
        step = max(1, longest // 4)
        start = at = held = 0
        for term in self.split(text):
            whole = self.terms[term] <= longest
            for part in [term] if whole else [term[i:i + step] for i in range(0, len(term), step)]:
                n = self.terms[part]
                if held + n > longest:
                    yield text[start:at], held
                    start, held = at, 0
                at, held = at + len(part), held + n
        yield text[start:], held


class Waiting:
    """Documents not packed yet, by size: those that an open sequence counts on, and the free ones."""

    def __init__(self, sizes: np.ndarray, longest: int) -> None:
        self.free = np.bincount(sizes, minlength=longest + 1).tolist()
        self.promised = [0] * len(self.free)
        self.smaller = list(range(len(self.free)))  # leads to the next smaller size that may have free ones

    def largest(self, size: int) -> int:
        """The largest size of a free document up to ``size``, or 0."""
        path = []
        while size and not self.free[size]:
            path.append(size)
            size = self.smaller[size] if self.smaller[size] < size else size - 1
        for passed in path:
            self.smaller[passed] = size
        return size

    def trial(self, room: int) -> list[tuple[int, int]]:
        """Sizes and numbers of free documents that fill ``room``, the largest first."""
        taken, size = [], self.largest(room)
        while size:
            n = min(self.free[size], room // size)
            taken.append((size, n))
            room -= n * size
            size = self.largest(min(room, size - 1))
        return taken

    def promise(self, taken: list[tuple[int, int]]) -> None:
        for size, n in taken:
            self.free[size] -= n
            self.promised[size] += n

    def leave(self, size: int, promised: bool) -> None:
        """A document is packed: one of those promised if there are any and ``promised`` is true."""
        held = self.promised if self.promised[size] and (promised or not self.free[size]) else self.free
        held[size] -= 1


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[list[list[int]], list[int]]:
    """Items of each bin, and each bin's final capacity. Sizes are 1 to the largest length."""
    lengths = tuple(sorted(lengths))
    shrunk = lambda used: lengths[bisect_left(lengths, used)]
    waiting = Waiting(sizes, lengths[-1])
    bins: list[list[int]] = []
    used: list[int] = []
    room: list[tuple[int, int]] = []  # (free tokens, bin), sorted
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        at = bisect_left(room, (size, -1))
        waiting.leave(size, promised=at < len(room))
        if at < len(room):
            free, number = room.pop(at)
        else:
            trials = []
            for length in lengths[bisect_left(lengths, size):]:
                taken = waiting.trial(length - size)
                filled = size + sum(n * each for each, n in taken)
                trials.append((sequence_cost(shrunk(filled)) / filled, length, taken))
            _, free, taken = min(trials)
            waiting.promise(taken)
            number = len(bins)
            bins.append([])
            used.append(0)
        bins[number].append(item)
        used[number] += size
        if free > size:
            insort(room, (free - size, number))
    return bins, [shrunk(n) for n in used]


def pack(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, tokenizer_json: str | None = None) -> DataFrame:
    """One row per sequence: ``sequence_id, capacity, used`` and ``parts``.

    Tokens are those of the given tokenizer definition, by default the one ``read_tokenizer`` finds.

    A part is a document, or a run of tokens of one that is longer than every permitted length;
    ``first_token`` counts the document's tokens before it. Each part takes one place more than it
    has tokens, for the token that ends it. The whole text of every row of ``docs`` (``doc_id``,
    ``text``) is in the sequences once. Empty texts, null ones included, are in none. Rows with null
    or repeated ids are packed like others, and other columns are ignored. Which documents share a
    sequence depends on how the input is split.
    """
    tokenizer_json, longest = tokenizer_json or read_tokenizer(), max(lengths) - 1
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def window(parts: list[tuple], kind: pa.DataType, number: int) -> pa.RecordBatch:
        sizes = np.array([part[2] + 1 for part in parts])
        bins, capacities = best_fit(sizes, lengths)
        order = [parts[i] for items in bins for i in items]
        columns = [pa.array(c, t) for c, t in zip(zip(*order), (kind, pa.int64(), pa.int32(), pa.string()))]
        held = pa.StructArray.from_arrays(columns, ["doc_id", "first_token", "n_tokens", "text"])
        starts = np.cumsum([0, *map(len, bins)])
        return pa.RecordBatch.from_pydict({
            "sequence_id": pa.array(np.arange(number, number + len(bins))), "capacity": pa.array(capacities, pa.int32()),
            "used": pa.array([int(sizes[items].sum()) for items in bins], pa.int32()),
            "parts": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), held)})

    def pack_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(tokenizer_json) or _counters.setdefault(tokenizer_json, TokenCounter(tokenizer_json))
        number, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                n, first = counter.count(text), 0
                for part, n in [(text, n)] if n <= longest else counter.cut(text, longest):
                    parts.append((doc, first, n, part))
                    first += n
                size += len(text)
                if size >= WINDOW_BYTES:
                    packed = window(parts, kind, number)
                    number, parts, size = number + packed.num_rows, [], 0
                    yield packed
        if parts:
            yield window(parts, kind, number)

    texts = docs.select("doc_id", whole_text().alias("text")).where("text <> ''")
    return map_texts(texts, pack_split, SEQUENCE.format(id=id_type))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack(documents(spark, root))
