"""Conversations as training text with a loss mask on what the assistant says.

A conversation is rendered whole and encoded once, with each token's character range. The
assistant's texts are sorted ranges of the rendered text; binary search finds the tokens that
overlap them. A token that also covers template characters is masked in, but its range is cut to
the text, so the text under the mask is exactly what the assistant said.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.pretokens import load_tokenizer
from hirelake.llm.tables import map_texts, stored

TURN, END = "### ", "</turn>"
LEARNED_ROLE = "assistant"

_CONTROL = rf"(?:{re.escape(TURN)}|{re.escape(END)})"
_PLAIN = re.compile(rf"(\\*{_CONTROL})")
_ESCAPED = re.compile(rf"\\(\\*{_CONTROL})")
_RENDERED = re.compile(rf"{re.escape(TURN)}([^:\n]*):\n(.*?)\n{re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with one more backslash before each control string, so that none stands bare."""
    return _PLAIN.sub(r"\\\1", text)


def unescape(text: str) -> str:
    """Undoes :func:`escape`."""
    return _ESCAPED.sub(r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The rendered (role, text) turns and the character ranges of the texts to learn."""
    parts, ranges, size = [], [], 0
    for role, text in turns:
        name = re.sub(r"[%:\n\\#<]", lambda m: f"%{ord(m[0]):02X}", role)
        head, body = f"{TURN}{name}:\n", escape(text)
        if role == LEARNED_ROLE and body:
            ranges.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, f"\n{END}\n"]
        size += sum(map(len, parts[-3:]))
    return "".join(parts), ranges


def parse(rendered: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    return [(unquote(role), unescape(text)) for role, text in _RENDERED.findall(rendered)]


def learned_tokens(ranges: list[tuple[int, int]], offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the tokens that overlap the ranges, and their character ranges cut to them.

    ``ranges`` and ``offsets`` (begin and end of each token) are sorted. Tokens that are parts of
    one character all have its range.
    """
    if not ranges:
        return np.empty(0, np.int64), np.empty((0, 2), np.int64)
    spans = np.array(ranges)
    first = np.searchsorted(offsets[:, 1], spans[:, 0], side="right")
    last = np.searchsorted(offsets[:, 0], spans[:, 1], side="left")
    number = last - first
    span = np.repeat(np.arange(len(spans)), number)
    token = np.arange(len(span)) - np.repeat(np.cumsum(number) - number, number) + first[span]
    cut = np.stack([np.maximum(offsets[token, 0], spans[span, 0]), np.minimum(offsets[token, 1], spans[span, 1])], 1)
    return token, cut


def format_conversations(conversations: DataFrame, tokenizer_json: str) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, ids, loss_mask, learned``.

    ``conversations`` has one row per turn (``conv_id``, ``turn``, ``role``, ``text``). ``loss_mask``
    has a 1 for each id to learn; ``learned`` has the character range under each of them. Null
    roles and texts count as empty. Turns with the same number, repeated rows too, all stay, in
    order of role and text. Turns without a ``conv_id`` form one conversation. A conversation is
    one text and one encoding, so a single task must be able to hold the longest.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    whole = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))
    id_type = conversations.schema["conv_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers.processors import ByteLevel
        tokenizer = load_tokenizer(tokenizer_json)
        tokenizer.encode_special_tokens = True  # their strings in a text are text
        tokenizer.post_processor = ByteLevel(trim_offsets=False)  # white space belongs to its token
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                columns = {"formatted": [], "ids": [], "loss_mask": [], "learned": []}
                rendered = [render([(t["role"], t["text"]) for t in turns]) for turns in rows.column("turns").to_pylist()]
                encoded = tokenizer.encode_batch([r[0] for r in rendered], add_special_tokens=False)
                for (formatted, ranges), found in zip(rendered, encoded):
                    token, cut = learned_tokens(ranges, np.array(found.offsets).reshape(-1, 2))
                    mask = np.zeros(len(found.ids), np.int8)
                    mask[token] = 1
                    for name, value in zip(columns, (formatted, found.ids, mask, cut.ravel())):
                        columns[name].append(value)
                types = (pa.string(), pa.list_(pa.int32()), pa.list_(pa.int8()), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict({"conv_id": rows.column("conv_id")} | {
                    name: pa.array(values, kind) for (name, values), kind in zip(columns.items(), types)})

    return map_texts(whole, encode, f"conv_id {id_type}, formatted string, ids array<int>, "
                                    "loss_mask array<tinyint>, learned array<int>")


def learned_text(formatted: str, learned: np.ndarray) -> str:
    """The text under the loss mask, from the character ranges of its tokens."""
    if not len(learned):
        return ""
    begin, end = learned[::2], learned[1::2]
    new = np.flatnonzero(np.r_[True, begin[1:] > end[:-1]])  # template characters lie between texts
    return "".join(unescape(formatted[a:b]) for a, b in zip(begin[new], np.maximum.reduceat(end, new)))


def conversation_digests(conversations: DataFrame, tokenizer_json: str) -> DataFrame:
    """Formats conversations, reads them back and returns digests of the turns and learned texts."""
    output = stored(format_conversations(conversations, tokenizer_json), "chat")
    id_type = output.schema["conv_id"].dataType.simpleString()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, learned in zip(batch.column("formatted"), batch.column("learned")):
                text = formatted.as_py()
                turns, loss = parse(text), learned_text(text, learned.values.to_numpy())
                rows.append((len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(loss),
                             digest(loss), len(text)))
            names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id")} | {
                name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(zip(names, types))})

    return output.select("conv_id", "formatted", "learned").mapInArrow(
        check, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
               "formatted_chars long")
