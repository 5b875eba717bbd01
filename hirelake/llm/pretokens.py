"""Splitting text where a byte-level BPE tokenizer can be run on the parts alone.

The tokenizer's own splitting never joins a character to white space that follows it, and joins
at most one space to what comes after. A run of other characters with one leading space is
therefore tokenized alike alone and in its text, and so is each run of white space cut the
tokenizer's way. Only the fixed set of white-space characters matters here, so the cut doesn't
depend on the Unicode version of the letters.
"""

from __future__ import annotations

import json
import os
import re

#: Characters with the Unicode property White_Space.
WHITE_SPACE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

PRETOKEN = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")


def special_tokens(tokenizer_json: str) -> list[str]:
    """Strings that the tokenizer of this definition takes out of a text before splitting it."""
    return [token["content"] for token in json.loads(tokenizer_json)["added_tokens"]]


def splitter(specials: list[str]):
    """A function from a text to its pre-tokens; joined, they are the text.

    White space beside a special string is cut as at the end of a text, so such texts are first
    cut at those strings, each of which stays a pre-token of its own.
    """
    cut = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None
    findall = PRETOKEN.findall

    def split(text: str) -> list[str]:
        if cut is None or not any(special in text for special in specials):
            return findall(text)
        return [term for i, part in enumerate(cut.split(text)) for term in ([part] if i % 2 else findall(part))]

    return split


#: Letters up to U+024F, which are letters in every version of Unicode.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
#: Texts of these letters and ASCII can be cut into the very pieces that the tokenizer merges within.
PLAIN = re.compile(f"[\\t\\n\\r -~{LETTERS}]*")
PIECE = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[0-9]+| ?[^\s0-9{LETTERS}]+|\s+(?!\S)|\s+")


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes get those from U+0100 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class Memo(dict):
    """Remembers a function's values; forgets them all once there are ``limit``."""

    def __init__(self, function, limit: int):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value


def load_tokenizer(tokenizer_json: str):
    """The tokenizer of this definition without truncation or padding, on the calling thread only.

    Spark gives a task one core; the library's own threads would take others' time.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
