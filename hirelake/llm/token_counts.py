"""Token counts of whole texts without producing token ids.

Pieces are counted once per distinct pre-token and joined to each document's pre-token
frequencies (see :mod:`hirelake.llm.term_sums`), so the cost of the tokenizer follows the
vocabulary, not the corpus.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.pretokens import load_tokenizer, special_tokens, splitter
from hirelake.llm.tables import documents
from hirelake.llm.term_sums import count_terms, sum_terms, term_values

TOKENIZER = "byte_bpe_50k.json"
#: Documents with more tokens than this don't fit one training sequence.
CONTEXT_TOKENS = 1024


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer definition at ``path``, by default the byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs`` (columns ``doc_id``, ``text``).

    A null text counts as empty and has no tokens. Special strings inside a text are one token
    each, as the tokenizers library takes them by default. Rows with a null or repeated id are
    counted like others, one result row each; other columns are ignored.
    """
    specials = special_tokens(tokenizer_json)

    def make_value():
        tokenizer = load_tokenizer(tokenizer_json)

        def pieces(terms: list[str]) -> np.ndarray:
            found = np.empty((len(terms), 1), np.int32)
            for start in range(0, len(terms), 4096):
                part = tokenizer.encode_batch_fast(terms[start:start + 4096], add_special_tokens=False)
                found[start:start + len(part), 0] = [len(encoding) for encoding in part]
            return found

        return pieces

    def measure(owner, counts, value, n):
        return {"n_tokens": np.bincount(owner, counts * value[:, 0], n).astype(np.int64)}

    batches = count_terms(docs, lambda: splitter(specials), "token-counts")
    return sum_terms(batches, term_values(batches, make_value), measure, "n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one training context."""
    counted = count_tokens(documents(spark, root), read_tokenizer())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
