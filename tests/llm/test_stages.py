"""Pipeline stages on odd rows, and measures against brute force. All texts are made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from hirelake.llm import exact_dedup, mixing, packing, quality_rules, simhash
from hirelake.llm.tables import with_text_key

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
GOOD = " ".join(f"w{i}" for i in range(80))
JUNK = "spam spam spam " * 40
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, words string, pieces string, size int, key int, id int"


@pytest.fixture(scope="module")
def docs(spark):
    """Null ids, an id that a good and a bad text share, a repeated row, and columns with clashing names."""
    near = GOOD.replace("w40 ", "v ")
    rows = [(1, GOOD), (1, JUNK), (None, GOOD), (None, JUNK), (2, near), (3, GOOD + " end"), (3, "short"), (4, None), (5, ""),
            (6, " ".join(f"x{i}" for i in range(90))), (6, " ".join(f"x{i}" for i in range(90)))]
    return spark.createDataFrame([(i, text, None if i == 6 else "en", "s" if i else None, 0, "a", "b", 1, 2, 3) for i, text in rows], SCHEMA)


def rows_of(df):
    return sorted((r["doc_id"] or -1, r["text"] or "") for r in df.collect())


def test_each_row_is_kept_or_rejected_for_its_own_text(docs, spark):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    kept = quality_rules.drop_low_quality(docs, labels)
    assert kept.columns == docs.columns
    assert rows_of(kept) == [r for r in rows_of(docs) if len(r[1].split()) >= 50 and r[1] != JUNK]


def test_copies_that_share_an_id_with_a_unique_text_go_alone(docs):
    kept = rows_of(exact_dedup.drop_exact_copies(docs))
    texts = [text for _, text in kept]
    assert sorted(texts) == sorted({text for _, text in rows_of(docs)})
    assert (1, GOOD) in kept and (3, "short") in kept and (5, "") in kept


def test_near_copies_go_alone(docs):
    keys = lambda df: {(r["doc_id"], r["_text_key"]) for r in df.where("doc_id is not null").collect()}
    grouped = simhash.near_copies(with_text_key(docs), keep=("_text_key",))
    kept = keys(grouped.where("doc_id = component_id"))
    assert 0 < len(kept) < len(keys(grouped))
    assert keys(with_text_key(simhash.drop_near_copies(docs))) == kept


def test_mixing_and_packing_take_any_further_columns(docs):
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    parts = packing.pack(docs).select(F.explode("parts").alias("part")).select("part.*")
    assert rows_of(parts) == [row for row in rows_of(docs) if row[1]]


def test_pipeline_runs_on_a_folder_of_tables(docs, spark, run_dir):
    docs.write.parquet(f"{run_dir}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{run_dir}/labels.parquet")
    rows = corpus_pipeline.run(spark, run_dir).collect()
    assert {p["doc_id"] for r in rows for p in r["parts"]} <= {1, 2, 3, 6, None} and rows


def random_texts(n):
    draw = np.random.default_rng(n)
    return [" ".join(draw.choice(["a", "B", "c#", "é$", "\n", "d\n", "\t"], size=size)) for size in draw.integers(0, 60, n)]


def test_quality_measures_equal_brute_force(spark):
    texts = random_texts(80)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality_rules.measures(docs).collect()}
    for i, text in enumerate(texts):
        words = WORDS.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {p + k for p, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_symbols"], got[i]["n_dup_lines"], got[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_fingerprint_bits_equal_brute_force(spark):
    texts = random_texts(60)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["code"] for r in simhash.fingerprints(docs, 3).collect()}
    for i, text in enumerate(texts):
        words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text))
        shingles = [" ".join(words[p:p + 3]) for p in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        code = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert got[i] % 2**64 == code
