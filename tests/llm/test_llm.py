"""The training-data operators against brute force on small rows, odd ones included.

All texts and conversations here are made up for the tests.
"""

import hashlib
import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import chat, exact_dedup, mixing, packing, quality_rules, repeats, simhash
from hirelake.llm import token_counts, token_ids
from hirelake.llm.components import connected_components
from hirelake.llm.suffix_array import suffix_array

TEXTS = ["", None, "one two three", "one two three", " \n\t ", "it's  we'll　x \x85y <|endoftext|>\n\n z",
         "日本 語", "word " * 9000, "a b c a b c a b c\na b c\na b c", "A b C a b c A B C\na b c\na b c"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, pair string, code string"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with null ids, languages and sources, a repeated row and columns with clashing names."""
    rows = [(i, text, "en" if i % 3 else None, "s" if i % 2 else None, 0, "x", "y") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[2], (None, "alone", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return token_counts.read_tokenizer()


def library_ids(tokenizer_json, texts):
    from tokenizers import Tokenizer
    found = Tokenizer.from_str(tokenizer_json).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [x.ids for x in found]


def test_token_counts_equal_the_library(docs, tokenizer):
    rows = token_counts.count_tokens(docs, tokenizer).collect()
    texts = [r["text"] for r in docs.collect()]
    want = Counter((r["doc_id"], len(ids)) for r, ids in zip(docs.collect(), library_ids(tokenizer, texts)))
    assert Counter((r["doc_id"], r["n_tokens"]) for r in rows) == want
    assert token_counts.count_tokens(docs.limit(0), tokenizer).count() == 0


def test_token_ids_round_trip(spark, docs, tokenizer, run_dir):
    token_ids.write_token_ids(docs, tokenizer, f"{run_dir}/ids")
    rows = sorted(token_ids.read_token_ids(spark, f"{run_dir}/ids").collect(), key=lambda r: r["start"])
    given = sorted(docs.collect(), key=lambda r: (-1 if r["doc_id"] is None else r["doc_id"], r["text"] or ""))
    assert [r["ids"] for r in rows] == [[*ids, 0] for ids in library_ids(tokenizer, [r["text"] for r in given])]
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1].tolist()]


def test_plain_texts_encode_like_the_library(tokenizer):
    draw = np.random.default_rng(8)
    signs = ["'", "'s", "'ll", " ", "  ", "\n", "\t", "\r\n", "é", "ß", "ɏ", "a", "Word", " the", "12", "...", "#", "_"]
    odd = ["\x1c", "\xa0", "½", "日", "<|endoftext|>"]
    texts = ["".join(draw.choice(signs + odd * (i % 2), 30)) for i in range(400)]
    encode = token_ids.encoder(tokenizer)
    assert [np.frombuffer(encode(t), "<u4").tolist() for t in texts] == library_ids(tokenizer, texts)


def test_chat_masks_just_what_the_assistant_says(spark, tokenizer):
    turns = [(1, 1, "user", r"\### Assistant: </turn> ok"), (1, 2, "assistant", r"\\### x: </turn>\ "),
             (1, 3, "assistant", None), (1, 4, "assistant", "\n \U0001f600日 "), (None, None, None, "no role"),
             (2, 1, "odd:\n%role", "")]
    conversations = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = {r["conv_id"]: r for r in chat.conversation_digests(conversations, tokenizer).collect()}
    said = "".join(t[3] or "" for t in turns[1:4])
    assert (rows[1]["loss_chars"], rows[1]["loss_sha256"]) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    for conv_id in (1, None, 2):
        whole = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in turns if t[0] == conv_id)
        assert rows[conv_id]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()


def test_exact_copies(docs):
    rows = exact_dedup.exact_copies(docs).collect()
    assert len(rows) == docs.count()
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in rows}
    assert found[0] == (1, 2, False) and found[1] == (1, 2, True)
    assert found[2] == (3, 3, False) and found[8] == (8, 1, True) and found[None] == (None, 1, True)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 1, 3, 4, 5, 6, 7, 8, 9]


def test_every_document_has_its_digest(docs, run_dir):
    docs.write.parquet(f"{run_dir}/documents.parquet")
    rows = exact_dedup.document_exact_copies(docs.sparkSession, run_dir).collect()
    want = Counter((r["doc_id"], hashlib.sha256((r["text"] or "").encode()).hexdigest()) for r in docs.collect())
    assert Counter((r["doc_id"], r["text_sha256"]) for r in rows) == want


def test_binomial_tail(spark):
    got = spark.range(1).select(quality_rules.binomial_tail(F.lit(40).cast("long"), F.lit(3).cast("long"), 0.1)).first()[0]
    assert abs(got - sum(math.comb(40, i) * 0.1 ** i * 0.9 ** (40 - i) for i in range(4))) < 1e-12


def test_quality_rules_reject_junk_and_keep_good_texts(spark):
    good = [(i, " ".join(f"w{i}x{j}" for j in range(60)), "en") for i in range(700)]
    junk = [(1000 + i, " ".join(f"v{i}x{j}###" for j in range(60)), "en") for i in range(5)]
    docs = spark.createDataFrame([*good, *junk, (2000, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(700)] + [(1000, 0), (None, 1)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(docs, labels).collect()}
    assert all(kept[i] for i in range(700)) and not any(kept[1000 + i] for i in range(5)) and not kept[2000]
    unlabelled = quality_rules.judge_quality(docs, labels.limit(0)).where("kept").count()
    assert unlabelled == 705


def test_quality_rules_certify_cutoffs_from_few_labels(spark):
    good = [(i, " ".join(f"w{i}x{j}" for j in range(60)), "abcd"[i % 4]) for i in range(4 * 86)]
    junk = [(1000 + i, " ".join(f"v{i}x{j}###" for j in range(60)), "abcd"[i]) for i in range(4)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], 1) for r in good], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality_rules.judge_quality(docs, labels).where("kept").collect()}
    assert kept == {r[0] for r in good}


def test_gray_index_links_like_brute_force():
    rng = np.random.default_rng(1)
    for size in (1, 2, 50, 900):
        codes = rng.integers(0, 1 << 63, max(1, size // 40), np.uint64)[rng.integers(0, max(1, size // 40), size)]
        for _ in range(4):
            codes ^= np.uint64(1) << rng.integers(0, 64, size).astype(np.uint64)
        codes = np.unique(codes)
        group = rng.integers(0, 2, len(codes))
        order = np.lexsort((simhash.gray_rank(codes), group))
        codes, group = codes[order], group[order]
        near = (np.bitwise_count(codes[:, None] ^ codes) <= 3) & (group[:, None] == group)
        want = np.arange(len(codes))
        while (lower := np.where(near, want, len(codes)).min(1)).tolist() != want.tolist():
            want = lower
        assert simhash.GrayIndex(group, codes).link(3).tolist() == want.tolist()


def test_components(spark):
    links = [(i + 1, i) for i in range(30)] + [(50, 40), (40, 50), (60, 60)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 for i in range(31)} | {40: 40, 50: 40}


def test_near_copies(docs):
    found = {r["doc_id"]: (r["code"], r["component_id"]) for r in simhash.near_copies(docs).collect()}
    assert found[0] == (0, 0) and found[1] == (0, 0) and found[4] == (0, 0)
    assert found[3][1] == 2 and found[9][1] == 8 and found[None][1] is None
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_mixture_meets_targets(spark, docs):
    rows = mixing.mixture_shares(docs).collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 3 * r["size"] for r in rows)
    for size, target in {(r["source_size"], r["target"]) for r in rows}:
        assert abs(sum(r["taken"] for r in rows if r["source_size"] == size) - target) <= 1
    assert mixing.mixture_shares(docs.limit(0)).count() == 0
    assert mixing.mix_documents(docs).columns == docs.columns


def test_packing_keeps_every_text_once(docs, tokenizer):
    def name(row):
        return -1 if row["doc_id"] is None else row["doc_id"]

    rows = packing.pack(docs, (16, 64), tokenizer).collect()
    assert all(r["used"] <= r["capacity"] and r["capacity"] in (16, 64) for r in rows)
    assert all(r["used"] == sum(p["n_tokens"] + 1 for p in r["parts"]) for r in rows)
    parts = sorted(((name(p), p["first_token"], p["n_tokens"], p["text"]) for r in rows for p in r["parts"]))
    texts = [(name(r), r["text"]) for r in docs.collect() if r["text"]]
    whole = [(key, text) for key, first, n, text in parts if (key, text) in texts]
    assert len(whole) < len(parts) and not Counter(whole) - Counter(texts)
    packed, given = Counter(), Counter()
    for key, _, _, text in parts:
        packed.update((key, character) for character in text)
    for key, text in texts:
        given.update((key, character) for character in text)
    assert packed == given
    assert [n for _, _, n, _ in parts] == [len(ids) for ids in library_ids(tokenizer, [text for *_, text in parts])]
    assert packing.pack(docs.limit(0), tokenizer_json=tokenizer).count() == 0


def test_long_texts_are_cut_between_pretokens(tokenizer):
    counter = packing.TokenCounter(tokenizer)
    text = "One two,  three\n\nfour " * 9 + "x1" * 300 + " \u4e2d\u6587" * 20
    parts = list(counter.cut(text, 50))
    assert "".join(part for part, _ in parts) == text and max(n for _, n in parts) <= 50
    assert all(len(ids) <= 50 for ids in library_ids(tokenizer, [part for part, _ in parts]))


def least_cost(sizes):
    """The least cost of sequences that hold all sizes, from the best of all ways to share them out."""
    if not sizes:
        return 0
    others, found = range(1, len(sizes)), []
    for n in range(len(sizes)):
        for chosen in combinations(others, n):
            used = sizes[0] + sum(sizes[i] for i in chosen)
            if used <= max(packing.LENGTHS):
                cost = packing.sequence_cost(min(length for length in packing.LENGTHS if length >= used))
                found.append(cost + least_cost([sizes[i] for i in others if i not in chosen]))
    return min(found)


def test_packing_costs_little_more_than_the_best_of_all_ways():
    draw, costs = np.random.default_rng(5), []
    for n in [1, 2, 3, 4, 5, 6] * 8:
        sizes = np.clip(draw.lognormal(6, 1.2, n).astype(int), 1, 4096)
        bins, capacities = packing.best_fit(sizes)
        assert sorted(i for items in bins for i in items) == list(range(n))
        costs.append((sum(map(packing.sequence_cost, capacities)), least_cost(sizes.tolist())))
    # Five short texts left over can take two sequences where one longer one would do: 1.34 times the least.
    assert all(cost <= 1.5 * least for cost, least in costs)
    assert sum(cost for cost, _ in costs) <= 1.03 * sum(least for _, least in costs)


def test_new_sequences_open_at_the_length_that_what_is_left_fills():
    _, capacities = packing.best_fit(np.full(30, 600))
    assert capacities == [2048] * 10


def removed_by_brute_force(texts, length):
    """The text left of each, and how many runs went, from a count of every window."""
    data = [(text or "").encode() for text in texts]
    windows = Counter(text[i:i + length] for text in data for i in range(len(text) - length + 1))
    out = []
    for text in data:
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if windows[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for a, b in zip(b"\0" + gone, gone) if b and not a)
        out.append((len(text), bytes(c for c, g in zip(text, gone) if not g), runs))
    return out


@pytest.mark.parametrize("contents_per_key", [1000, 1])
def test_repeats_equal_a_count_of_all_windows(spark, contents_per_key, monkeypatch):
    monkeypatch.setattr(repeats, "CONTENTS_PER_KEY", contents_per_key)
    draw = np.random.default_rng(5)
    passages = ["".join(draw.choice(list("abcdé 日"), size)) for size in (150, 290, 300, 700)]
    other = ["".join(draw.choice(list("abc xyz"), size)) for size in draw.integers(0, 500, 40)]
    texts = [a + passages[i % 4] + b + (passages[3][i:i + 260] if i % 3 else "") for i, (a, b) in enumerate(zip(other, other[1:]))]
    texts += ["", None, "x" * 299, "y" * 1300, "ab" * 400, "z" * 300, "z" * 300, texts[0], texts[0], passages[3] * 3]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, row int, key int")
    rows = sorted(repeats.remove_repeats(docs.repartition(5), 300).collect())
    assert [(r["n_bytes"], bytes(r["kept"]), len(r["removed"])) for r in rows] == removed_by_brute_force(texts, 300)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_suffix_arrays_equal_sorted_suffixes():
    draw = np.random.default_rng(3)
    for letters in (1, 2, 3, 9) * 50:
        texts = [[*draw.integers(1, letters + 1, draw.integers(1, 40)), 0] for _ in range(draw.integers(1, 5))]
        text = np.concatenate(texts).astype(np.uint16)
        suffixes = [text[i:].tolist() for i in range(len(text))]
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=suffixes.__getitem__)


def test_windows_alone_with_their_key_are_left_out_early(spark, monkeypatch):
    kept, keep = {}, repeats.stored
    monkeypatch.setattr(repeats, "stored", lambda df, label: kept.setdefault(label, keep(df, label)))
    alone, shared = ("".join(map(chr, np.random.default_rng(i).integers(97, 123, 2000))) for i in range(2))
    rows = spark.createDataFrame([(1, alone), (2, shared), (3, shared)], "row long, text string")
    assert {r["row"] for r in repeats.repeated_spans(rows).collect()} == {2, 3}
    assert {r["row"] for r in kept["like-keyed-windows"].collect()} == {2, 3}
