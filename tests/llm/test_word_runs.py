"""Periodic runs against brute force. All texts are made up for the tests."""

import hashlib

import numpy as np

from hirelake.llm.word_runs import MIN_WORDS, SquareCatcher, collapse_runs, run_digests


def all_runs(words):
    """Every run of ``words`` as (start, end, smallest period), one period after the other."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= 2 * period:
                runs.setdefault((start, i + period), period)
            i += 1
    return sorted((*ends, period) for ends, period in runs.items())


def test_catcher_finds_all_runs_however_the_words_arrive():
    draw = np.random.default_rng(3)
    for _ in range(400):
        words = draw.integers(0, draw.integers(1, 4), draw.integers(1, 70))
        catcher = SquareCatcher(len(words))
        for part in np.split(words, np.sort(draw.integers(0, len(words), draw.integers(0, 9)))):
            catcher.append(part)
        assert [tuple(run) for run in catcher.runs().tolist()] == all_runs(words.tolist())


def collapsed(text):
    words = (text or "").encode().split()
    runs = [(s, e - s, p) for s, e, p in all_runs(words) if e - s >= MIN_WORDS]
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return sorted(runs, key=lambda r: (r[0], r[2])), b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def test_collapsed_texts_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    texts = [None, "", " \n\t", "x", "x " * 11, "x " * 12, "x\x85y x\x85y\n" * 9, "日本 語 " * 7, "a b c a b c d " * 4]
    texts += [" ".join(draw.choice(["a", "b", "c"], size=n)) for n in draw.integers(1, 90, 60)]
    rows = [(i if i % 7 else None, text, "z") for i, text in enumerate([*texts, texts[5]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((str(r["doc_id"]), [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(docs).collect())
    assert got == sorted((str(i), *collapsed(text)) for i, text, _ in rows)
    assert collapse_runs(docs.limit(0)).count() == 0


def test_a_very_long_text_is_one_run(spark):
    docs = spark.createDataFrame([(1, "to and fro " * 200_000)], "doc_id long, text string")
    row = run_digests(docs).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (1, 0, 600_000, 3, 200_000_000)
    assert row["collapsed_sha256"] == hashlib.sha256(b"to and fro").hexdigest()


def test_digests_of_texts_with_and_without_runs(spark):
    docs = spark.createDataFrame([(1, "a b " * 8 + "c " * 16), (2, None)], "doc_id long, text string")
    first, second = sorted(run_digests(docs).collect())
    assert tuple(first)[:6] == (1, 2, 0, 16, 2, 8000)
    assert first["runs_sha256"] == hashlib.sha256(b"0,16,2\n16,16,1\n").hexdigest()
    assert first["collapsed_sha256"] == hashlib.sha256(b"a b c").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(second) == (2, 0, None, None, None, None, empty, empty)
