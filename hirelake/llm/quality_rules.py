"""Quality rules whose cutoffs are certified on labelled documents.

A fixed base rule rejects very short and very repetitive texts. Beyond it, four signals can reject
a document, each above a cutoff. Cutoffs are used only where labelled good documents show that they
reject few of them: per language, one sequence of joint cutoffs for all signals is tried from the
loosest to the strictest, and a step is certified while the exact binomial probability of seeing so
few false rejections, were their true rate at the limit, stays under the error level. Trying steps in
a fixed order needs no correction; the error level is divided by the number of languages only
(Bonferroni), so all guarantees hold together. A language with too few labels for any step keeps
everything that passes the base rule; with four languages, 86 good documents can be enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions.evaluation import evaluate_once
from hirelake.llm.tables import WORD, documents, stored, whole_text, with_text_key, without_rows

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Highest share of good documents that the certified cutoffs may reject, per language.
FALSE_REJECTION_LIMIT = 0.05
#: Probability that any of the guarantees fails.
ERROR_LEVEL = 0.05
#: Cutoffs of each signal, loosest first.
CUTOFFS = {
    "symbols_per_word": (2.0, 1.0, 0.5, 0.2, 0.1, 0.05),
    "repeat_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1),
    "dup_line_share": (0.9, 0.7, 0.5, 0.4, 0.3, 0.2),
    "chars_per_word": (20.0, 15.0, 12.0, 10.0, 8.0, 7.0, 6.5, 6.0),
}


def _window_hashes(words: Column) -> Column:
    """A hash of every window of three words."""
    return F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))


def measures(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep`` and the counts of every text, computed once per row.

    A null text has no words. Windows are compared by a 64-bit hash within one text.
    """
    text = whole_text()
    split = evaluate_once(docs.select("doc_id", *keep, text.alias("text")), "doc_id", *keep,
                          F.regexp_extract_all("text", F.lit(f"({WORD})"), F.lit(1)).alias("words"),
                          F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
                          F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    hashed = evaluate_once(split, "doc_id", *keep, "n_symbols", F.size("words").alias("n_words"),
                           F.aggregate("words", F.lit(0), lambda n, w: n + F.char_length(w)).alias("word_chars"),
                           F.size("lines").alias("n_lines"),
                           (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                           _window_hashes(F.col("words")).alias("windows"))
    # Most texts repeat no window; only the others are sorted to find which.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = evaluate_once(hashed, *[c for c in hashed.columns if c != "windows"], F.when(
        repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
        .alias("placed"))
    alike = lambda x, other: F.coalesce(other["h"] == x["h"], F.lit(False))
    found = evaluate_once(placed, *[c for c in placed.columns if c != "placed"], F.sort_array(F.transform(F.filter(
        "placed", lambda x, i: alike(x, F.get("placed", i - 1)) | alike(x, F.get("placed", i + 1))),
        lambda x: x["i"])).alias("found"))
    covered = F.aggregate("found", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), lambda acc, i: F.struct(
        i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n")))["n"]
    count = lambda name: F.col(name).cast("long").alias(name)
    return found.select("doc_id", *keep, *map(count, ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")),
                        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials of chance ``rate``.

    Summed term by term in logarithms, so that large ``n`` doesn't underflow.
    """
    odds = F.lit(rate / (1 - rate))
    first = n * F.log(F.lit(1 - rate))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i * odds)
        high, low = F.greatest(term, acc["total"]), F.least(term, acc["total"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    terms = F.when(k >= 1, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.exp(F.aggregate(terms, F.struct(first.alias("term"), first.alias("total")), add)["total"])


def signals() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words, "repeat_share": F.col("n_repeat_words") / words,
            "dup_line_share": F.col("n_dup_lines") / lines, "chars_per_word": F.col("word_chars") / words}


def joint_cutoffs() -> list[dict[str, float]]:
    """Cutoffs of all signals, loosest first; each step tightens one signal, all in even pace."""
    moves = sorted((step / (len(cutoffs) - 1), name, cutoff) for name, cutoffs in CUTOFFS.items()
                   for step, cutoff in enumerate(cutoffs) if step)
    steps = [{name: cutoffs[0] for name, cutoffs in CUTOFFS.items()}]
    for _, name, cutoff in moves:
        steps.append(steps[-1] | {name: cutoff})
    return steps


def _exceeds(cutoffs: dict[str, float | Column]) -> Column:
    """Whether any signal is above its cutoff."""
    exceeds = F.lit(False)
    for name, cutoff in cutoffs.items():
        exceeds = exceeds | (F.col(name) > cutoff)
    return exceeds


def certified_cutoffs(good: DataFrame, limit: float = FALSE_REJECTION_LIMIT,
                      error: float = ERROR_LEVEL) -> DataFrame:
    """One row per ``stratum`` with the strictest certified cutoff of each signal, or null.

    ``good`` holds the signals of labelled good documents. False rejections are counted for all
    steps in one aggregation, so a stratum of any size costs one row per task.
    """
    steps = joint_cutoffs()
    counted = good.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(_exceeds(cutoffs)).alias(f"step_{i}") for i, cutoffs in enumerate(steps)])
    # Counted before the steps become rows of their own.
    strata = counted.withColumn("strata", F.count(F.lit(1)).over(Window.partitionBy()))
    tried = strata.select("stratum", "n", "strata", F.inline(F.array(*[
        F.struct(F.lit(i).alias("step"), F.col(f"step_{i}").alias("rejected"),
                 *[F.lit(cutoff).alias(name) for name, cutoff in cutoffs.items()]) for i, cutoffs in enumerate(steps)])))
    passed = tried.withColumn("passed", binomial_tail(F.col("n"), F.col("rejected"), limit) <= F.lit(error) / F.col("strata"))
    certified = passed.withColumn("certified", F.min("passed").over(Window.partitionBy("stratum").orderBy("step")))
    return certified.groupBy("stratum").agg(*[
        F.min(F.when(F.col("certified"), F.col(name))).alias(f"{name}_cutoff") for name in CUTOFFS])


def judge_quality(docs: DataFrame, labels: DataFrame, *keep: str) -> DataFrame:
    """The counts of every row of ``docs``, ``base_failed`` and ``kept``, with the columns ``keep``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; ``labels`` needs ``doc_id`` and ``quality``
    (1: good). Null languages form a stratum of their own. Labels without a document, and rows of
    ``labels`` with a null, are ignored; repeated labels count once. Rows of ``docs`` with a null id
    are judged like others, and those that repeat one each by its own text. Further columns are left out.
    """
    measured = stored(measures(docs.withColumn("stratum", F.col("lang")), "stratum", *keep), "quality-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    scored = measured.withColumn("base_failed", failed).withColumns(signals())
    good_ids = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = certified_cutoffs(scored.where("not base_failed").join(good_ids, "doc_id", "left_semi"))
    rejected = F.coalesce(_exceeds({name: F.col(f"{name}_cutoff") for name in CUTOFFS}), F.lit(False))
    joined = scored.join(cutoffs.withColumnRenamed("stratum", "of"), F.col("stratum").eqNullSafe(F.col("of")), "left")
    return joined.select("doc_id", *keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the rules reject."""
    judged = judge_quality(with_text_key(docs), labels, "lang", "_text_key")
    return without_rows(docs, judged.where("not kept").select("doc_id", "lang", "_text_key"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    return judge_quality(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
