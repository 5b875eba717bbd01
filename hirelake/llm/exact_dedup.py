"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

The first two levels need only a few bytes a document, and most documents are alone after them.
Which (length, prefix hash) pairs repeat is kept as a bitmap of fixed size, small enough to send
to every task however large the corpus. The second pass hashes the whole text only where the
bitmap says that the pair may repeat; a false hit costs one hash and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.evaluation import evaluate_once
from hirelake.llm.tables import documents, stored, whole_text, without_rows

PREFIX_CHARS = 256
#: Parts that the copies of one text are dealt over.
SALTS = 32
#: Bits of the bitmap: 2**23 bits are 1 MB, in 256 rows.
FILTER_BITS = 1 << 23


def _pair() -> Column:
    """A document's bit: its byte length and prefix hash, hashed to the bitmap's range."""
    text = whole_text()
    return F.pmod(F.xxhash64(F.octet_length(text), F.substring(text, 1, PREFIX_CHARS)), F.lit(FILTER_BITS))


def _repeated_pairs(docs: DataFrame) -> DataFrame:
    """The bitmap of pairs that more than one document has, in rows of 4 KB."""
    repeated = docs.groupBy(_pair().alias("pair")).count().where("count > 1")
    return repeated.groupBy(F.bitmap_bucket_number("pair").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("pair")).alias("bits"))


def _bit(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) > 0


def exact_copies(docs: DataFrame, **more: Column) -> DataFrame:
    """``doc_id, keep_id, group_size, kept`` and ``more`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts are equal when their bytes are (compared by length and SHA-256); a null text counts as
    empty. Of equal texts the largest ``doc_id`` stays. Rows that repeat that id are all marked
    kept, as are rows without an id whose group has no id at all (``keep_id`` is null there).
    """
    marked = evaluate_once(docs.select("doc_id", "text"), "doc_id", whole_text().alias("text"),
                           _pair().alias("pair"), *[column.alias(name) for name, column in more.items()])
    bits = F.broadcast(_repeated_pairs(docs))
    found = marked.join(bits, F.bitmap_bucket_number("pair") == F.col("bucket"), "left")
    may_repeat = F.coalesce(_bit(F.col("bits"), F.bitmap_bit_position("pair")), F.lit(False))
    hashed = stored(found.select("doc_id", F.when(may_repeat, F.unhex(F.sha2("text", 256))).alias("digest"),
                                 F.octet_length("text").alias("n_bytes"), *more), "exact-copies")
    groups = (hashed.where("digest is not null").groupBy("n_bytes", "digest")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    # The copies of one text are dealt over several tasks, each of which gets the group's row.
    groups = groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = hashed.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(SALTS)))
    joined = salted.join(groups, ["n_bytes", "digest", "salt"], "left")
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep_id.alias("keep_id"),
                         F.coalesce("copies", F.lit(1)).alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep_id).alias("kept"), *more)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text; repeated rows (same id and text) are reduced to one.

    A row without an id stays only if no row with one has its text.
    """
    copies = exact_copies(docs, _text_key=F.xxhash64(whole_text())).where("not kept").select("doc_id", "_text_key")
    return without_rows(docs, copies).dropDuplicates(["doc_id", "text"])


def document_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays, and the text's SHA-256."""
    return exact_copies(documents(spark, root), text_sha256=F.sha2(whole_text(), 256))
