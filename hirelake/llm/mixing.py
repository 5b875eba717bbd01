"""Mixing sources to target weights in blocks of words.

Every source's texts, laid end to end, are cut into blocks of fixed length. Each source draws as
many blocks as its target asks for: whole passes over its blocks, then part of another, each pass
in its own pseudorandom order. The slots of the mixture are permuted too, and dealt to output
shards of fixed size. A shard's source counts are thus a multinomial draw, conditioned on the
sources' totals, which come out exact instead of near. Nothing is shuffled physically: orders are
permutations computed from the index, and drawn blocks meet the texts in a join on their index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.llm.tables import WORD, documents, stored, whole_text

BLOCK_WORDS = 256
#: Weights of the sources in name order, repeating.
WEIGHTS = (5, 2, 1)
#: Most passes over one source.
MAX_PASSES = 3
#: Blocks in one output shard.
SHARD_BLOCKS = 1 << 16
#: Hash buckets of a source in which documents are placed; only bucket totals are summed in order.
BUCKETS = 4096
#: Rounds of the index permutation; each swaps half of the indexes with a random partner.
ROUNDS = 24
#: Slots listed by one row before they are spread.
SLOTS_AT_ONCE = 4096


def permuted(index: Column, size: Column, *key: Column, inverse: bool = False) -> Column:
    """``index`` (0 to ``size`` - 1) under a pseudorandom permutation chosen by ``key``.

    A swap-or-not shuffle: in each round a keyed hash pairs the indexes up and decides for each
    pair whether it swaps. Undone by running the rounds backwards.
    """
    rounds = F.sequence(F.lit(ROUNDS), F.lit(1)) if inverse else F.sequence(F.lit(1), F.lit(ROUNDS))

    def swap(i: Column, round_: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(round_, *key), size) - i, size)
        return F.when(F.xxhash64(F.greatest(i, partner), round_, *key).bitwiseAND(F.lit(1)) == 1, partner).otherwise(i)

    return F.aggregate(rounds, index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """``source, source_size, target`` from rows (``source``, ``size``).

    Sources by name, null last, get the weights in turn and share the total by weight. No target
    exceeds ``max_passes`` times its source's size; what is over goes to the other sources by
    weight until none is above. The level at which that ends is found on the table of sources,
    ordered by how soon they reach their limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = totals.select("source", "source_size", (max_passes * F.col("source_size")).alias("most"),
                             F.element_at(F.array(*map(F.lit, map(float, weights))),
                                          ((rank - 1) % len(weights) + 1).cast("int")).alias("weight"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    of_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / of_weight).withColumn("place", F.row_number().over(by_limit))
    free = F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct("place", "level"))
    level = F.min(free).over(everything)["level"]
    target = F.least(F.col("most").cast("double"), F.coalesce(level * F.col("weight"), F.col("most").cast("double")))
    return levels.select("source", "source_size", target.alias("target"))


def place_texts(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id, source, size, start``: where each text begins among its source's words, stored.

    Documents lie in hash order of their id. Only the totals of ``BUCKETS`` buckets a source are
    summed in order, so that no task sorts a whole source.
    """
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS))
    sized = stored(docs.select("doc_id", "source", *keep, F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"),
                               bucket.alias("bucket")), "text-sizes")
    totals = sized.groupBy("source", "bucket").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col("source").alias("of"), F.col("bucket").alias("at"),
                            F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "bucket").orderBy("doc_id", "size", *keep)
    placed = sized.withColumn("place", F.row_number().over(inside)).withColumn(
        "within", F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    joined = placed.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
    return stored(joined.select("doc_id", "source", *keep, "size", "bucket", "place",
                                (F.col("offset") + F.col("within")).alias("start")), "text-places")


def draw_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mixture's slots, stored: ``shard, position, source, pass, block, words``.

    ``words`` is how many of the block's words the slot takes: all of them, but for the last slot
    of a source, which stops at the target.
    """
    size, block = F.col("source_size"), F.lit(block_words)
    plan = targets.where("source_size > 0 and target > 0").select(
        "source", size.alias("source_size"), F.ceil(size / block).alias("blocks"), F.round("target").cast("long").alias("goal"))
    last_pass, rest = F.floor(F.col("goal") / size), F.col("goal") % size
    short = F.col("blocks") * block - size  # words that the source's last block lacks
    plan = plan.withColumns({"passes": last_pass, "rest": rest, "short": short,
                             "short_at": permuted(F.col("blocks") - 1, F.col("blocks"), F.col("source"), last_pass,
                                                  F.lit(seed), inverse=True)})
    full = F.ceil(F.col("rest") / block)
    more = F.when(F.col("short_at") >= full, full).otherwise(F.ceil((F.col("rest") + F.col("short")) / block))
    plan = plan.withColumn("slots", (F.col("passes") * F.col("blocks") + more).cast("long"))
    earlier = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.withColumns({"offset": F.coalesce(F.sum("slots").over(earlier), F.lit(0)),
                             "all_slots": F.sum("slots").over(Window.partitionBy())}).where("slots > 0")
    parts = plan.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SLOTS_AT_ONCE))))
    first = F.col("part") * SLOTS_AT_ONCE
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = parts.repartition(tasks, "source", "part").withColumn(
        "slot", F.explode(F.sequence(first, F.least(first + SLOTS_AT_ONCE, F.col("slots")) - 1)))
    number, in_pass = F.floor(F.col("slot") / F.col("blocks")), F.col("slot") % F.col("blocks")
    drawn = slots.select(
        "*", number.alias("pass"), permuted(in_pass, F.col("blocks"), F.col("source"), number, F.lit(seed)).alias("block"),
        permuted(F.col("offset") + F.col("slot"), F.col("all_slots"), F.lit(seed)).alias("output"))
    held = block - F.when(F.col("block") == F.col("blocks") - 1, F.col("short")).otherwise(F.lit(0))
    so_far = in_pass * block - F.when(F.col("short_at") < in_pass, F.col("short")).otherwise(F.lit(0))
    words = F.when(F.col("pass") < F.col("passes"), held).otherwise(F.least(held, F.col("rest") - so_far))
    slots = drawn.select(F.floor(F.col("output") / SHARD_BLOCKS).alias("shard"), (F.col("output") % SHARD_BLOCKS).alias("position"),
                         "source", "pass", "block", words.cast("long").alias("words"))
    return stored(slots, "mixture-slots")


def drawn_pieces(places: DataFrame, draws: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The columns of ``places`` for each drawn piece of a text, with ``pass`` and the piece's word
    range ``piece_from`` to ``piece_to`` in the text."""
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = places.where("size > 0").withColumn(
        "of_block", F.explode(F.sequence(F.floor(F.col("start") / block_words), last)))
    keyed = draws.select(F.col("source").alias("of"), F.col("block").alias("of_block"), "shard", "position", "pass", "words")
    joined = pieces.join(keyed, pieces.source.eqNullSafe(keyed.of) & (pieces.of_block == keyed.of_block)).drop(keyed.of_block)
    begin = F.col("of_block") * block_words
    return joined.select(
        *places.columns, "shard", "position", "pass", F.greatest(begin - F.col("start"), F.lit(0)).alias("piece_from"),
        F.least(begin + F.col("words") - F.col("start"), F.col("size")).alias("piece_to")).where("piece_to > piece_from")


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` mixed to the target weights: one row per document and pass that takes words of it.

    A text taken whole stays as it is; of a text taken in part, the taken words stay in order with
    the white space before them. ``n_chars`` is set anew. Texts without words are in no block and
    aren't drawn. Rows that repeat an id and its text are drawn as often as each other.
    """
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    places = place_texts(keyed, "_text_key")
    draws = draw_blocks(source_targets(places))
    pieces = drawn_pieces(places, draws)
    taken = pieces.groupBy("doc_id", "_text_key", "pass", "size").agg(
        F.sort_array(F.collect_set(F.struct("piece_from", "piece_to"))).alias("pieces"))
    # Named apart from any column that documents may have.
    taken = taken.select(F.col("doc_id").alias("_id"), F.col("_text_key").alias("_key"), F.col("pieces").alias("_pieces"), F.aggregate(
        "pieces", F.lit(0).cast("long"), lambda n, p: n + p["piece_to"] - p["piece_from"]).alias("_words"), F.col("size").alias("_size"))
    joined = keyed.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")))
    words = F.regexp_extract_all("text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    some = F.array_join(F.flatten(F.transform("_pieces", lambda p: F.slice(
        words, (p["piece_from"] + 1).cast("int"), (p["piece_to"] - p["piece_from"]).cast("int")))), "")
    text = F.when(F.col("_words") >= F.col("_size"), F.col("text")).otherwise(some)
    mixed = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)


def mixture_shares(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs``.

    ``taken`` counts the words that the mixture takes of the text, repeats included.
    """
    places = place_texts(docs)
    targets = stored(source_targets(places), "source-targets")
    pieces = drawn_pieces(places, draw_blocks(targets))
    taken = pieces.groupBy(F.col("source").alias("of"), F.col("bucket").alias("in_bucket"), F.col("place").alias("at")).agg(
        F.sum(F.col("piece_to") - F.col("piece_from")).alias("taken"))
    joined = places.join(taken, places.source.eqNullSafe(taken.of) & (places.bucket == taken.in_bucket)
                         & (places.place == taken.at), "left").drop("of")
    named = targets.withColumnRenamed("source", "of")
    return joined.join(named, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mixture takes of every document."""
    return mixture_shares(documents(spark, root))
