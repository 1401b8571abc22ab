"""Mixing sources to target weights with a low-discrepancy schedule.

Every source is a stream of its documents in shuffled order, cut into blocks of equal word
counts.  The mix is a sequence of slots, and every source owns as many places in a row as it has
turns.  Slot ``k`` goes to the owner of place ``k * step modulo slots``.  That visits every place
once, so a source of any size gets exactly its turns, and it spreads evenly, so every stretch of
the mix is close to the target weights.  The n-th slot of a source takes its n-th block, starting
over when the source is used up.

Targets: all sources together get as many words as they hold, split by weight.  No target is
above ``MOST_REPEATS`` times its source's size; the excess is shared by weight among the others.
The turns of a source are its target in blocks, rounded up or down.

Everything is DataFrame work on narrow rows.  A hot source is spread over its blocks and
chunks, never held by one task.

Results: a missing source is a source of its own, ordered last.  A text without words has size 0
and is never taken.  Repeated rows are documents of their own.  An empty table gives an empty
mix.  The mix depends only on ids, texts and ``seed``, not on partitions or order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.llm.running import CHUNK_ROWS, with_running_total
from ridewise.session import run_dir

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
#: Words of a block, unless the corpus is too small for ``FEWEST_SLOTS`` such blocks.
BLOCK_WORDS = 1024
FEWEST_SLOTS = 20_000
#: Cells of equally many places in which slots look for their source.
CELLS = 4096


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weight(position: Column) -> Column:
    """Weights 1, 2, 3, repeating in source order."""
    return (position - 1) % 3 + 1


def source_targets(sizes: DataFrame, weight=cyclic_weight) -> DataFrame:
    """Add ``target`` to ``sizes(key, source, source_size)``, one row for each source.

    Sources sorted by ``most / weight`` reach their limit one after the other while the level
    rises; the level that holds is the highest one that its own source can still take.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    rows = (sizes.withColumn("weight", weight(F.row_number().over(named)).cast("double"))
            .withColumn("most", F.col("source_size") * float(MOST_REPEATS))
            .withColumn("reach", F.col("most") / F.col("weight")))
    order = Window.orderBy("reach", "key")
    everyone = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everyone) - full) / open_weight)
    level = F.max(F.when(F.col("level") <= F.col("reach"), F.col("level"))).over(everyone)
    return (rows.withColumn("target", F.least("most", F.col("weight") * level))
            .select("key", "source", "source_size", "target"))


def even_step(slots: int) -> int:
    """A step whose multiples modulo ``slots`` take every value once, any stretch of them evenly spread.

    Multiples spread the better the smaller the terms of the continued fraction of ``step / slots``
    are.  Near the golden ratio the first half of them are ones; the search settles the others.
    """
    def unevenness(step: int) -> float:
        total, a, b = 0, slots, step
        while b:
            total, a, b = total + a // b, b, a % b
        return total if a == 1 else math.inf

    near = round(slots * (math.sqrt(5) - 1) / 2)
    return min(range(max(1, near - 200), min(slots, near + 200) + 1), key=unevenness)


def spread(slot: Column, slots: int) -> Column:
    """The place of each slot: all places once, in steps of :func:`even_step`.  The product outgrows a long."""
    return (slot.cast("decimal(19,0)") * F.lit(even_step(slots)).cast("decimal(18,0)") % slots).cast("long")


def mix_sources(docs: DataFrame, weight=cyclic_weight, seed: int = 6) -> DataFrame:
    """The mix of ``docs(doc_id, source, text)``, as parts of documents in their slots.

    One row for each part taken: ``slot``, the document's row (``place`` tells repeated ids apart),
    ``from_word`` and ``words``.  A document that no slot takes has one row with a null slot and 0
    words.  All rows carry ``size``, ``source_size`` and ``target``.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "mixing")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text = F.col("text").cast("string")
    source = F.col("source").cast("string")
    rows = stored(docs.select("doc_id", source.alias("source"), count_words(text).alias("size"),
                              F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("key"),
                              F.xxhash64(F.col("doc_id").cast("string"), text, F.lit(seed)).alias("shuffled")), "sizes")
    sizes = rows.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    totals = rows.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("words")).first()
    block = max(1, min(BLOCK_WORDS, totals["words"] // FEWEST_SLOTS))

    # Blocks of a source are equally long; its share of the slots is the blocks it has to give.
    length = F.greatest(F.lit(1), F.ceil(F.col("source_size") / F.greatest(
        F.lit(1), F.round(F.col("source_size") / block)))).cast("long")
    before = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    sources = (source_targets(sizes, weight).withColumn("length", length)
               .withColumn("blocks", F.ceil(F.col("source_size") / F.col("length")))
               .withColumn("due", F.when(F.col("source_size") > 0, F.round(
                   F.col("target") / F.col("source_size") * F.col("blocks"), 6)).otherwise(0.0))
               # Parts of a turn add up in source order; whoever completes one gets it.
               .withColumn("part", F.col("due") - F.floor("due")).withColumn("parts", F.sum("part").over(before))
               .withColumn("turns", F.floor("due") + F.floor(F.col("parts") + 0.5)
                           - F.floor(F.col("parts") - F.col("part") + 0.5))
               .withColumn("high", F.sum("turns").over(before)))
    sources = stored(sources, "sources")
    count = sources.agg(F.max("high")).first()[0] or 0
    cell = -(-count // CELLS) or 1
    shares = (sources.filter("turns > 0").withColumn("low", F.col("high") - F.col("turns"))
              .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / cell),
                                                       F.floor((F.col("high") - 1) / cell)))))
    place = spread(F.col("id"), max(1, int(count)))
    schedule = (spark.range(count).select(F.col("id").alias("slot"), place.alias("at"))
                .withColumn("cell", F.floor(F.col("at") / cell)).join(shares, "cell")
                .filter("at >= low and at < high").select("slot", "key", "blocks", F.lit(1).alias("one")))
    turn = with_running_total(stored(schedule, "schedule"), "key", F.floor(F.col("slot") / CHUNK_ROWS),
                              ["slot"], "one", "turn")
    schedule = turn.select("slot", "key", (F.col("turn") % F.col("blocks")).alias("block"))

    chunks = max(1, -(-totals["rows"] // CHUNK_ROWS))
    chunk = F.pmod("shuffled", F.lit(chunks))
    placed = with_running_total(rows.withColumn("one", F.lit(1)), "key", chunk, ["shuffled", "doc_id", "size"], "size")
    placed = (placed.join(sources.select("key", "source_size", "target", "length"), "key")
              .withColumn("place", F.when(F.col("size") > 0, F.col("start")).otherwise(F.lit(-1))))
    empty = placed.filter("size = 0").select(
        "doc_id", "source", "place", "size", "source_size", "target", F.lit(None).cast("long").alias("slot"),
        F.lit(0).cast("long").alias("from_word"), F.lit(0).cast("long").alias("words"))
    last = F.floor((F.col("start") + F.col("size") - 1) / F.col("length"))
    parts = (placed.filter("size > 0")
             .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / F.col("length")), last)))
             .withColumn("from_word", F.greatest(F.lit(0), F.col("block") * F.col("length") - F.col("start")))
             .withColumn("words", F.least("size", (F.col("block") + 1) * F.col("length") - F.col("start"))
                         - F.col("from_word")))
    taken = parts.join(schedule, ["key", "block"], "left").withColumn(
        "words", F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0))
    return taken.select(*empty.columns).union(empty)


def words_taken(mix: DataFrame) -> DataFrame:
    """One row for each document of a mix: ``doc_id, size, source_size, target, taken``."""
    sized = (mix.filter("size > 0").groupBy("source", "place", "doc_id")
             .agg(*[F.first(c).alias(c) for c in ("size", "source_size", "target")], F.sum("words").alias("taken")))
    columns = ["doc_id", "source", "size", "source_size", "target", "taken"]
    return sized.select(columns).union(mix.filter("size = 0").withColumn("taken", F.col("words")).select(columns))
