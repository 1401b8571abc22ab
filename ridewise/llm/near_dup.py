"""Near-duplicate groups by a chosen-path set-similarity join.

A document is the set of its distinct five-word shingles; two documents are linked when
the Jaccard similarity of their sets reaches a threshold.  The join never compares
documents at random:

1. One pass turns each text into a signature of minwise values.  Documents with equal sets
   are folded into one representative.
2. Every tree splits the representatives recursively: a node picks positions of the
   signature by its own hash, and a document moves to the child named by its value there.
   Similar documents keep meeting, others part.  Nodes that have become small are compared
   exhaustively, larger ones branch again.  There are as many independent trees as bring the
   chance of missing a pair at the threshold below one in 100,000.
3. Documents that candidate pairs or unsplit nodes connect form a pool.  The full sets are sent to
   their pool once.  One task compares the members of a small pool exactly; members of a
   large one meet in blocks of bounded size with those that share a part of their signature.
4. What large pools leave open is searched by rare shingles.  With shingles in one order, rarest
   first, two linked sets share one of their first few.  So only documents that share
   such a shingle, and are not yet in one group, are compared.  Texts made from one template, but not
   alike enough to be linked, share none.

Results: a row without an id has no component and is not kept.  A missing or blank text has an empty set and is linked with nothing.  A text of one
to four words is one shingle.  Repeated ids are rows of one document.  An empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewise.llm.components import connected_components
from ridewise.llm.words import mix, slices, windows, words
from ridewise.session import run_dir, stored

SHINGLE_WORDS = 5
POSITIONS = 64
DEPTH = 3
#: Chance that all trees together miss a pair at the threshold.
MISSED = 1e-5
#: A node of at most this many documents is compared exhaustively.
SMALL_NODE = 32
#: Documents, and shingles, that one task compares with each other.
BLOCK = 512
BLOCK_SHINGLES = 4_000_000
#: Parts of the signature by which members of large pools meet, and the bytes of one part.
PARTS = 4
PART_BYTES = 8
LISTED_ROWS = 100_000

_FACTORS = np.random.default_rng(85).integers(1, 2**63, POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def agreeing_positions(percent: int) -> int:
    """Equal signature positions a candidate pair needs: 4.5 standard deviations below the threshold's mean."""
    p = percent / 100
    return math.floor(POSITIONS * p - 4.5 * math.sqrt(POSITIONS * p * (1 - p)))


def second_children(percent: int) -> int:
    """Nodes in a thousand that get a second child: 1 / similarity - 1, so that pairs at the threshold do not die out."""
    return min(1000, 100_000 // percent - 1000)


def trees_needed(percent: int) -> int:
    """Independent trees that together miss a pair at the threshold with a chance below ``MISSED``."""
    p, second = percent / 100, second_children(percent) / 1000
    parted = 1 - p
    for _ in range(DEPTH - 1):
        parted = 1 - p + p * ((1 - second) * parted + second * parted**2)
    return max(1, math.ceil(math.log(MISSED) / math.log(parted**2))) if parted > 0 else 1


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for part in slices(texts):
        found = words(part)
        for a, b in zip(found.first[:-1], found.first[1:]):
            run = found.hash[a:b]
            yield np.unique(windows(run, min(size, len(run)))) if len(run) else run


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for hashes in shingle_sets(batch.column("text")):
            sizes.append(len(hashes))
            if len(hashes):
                keys.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                low = (mix(hashes)[:, None] * _FACTORS).min(axis=0)
                signatures.append((low >> np.uint64(32)).astype("<u4").tobytes())
            else:
                keys.append(None)
                signatures.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_key", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [s.tobytes() for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("pool"), batch.column("blocks"),
                                          pa.array(found, pa.binary())], ["id", "pool", "blocks", "shingles"])


def _agreeing(least: int):
    def agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep pairs whose signatures agree often enough."""
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").reshape(-1, POSITIONS)
                        for c in ("a_signature", "b_signature"))
                keep = pa.array((a == b).sum(axis=1) >= least)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])
    return agreeing


def similar(common: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` sharing ``common`` shingles are ``percent`` similar."""
    return (100 * common >= percent * (a + b - common)) & (common > 0)


def _confirmed(percent: int):
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a_set").to_pylist(), batch.column("b_set").to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = np.concatenate([a, b])
                both.sort()
                keep.append(bool(similar(np.count_nonzero(both[1:] == both[:-1]), len(a), len(b), percent)))
            keep = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])
    return confirmed


def _block_links(percent: int):
    def block_links(table: pa.Table) -> pa.Table:
        """Links that join the groups of one block, from all its documents against each other.

        An inverted list gives the exact intersection sizes of a document with all others at once.
        Of the documents linked with it, one per known group is reported.
        """
        ids = table.column("id").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        groups, sizes = np.arange(len(ids)), np.array([len(s) for s in sets])
        hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], owner[order]
        shared = np.zeros(len(hashes), bool)
        shared[1:] = hashes[1:] == hashes[:-1]
        shared[:-1] |= shared[1:]
        hashes, owner = hashes[shared], owner[shared]
        out_a, out_b = [], []
        for q in np.unique(owner):
            low, high = np.searchsorted(hashes, sets[q], "left"), np.searchsorted(hashes, sets[q], "right")
            length = high - low
            at = np.repeat(low - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
            common = np.bincount(owner[at], minlength=len(ids))
            linked = np.flatnonzero(similar(common, sizes, len(sets[q]), percent))
            linked = linked[groups[linked] != groups[q]]
            for group, first in zip(*np.unique(groups[linked], return_index=True)):
                out_a.append(ids[q])
                out_b.append(ids[linked[first]])
                groups[groups == group] = groups[q]
        return pa.table({"a": pa.array(out_a, pa.int64()), "b": pa.array(out_b, pa.int64())})
    return block_links


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every shingle of a set."""
    for batch in batches:
        for id_, group, shingles in zip(*(batch.column(c).to_pylist() for c in ("id", "component", "shingles"))):
            values = np.frombuffer(shingles, np.int64)
            for at in range(0, len(values), LISTED_ROWS):
                part = values[at:at + LISTED_ROWS]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), id_)), pa.array(np.full(len(part), group)), pa.array(part),
                     pa.array(np.full(len(part), len(values)))], ["id", "component", "shingle", "size"])


def sharing_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of ``sets(id, component, shingles)`` between components that may be ``percent`` similar.

    No pair that is so similar is left out.  Shingles are ordered by their frequency, rarest first.  Two sets
    x and y then need ``p / (1 + p) * (|x| + |y|)`` shingles in common, so their first common shingle
    must come early enough in both to leave room for the others.  For each shingle, only
    members outside its largest component are compared with the others.
    """
    rows = stored(sets.mapInArrow(_listed, "id long, component long, shingle long, size long"), "shingles")
    often = rows.groupBy("shingle").agg(F.count("*").alias("often")).filter("often > 1")
    rarest = Window.partitionBy("id").orderBy(F.coalesce("often", F.lit(1)), "shingle")
    first = stored(
        rows.join(often, "shingle", "left").withColumn("rank", F.row_number().over(rarest))
        .filter(f"often > 1 and rank <= size - ({percent} * size + 99) div 100 + 1")
        .select("shingle", "id", "component", "size", F.expr("size - rank + 1").alias("room")), "rare-shingles")
    main = (first.groupBy("shingle", "component").agg(F.count("*").alias("n"))
            .groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("groups"))
            .filter("groups > 1").select("shingle", "main"))
    met = first.join(main, "shingle")
    a, b = met.filter("component != main").alias("a"), met.alias("b")
    return (a.join(b, F.expr(f"""a.shingle = b.shingle and a.component != b.component
                and {100 + percent} * least(a.room, b.room) >= {percent} * (a.size + b.size)"""))
            .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct())


def _branch(rows: DataFrame, children) -> DataFrame:
    """Move ``(id, node, signature)`` rows to the children that their signature names."""
    place = F.pmod(F.xxhash64("node", "child"), F.lit(POSITIONS)).cast("int")
    value = F.expr("substring(signature, place * 4 + 1, 4)")
    return (rows.withColumn("child", F.explode(children)).withColumn("place", place)
            .select("id", F.xxhash64("node", "place", value).alias("node")).distinct())


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    Documents are linked from a similarity of ``percent`` on.
    ``component_id`` is the smallest id that links lead to; ``kept`` marks that document.
    Intermediate tables go to the shared work folder.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketch = keep(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_key binary, signature binary"), "sketch")
    folded = keep(sketch.filter("set_key is not null and doc_id is not null").groupBy("set_key")
                    .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                         F.first("signature").alias("signature")), "folded")
    signatures = folded.select("id", "signature")

    # Trees: level by level, only members of nodes that are still large branch again.
    roots = signatures.withColumn("node", F.explode(F.sequence(F.lit(1), F.lit(trees_needed(percent)))))
    rows = _branch(roots.withColumn("node", F.xxhash64("node")), F.array(F.lit(0), F.lit(1)))
    pairs, large = None, None
    for level in range(DEPTH):
        rows = keep(rows, f"level-{level}")
        counts = rows.groupBy("node").count().filter("count > 1")
        small = (rows.join(counts.filter(F.col("count") <= SMALL_NODE), "node")
                 .groupBy("node").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                 .select(F.explode(F.expr("flatten(transform(ids, (x, i) -> transform("
                                          "slice(ids, i + 2, size(ids)), y -> struct(x as a, y as b))))")).alias("p"))
                 .select("p.a", "p.b").distinct())
        pairs = small if pairs is None else pairs.union(small)
        large = rows.join(counts.filter(F.col("count") > SMALL_NODE), "node")
        if level < DEPTH - 1:
            if large.isEmpty():
                break
            # One child always and a second one for 1 / similarity - 1 of the nodes.
            second = F.pmod(F.xxhash64("node", F.lit("second")), F.lit(1000)) < second_children(percent)
            rows = _branch(large.select("id", "node").join(signatures, "id"),
                           F.when(second, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))

    def agreeing(some: DataFrame) -> DataFrame:
        a, b = signatures.toDF("a", "a_signature"), signatures.toDF("b", "b_signature")
        return some.join(a, "a").join(b, "b").mapInArrow(_agreeing(agreeing_positions(percent)), "a long, b long")

    pairs = keep(agreeing(pairs.distinct()), "pairs")
    large = keep(large.select("id", "node"), "large")

    # Pools: each document is in one, and so are both ends of every possible link.
    stars = large.join(large.groupBy("node").agg(F.min("id").alias("b")), "node").select(F.col("id").alias("a"), "b")
    pools = connected_components(pairs.union(stars)).withColumnRenamed("component", "pool")
    sizes = (pools.join(folded.select("id", "n_shingles"), "id").groupBy("pool")
             .agg(F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")))
    pools = keep(pools.join(sizes, "pool"), "pools")
    # Texts are many times larger than ids: both sides are shuffled at any size, and each text once.
    sets = keep(docs.join(pools.withColumnRenamed("id", "doc_id").hint("merge"), "doc_id").dropDuplicates(["doc_id"])
                .mapInArrow(_sets, "id long, pool long, blocks long, shingles binary"), "sets")

    # Small pools share tasks.  Members of large ones meet in blocks, by parts of their signatures.
    tasks = max(1, pools.filter("blocks = 1").count() // BLOCK)
    shared = sets.filter("blocks = 1").select(
        F.lit(-1).alias("part"), F.pmod(F.xxhash64("pool"), F.lit(tasks)).alias("block"), "id", "shingles")
    parts = (pools.filter("blocks > 1").join(signatures, "id").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
             .select("id", "part", F.xxhash64("pool", F.expr(f"substring(signature, part * {PART_BYTES} + 1, {PART_BYTES})"))
                     .alias("value")))
    met = (parts.groupBy("part", "value").agg(F.count("*").alias("n")).filter("n > 1"))
    parts = (parts.join(met, ["part", "value"])
             .select("id", "part", F.xxhash64("value", F.pmod(F.xxhash64("id", "part"), F.ceil(F.col("n") / BLOCK))).alias("block")))
    blocks = sets.filter("blocks > 1").join(parts, "id").select("part", "block", "id", "shingles")
    links = keep(shared.union(blocks).groupBy("part", "block").applyInArrow(_block_links(percent), "a long, b long"), "links")

    # What large pools leave open: pairs between groups, and nodes that hold several groups.
    wide = sets.filter("blocks > 1").select("id", "shingles")
    if not wide.isEmpty():
        groups = connected_components(links)
        placed = large.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed = placed.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
        doubtful = placed.join(mixed, "node", "left_semi").select("id", "component").distinct()
        apart = (pairs.join(groups.toDF("a", "a_group"), "a", "left").join(groups.toDF("b", "b_group"), "b", "left")
                 .filter(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b"))
        rare = agreeing(sharing_rare_shingles(wide.join(doubtful, "id"), percent))
        open_pairs = keep(apart.union(rare).distinct(), "open-pairs")
        links = links.union(keep(
            open_pairs.join(wide.toDF("a", "a_set"), "a").join(wide.toDF("b", "b_set"), "b")
            .mapInArrow(_confirmed(percent), "a long, b long"), "late-links"))
    groups = connected_components(links)
    owner = folded.join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    return (sketch.join(owner, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
