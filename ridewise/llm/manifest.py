"""Merkle manifest: one digest that vouches for every document, and a proof for each.

Each document is a leaf.  The leaves of a source, in the order of their ids, form a tree: every
run of three consecutive nodes is hashed into one parent until a single node, the source's
root, remains.  A tree of the same kind over the sources' roots gives the root of the data set.

A level of a tree is one window: ``lag`` and ``lead`` at the fixed distance of that level, masked
by the node's slot in its run and by the length of the run, supply the siblings, and the row of
the first child hashes the parent.  ``LEVELS`` levels share one shuffle and one sort, because
their windows cover the same blocks of ``3 ** LEVELS`` rows.  Only the top node of each block goes
on to the next round, so a source of any size is spread over many tasks and the work is in
proportion to the number of documents.  Texts are hashed where they are read and never shuffled.

Results: a missing value is hashed as ``-``, which no value can be mistaken for.  Documents without
a source form a source of their own, which comes first; documents without an id come first in
their source.  Rows that share source and id are ordered by their digest; equal rows all count.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.session import run_dir

#: Nodes hashed into one parent.
RUN = 3
#: Levels that one shuffle computes.
LEVELS = 7
BLOCK = RUN**LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest_of(fields: list[Column]) -> Column:
    """Hex SHA-256 of the fields, each with its length in front, so that no two lists look alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add ``place`` (from 0) and ``size`` within each ``tree``, without sorting a tree in one task.

    A range-partitioned sort deals the rows out in order; the counts of its partitions tell
    where each partition starts.
    """
    spark = rows.sparkSession
    rows.write.parquet(f"{folder}-read")
    rows = spark.read.parquet(f"{folder}-read").withColumn("_row", F.monotonically_increasing_id())
    (rows.orderBy("tree", *order, "_row").withColumn("_at", F.monotonically_increasing_id())
     .withColumn("_part", F.shiftright("_at", 33)).drop("_row").write.parquet(f"{folder}-sorted"))
    rows = spark.read.parquet(f"{folder}-sorted")
    earlier = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("tree", "_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
             .select("tree", "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                     F.sum("_n").over(Window.partitionBy("tree")).alias("size")))
    # Rows of one tree are consecutive in a sort partition, so no window over the rows is needed.
    return (rows.join(parts, ["tree", "_part"])
            .withColumn("place", F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_part", "_first", "_before", "_at"))


def _climb(nodes: DataFrame) -> DataFrame:
    """Add ``path``, the siblings on the way up through ``LEVELS`` levels, and ``top``, the node reached.

    ``path`` lists ``(left, right)``, the joined digests on both sides.  Where a tree has a single
    node left, there is no further level.
    """
    columns = [c for c in nodes.columns if c != "top"]
    nodes = nodes.selectExpr("*", "digest as top", f"place div {BLOCK} as block")
    window = "over (partition by tree, block order by place)"
    for level in range(LEVELS):
        step = RUN**level
        at, count = f"(place div {step})", f"((size + {step - 1}) div {step})"
        left = ", ".join(f"if({at} % {RUN} >= {d}, lag(top, {d * step}) {window}, '')" for d in range(RUN - 1, 0, -1))
        right = ", ".join(f"if({at} % {RUN} < {RUN - d} and {at} + {d} < {count}, lead(top, {d * step}) {window}, '')"
                          for d in range(1, RUN))
        sides = f"named_struct('left', concat({left}), 'right', concat({right}), 'hashed', {count} > 1)"
        kept = [*columns, "block", *[f"sides{n}" for n in range(level)]]
        nodes = nodes.selectExpr(*kept, "top", f"if(place % {step} = 0, {sides}, null) as sides{level}")
        parent = f"if({count} > 1, sha2(concat(top, sides{level}.right), 256), top)"
        nodes = nodes.selectExpr(*kept, f"sides{level}", f"if(place % {step * RUN} = 0, {parent}, null) as top")
    # The rows up to the next first child lie below the same node and share its siblings.
    upto = window[:-1] + " rows between unbounded preceding and current row)"
    sides = ", ".join(f"last(sides{level}, true) {upto}" for level in range(LEVELS))
    return nodes.selectExpr(*columns, "block", "top", f"filter(array({sides}), s -> s.hashed) as path")


def _proven(nodes: DataFrame, folder: str, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path``, as ``finish`` gives them for the last node of each tree."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return finish(nodes)
    climbed = _climb(nodes)
    (climbed.filter(F.col("place") % BLOCK == 0)
     .select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
             F.col("top").alias("digest")).write.parquet(f"{folder}-up"))
    above = _proven(nodes.sparkSession.read.parquet(f"{folder}-up"), f"{folder}-up", finish)
    above = above.select("tree", F.col("place").alias("block"), "subroot", "root", F.col("path").alias("above"))
    return (climbed.join(above, ["tree", "block"]).withColumn("path", F.concat("path", "above"))
            .drop("above", "block", "top"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def with_proofs(docs: DataFrame, checked: Column | None = None) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row of ``docs``.

    ``docs`` has the columns ``FIELDS``.  ``checked`` is the text to verify against the manifest, the
    documents' own text by default: ``folded_root`` follows from it and the recorded siblings,
    and ``verified`` tells whether it equals the recorded root.
    """
    folder = run_dir(docs.sparkSession, "manifest")
    leaf = digest_of([F.col(c) for c in FIELDS])
    other = leaf
    if checked is not None:
        other = F.when(checked.eqNullSafe(F.col("text")), leaf).otherwise(
            digest_of([F.col(c) for c in FIELDS[:-1]] + [checked]))
    leaves = docs.select(F.struct(F.col("source").cast("string")).alias("tree"), "doc_id", leaf.alias("digest"),
                         other.alias("checked"))

    def at_root(nodes: DataFrame) -> DataFrame:
        path = F.array().cast("array<struct<left:string,right:string,hashed:boolean>>")
        return nodes.withColumns({"subroot": F.col("digest"), "root": F.col("digest"), "path": path})

    def over_sources(subroots: DataFrame) -> DataFrame:
        """The last nodes of all sources are the leaves of one more tree."""
        nodes = subroots.select(F.struct(F.lit(0)).alias("tree"), F.col("tree").alias("source"), "digest")
        proven = _proven(_numbered(nodes, ["source"], f"{folder}/sources"), f"{folder}/sources", at_root)
        return (subroots.join(proven.select(F.col("source").alias("tree"), "root", "path"), "tree")
                .withColumn("subroot", F.col("digest")))

    proven = _proven(_numbered(leaves, ["doc_id", "digest"], f"{folder}/leaves"), f"{folder}/leaves", over_sources)
    siblings = F.array_join(F.transform("path", lambda side: F.concat(side["left"], side["right"])), "")
    return (proven.withColumn("folded_root", folded(F.col("checked"), F.col("path")))
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                    F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
