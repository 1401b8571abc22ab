"""Merkle manifest against a plain computation of the same trees.  All documents are made up."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from ridewise.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    doc_id, source, lang, n_chars, text = row[:5]
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return sha(*values)


def tree(nodes):
    """The root and, for each node, the siblings left and right on the way up."""
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 3 * 3
            paths[i].append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 3])))
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        at = [place // 3 for place in at]
    return nodes[0], paths


def expected(rows, changed=lambda row: row):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        parts[source] = own, *tree([leaf_of(r) for r in own])
    root, tops = tree([parts[s][1] for s in sources])
    out = []
    for source, top in zip(sources, tops):
        own, subroot, paths = parts[source]
        for row, path in zip(own, paths):
            node = leaf_of(changed(row))
            for left, right in path + top:
                node = sha(left, node, right)
            proof = sha(*[left + right for left, right in path + top])
            out.append((row[0], leaf_of(row), subroot, root, proof, node, node == root))
    return sorted(out, key=str)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_proofs_equal_plain_trees(spark):
    rows = [(i * 7 % 5000, "hot", "en", i, f"text {i}\nmore", "x") for i in range(5000)]
    rows += [(i, f"s{i % 40}", None, None, f"line\n{i}", None) for i in range(100)]
    rows += [(None, None, None, None, None, None), (3, None, "", 0, "", None), (4, "lone é", "fr", 1, "\n", None),
             (9, "twice", "en", 1, "a", None), (9, "twice", "en", 1, "a", None), (9, "twice", "en", 1, "b", None),
             (None, "twice", "en", None, "long " * 50_000, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)

    def stripped(row):
        return (*row[:4], row[4].replace("\n", "") if row[4] is not None and (row[0] or 0) % 2 else row[4])

    text = F.when(F.col("doc_id") % 2 == 1, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = rows_of(manifest.with_proofs(docs, text))
    assert found == expected(rows, stripped)
    assert any(r[-1] for r in found) and not all(r[-1] for r in found)


def test_small_manifests(spark):
    for rows in ([], [(1, "a", "en", 1, "x", None)], [(1, "a", "en", 1, "x", None), (1, "b", "en", 1, "x", None)],
                 [(i, "a", "en", 1, "x", None) for i in range(4)]):
        assert rows_of(manifest.with_proofs(spark.createDataFrame(rows, SCHEMA))) == (expected(rows) if rows else [])
