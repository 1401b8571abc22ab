"""Every stage of the corpus pipeline on odd rows: missing values, repeats and clashing names."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_handle_odd_rows(spark, odd_dir):
    docs = corpus_pipeline.read(spark, odd_dir, "documents").filter("doc_id < 120").withColumns(
        {"score": F.lit("clash"), "stats": F.lit(1), "size": F.lit(2), "kept": F.lit(True)})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, odd_dir)
        assert found.columns == docs.columns, name
        assert found.count() > 0, name
        assert stage(spark, docs.limit(0), odd_dir).count() == 0, name


def test_only_near_copies_go(spark):
    # Texts made up for the test: each number is a word of its own.
    def text(first, changed=0):
        return " ".join(["changed"] * changed + [f"w{i}" for i in range(first + changed, first + 100)])

    rows = [(7, text(0)), (3, text(0, 14)), (None, text(0)), (None, text(1000)), (None, text(2000)),
            (5, text(3000)), (5, text(4000)), (5, text(4000))]
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    expected = {rows[i] for i in (1, 3, 4, 5, 6)}
    found = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert len(found) == len(expected) and set(found) == expected
    mixed = corpus_pipeline.mix_to_weights(spark, kept, "")
    assert {(r["doc_id"], r["text"]) for r in mixed.collect()} == expected


def test_pipeline_runs_from_end_to_end(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").count() == 0
