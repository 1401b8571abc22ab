"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages to the table ``documents``.  Each stage gets all that the one before it
kept, and its result is written to the shared work folder and read again, so a lost executor
repeats one stage at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm import language, mixing, near_dup, packing, quality
from ridewise.llm.queries import read
from ridewise.session import run_dir


def aside(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns as one, so that no name clashes with what an operator adds."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"), "text")


def back(docs: DataFrame) -> list:
    """The columns of ``docs`` from what ``aside`` made of it."""
    return [F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns]


def with_key(docs: DataFrame) -> DataFrame:
    """Add ``_key``, which tells documents apart even if their id is missing or used twice."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; texts without any language go."""
    model = language.fit_language_model(docs)
    return (language.predict_language(aside(docs), model).filter(F.col("lang_pred") != language.UNKNOWN)
            .withColumn("_row", F.col("_row").withField("lang", F.col("lang_pred"))).select(back(docs)))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the rules learned from ``labels`` call bad."""
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality_rules(docs, labels)
    return (quality.with_statistics(aside(docs), keep_text=True)
            .filter(quality.compile_rules(model) >= 0.5).select(back(docs)))


#: Percent of shared shingles from which documents are near copies.
NEAR_COPY = 80


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Documents without an id count as the largest.  Different texts under one id all stay.
    """
    keyed = with_key(docs)
    found = near_dup.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), NEAR_COPY)
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "_key")).alias("first")
    kept = (found.select(F.col("doc_id").alias("_key"), "component_id")
            .join(keyed.select("_key", F.col("doc_id").alias("id")).distinct(), "_key")
            .groupBy("component_id").agg(first).select("first._key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target shares.

    A document appears as often as the mix takes its words, to the nearest whole number.
    """
    keyed = with_key(docs)
    mix = mixing.mix_sources(keyed.select(F.col("_key").alias("doc_id"), "source", "text"))
    taken = (mixing.words_taken(mix).groupBy(F.col("doc_id").alias("_key"))
             .agg(F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("_copies"))
             .filter("_copies > 0"))
    return keyed.join(taken, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of 2048, one row for each piece of a document."""
    return packing.pack(docs).withColumnRenamed("value", "ids")


STAGES = [
    ("language", identify_language),
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
