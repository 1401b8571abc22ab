"""Text and vector jobs over one data folder: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm import language, manifest, mixing, near_dup, ngram, packing, quality, rules, secrets, top_k, whitening
from ridewise.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(parts: int, part: int) -> Column:
    """A fixed share of the documents that models never learn from, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets are at least 85 percent similar."""
    return near_dup.near_duplicates(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text; a third of the documents is held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out(3, 1).alias("held_out"))
    model = language.fit_language_model(docs.filter("not held_out"))
    return (language.predict_language(docs.select("doc_id", "held_out", "text"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with rules learned from the labelled ones; a third is held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", held_out(3, 1).alias("held_out"))
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label")).filter(~held_out(3, 1))
    model = quality.fit_quality_rules(docs.filter("not held_out"), labels)
    return quality.score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others, exactly."""
    vectors = top_k.whole_vectors(read(spark, data_dir, "embeddings"))
    return top_k.top_k_inner_products(vectors, F.col("id") % 20 == 0)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, at weights 1, 2, 3, repeating."""
    docs = read(spark, data_dir, "documents")
    return mixing.words_taken(mixing.mix_sources(docs)).select("doc_id", "size", "source_size", "target", "taken")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by rules whose cutoffs are certified on the labelled good ones."""
    labels = read(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return (rules.judge(read(spark, data_dir, "documents").select("doc_id", "text"), labels)
            .select("doc_id", *counts, "base_failed", "kept"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens, with a checksum of every piece's ids."""
    return (packing.pack(read(spark, data_dir, "documents"), carry=F.crc32)
            .select("doc_id", "start", "length", F.col("value").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a word model learned from nine tenths of the documents."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", (~held_out(10, 0)).alias("train"))
    return (ngram.score_texts(docs).withColumn("held_out", held_out(10, 0))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest and proof of every document, and a check that notices lost line breaks.

    In half of the documents, chosen by a checksum of the id, the text is checked without its
    line breaks, as a careless export would leave it; those that had any fail.
    """
    docs = read(spark, data_dir, "documents")
    stripped = F.when(held_out(2, 0), F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return manifest.with_proofs(docs, stripped)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials in every document: by their written form, and by how new they look."""
    return secrets.find_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector on the 16 strongest independent directions of all distinct vectors."""
    return whitening.whiten(read(spark, data_dir, "embeddings"))
