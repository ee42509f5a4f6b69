"""Jobs over a folder of tables: each reads whole tables and returns one result row per input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import toxicity
from shoplens.llm.exact_copies import exact_copies, one_space, text_hash
from shoplens.llm.licenses import scan_licenses
from shoplens.llm.mixing import mix
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.ngram_quality import text_quality
from shoplens.llm.page_text import page_texts
from shoplens.llm.pieces import encode_pieces
from shoplens.llm.vector_links import similar_vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by the checksum of its id, never used for learning labels."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels are learned outside the held-out fifth."""
    documents = table(spark, folder, "documents")
    model = toxicity.fit_token_model(documents, table(spark, folder, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.size("toxicity.first_words").alias("n_segments"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies among all documents: three-word shingles, similarity of 0.85 or more."""
    groups = near_duplicates(table(spark, folder, "documents"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by source weights of 3, 1, 2 to one and a half times their words."""
    mixed = mix(table(spark, folder, "documents").select("doc_id", "source", "text"), weights=(3, 1, 2), share=1.5)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    scanned = scan_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    return scanned.select(
        "doc_id", "license.n_words", F.col("license.n_phrases").alias("n_base"), "license.first_word", "license.last_word",
        F.array_join("license.phrase_labels", ",").alias("base_labels"),
        F.array_join("license.labels", ",").alias("labels"), "license.score")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    return page_texts(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, each checked to decode to its text."""
    encoded = encode_pieces(table(spark, folder, "documents").select("doc_id", "text"))
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "exact")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good, and whether it is accepted."""
    good = table(spark, folder, "labels").where((F.col("quality") == 1) & ~held_out())
    return text_quality(table(spark, folder, "documents"), good)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies among all embeddings of one label: cosine of 0.93 or more."""
    groups = similar_vectors(table(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents but for white space, with the hash of each text."""
    documents = table(spark, folder, "documents")
    return exact_copies(documents.select("doc_id", "text", text_hash(one_space("text")).alias("text_sha256"))).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
