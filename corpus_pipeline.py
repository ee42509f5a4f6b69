"""Turn raw documents into training data in five stages.

Each stage takes the session, the documents that the one before it kept, and
the folder that holds the tables.  Every result is written as Parquet and read
again, so a stage never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.jobs import held_out, table
from shoplens.llm.mixing import mix
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.ngram_quality import text_quality
from shoplens.llm.pieces import encode_pieces
from shoplens.llm.staging import if_small, stage
from shoplens.llm.toxicity import fit_token_model, score_toxicity


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not among ``ids``; a null id always stays."""
    return docs.join(if_small(stage(ids.select("doc_id").distinct(), "rejected")), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = fit_token_model(docs, table(spark, sf_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).where("toxicity.score < 0.5").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model of good text finds far too surprising."""
    good = table(spark, sf_dir, "labels").where((F.col("quality") == 1) & ~held_out())
    return _without(docs, text_quality(docs, good).where("not accepted"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring sources to their weights; a document taken twice stands in the result twice."""
    mixed = mix(docs, weights=(3, 1, 2))
    return mixed.where("mix.copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of each text."""
    return encode_pieces(docs).drop("exact")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
