"""From raw documents to packed training sequences.

Five stages, each written to the shared folder before the next one reads it:
toxic documents go, one of each group of near duplicates stays, personal data
is replaced, sources are mixed to their target weights, and the texts are
packed into token sequences.  The first four keep the columns of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.llm import jobs, mixing, pii, simhash, toxicity
from cabmetrics.llm.words import word_count
from cabmetrics.plans.output import persist_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = jobs.toxicity_model(docs, jobs.read(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs, **jobs.NEAR)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data and secrets; ``n_chars`` follows the new text."""
    found = "entities"
    while found in docs.columns:
        found = f"_{found}"
    replaced = pii.checked(pii.replace_entities(docs, jobs.surrogate_key(), found=found), found).drop(found)
    return replaced.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return mixing.mix(docs, word_count(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every token piece in the training sequences."""
    return jobs.place_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = persist_table(spark, stage(spark, docs, sf_dir), "corpus_pipeline", name)
    return docs
