"""From raw documents to token ids: language, exact copies, near copies, source mix and encoding.

Every stage takes the documents that the one before it kept; its result is written to the cluster's shared
folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm import bpe, exact_dedup, groups, language, mixing, near_dedup


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are NULL or hold no letter, and write the predicted language into ``lang``.

    Without any labelled document there is nothing to predict from, and ``lang`` stays NULL.
    """
    model = language.train(docs)
    if not model.labels:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    known = language.identify(docs, model, carry=docs.columns, names=("_lang", "_score")).filter(F.col("_lang") != language.UNKNOWN)
    return known.withColumn("lang", F.col("_lang")).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's share of the mix asks for."""
    return mixing.take(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode(docs, bpe.read_vocabulary(), carry=("doc_id", "lang", "source"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the encoded mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = groups.store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
