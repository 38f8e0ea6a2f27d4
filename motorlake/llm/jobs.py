"""Corpus jobs over a folder with one Parquet file per table."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm import (bpe, exact_dedup, html_text, importance, language, lattice, license_scan, mixing, near_dedup, repeats,
                           secret_scan, substrings, vector_codes)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    coded = bpe.round_trip(_table(spark, root, "documents"), bpe.read_vocabulary())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the copy that stays, and the size of its group of equal texts."""
    return exact_dedup.find_copies(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighing 5, 2, 1 in turn, takes from every document."""
    drawn, targets, sizes = mixing.mix(_table(spark, root, "documents"))
    names = list(targets)
    quotas = spark.createDataFrame(pa.table({
        "source": pa.array(names, pa.string()), "source_size": pa.array([sizes[s] for s in names], pa.int64()),
        "target": pa.array([targets[s] for s in names], pa.float64())}))
    own = drawn.withColumn("source", F.col("sources")[0])
    return (own.join(quotas, own["source"].eqNullSafe(quotas["source"]))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; one in five, chosen by key, is held out of the training."""
    docs = _table(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = language.train(docs.filter(~F.col("held_out")))
    return language.identify(docs, model, carry=("doc_id", "held_out"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document its class of near copies and the number of documents linked to it."""
    return near_dedup.find_near_copies(_table(spark, root, "documents"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every embedding the number of close vectors of its label and the component that they form."""
    return lattice.find_near_vectors(_table(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(_table(spark, root, "pages"))


def licence_statements(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements in the documents, with their family."""
    return license_scan.find_licences(_table(spark, root, "documents"), license_scan.train(spark))


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in the documents, look-alikes removed."""
    model = secret_scan.train(secret_scan.labelled_findings(spark))
    return secret_scan.find_secrets(_table(spark, root, "documents"), model, path="source")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of fifty words and more that several documents share."""
    return repeats.find_repeats(_table(spark, root, "documents"))


def text_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that thirteen-word passages of earlier documents leave, with a digest of the rest."""
    left = substrings.remove_repeats(_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def vector_codes_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Short code and coding error of every embedding, the error of its label and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress(_table(spark, root, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (vector_codes.with_group_error(coded)
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def target_resample(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark texts: one in twenty, with weights and ranks of all."""
    return importance.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
