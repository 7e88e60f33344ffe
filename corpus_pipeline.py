"""Turn raw documents into packed training sequences, one stage after another.

Each stage is a function (spark, docs, folder) -> DataFrame over the rows that the stage
before it kept.  ``folder`` holds the corpus tables: documents, and the labels that the
quality classifier learns from.  All stages but the last return the columns of documents.
``run`` writes each stage's result as Parquet under the cluster's shared folder and reads
it back, so that a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.config import new_work_dir
from cinelake.llm import jobs, near_dedup, packing, passage_quality, substring_dedup, surrogates


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scores = passage_quality.quality_scores(docs, passage_quality.trained_model(docs, labels))
    return scores.where(F.col("score") >= jobs.LEAST_QUALITY).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, also where one has a fifth more text."""
    groups = near_dedup.near_duplicate_groups(docs, shingle=5, percent=80)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages of earlier documents; those with nothing left go."""
    cut = substring_dedup.remove_repeated_passages(docs)
    return sized(cut.where("n_removed = 0 or n_removed < n_words").select(docs.columns))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts with made-up values in place of personal data and credentials."""
    return sized(surrogates.with_surrogates(docs, jobs.surrogate_key()).select(docs.columns))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in training sequences."""
    return packing.packed(docs, jobs.tokenizer("byte_bpe_50k.json"))


def sized(docs: DataFrame) -> DataFrame:
    """The documents with n_chars, where they have it, brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/stage-{i}")
        docs = spark.read.parquet(f"{work}/stage-{i}")
    return docs
