"""Ready-to-run jobs over a folder of corpus tables: each takes (spark, folder).

The folder holds Parquet tables: documents (doc_id, text, lang, source, n_chars), labels
(doc_id, quality, toxic) and embeddings (vec_id, embedding).  Tokenizer files are found in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinelake.config import new_work_dir
from cinelake.llm import (
    interpolation,
    language_labels,
    near_dedup,
    nearest,
    packing,
    pair_index_bpe,
    passage_quality,
    simhash,
    substring_dedup,
    surrogates,
    text_rules,
    vector_codes,
)
from cinelake.operators.skew import join_facts

FOLDS = 5
LEAST_QUALITY = 0.3


def _fold() -> Column:
    """A document's fold, from 0 to 4: the checksum of its id as text, modulo 5."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> str:
    """The secret that surrogates follow from: SURROGATE_KEY, or a fixed one for trials."""
    return os.environ.get("SURROGATE_KEY", "trial")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a bigram model learned from four folds of five."""
    scores = interpolation.interpolated_scores(_table(spark, folder, "documents"), _fold() != 1)
    return scores.withColumn("held_out", _fold() == 1).drop("learned")


def quality_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, learned from the labels of four folds of five."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_fold() != 0).select("doc_id", F.col("quality").alias("label"))
    scores = passage_quality.quality_scores(docs, passage_quality.trained_model(docs, labels))
    good = (F.col("score") >= LEAST_QUALITY).cast("int")
    return scores.select("doc_id", (_fold() == 0).alias("held_out"), "score", good.alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four folds of five."""
    found = language_labels.text_languages(_table(spark, folder, "documents"), _fold() != 0)
    return found.select("doc_id", (_fold() == 0).alias("held_out"), "lang_pred", "score", "shares")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the plain rules and resemble those labelled as good."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    return text_rules.resembling_trusted(_table(spark, folder, "documents"), trusted)


@F.pandas_udf(StringType())
def _words_digest(texts: pd.Series) -> pd.Series:
    """SHA-256 of a text's words, joined by single spaces."""
    return texts.map(lambda t: hashlib.sha256(b" ".join((t or "").encode().split())).hexdigest())


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one holds too."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cleaned = substring_dedup.remove_repeated_passages(docs)
    return cleaned.select("doc_id", "n_words", "n_removed", _words_digest("text").alias("kept_sha256"))


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    done = pair_index_bpe.encoded(_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), packed=True)
    return done.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.packed(_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), with_ids=False)


def personal_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with made-up values in place of personal data and credentials."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, surrogate_key())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return nearest.top_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return near_dedup.near_duplicate_groups(_table(spark, folder, "documents"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """An eight-byte code for each vector, with what it loses, also in all for each label."""
    vectors, path = _table(spark, folder, "embeddings").select("vec_id", "embedding", "label"), new_work_dir(spark, "vector-codes")
    codebooks = vector_codes.trained_codebooks(vectors)
    label = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("none"))
    vector_codes.encoded(vectors, codebooks).select("vec_id", "code", "error", label.alias("label")).write.parquet(path)
    codes = spark.read.parquet(path)
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n"))
    numbers = ",".join(str(x) for entries in codebooks for x in entries.ravel().tolist())
    digest = F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    return join_facts(codes, by_label, "label", codes.count()).select("vec_id", "code", "error", "label_error", digest)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with close fingerprints that each document belongs to."""
    return simhash.fingerprint_groups(_table(spark, folder, "documents"))
