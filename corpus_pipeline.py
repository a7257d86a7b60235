"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again for the next stage, so a lost executor costs
part of one stage. All but the last keep the columns of the documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.llm.exact_dedup import collapsed, distinct_rows
from scrubframe.llm.language_profiles import identify, learn_profiles
from scrubframe.llm.personal_data import mask_personal_data
from scrubframe.llm.sequence_packing import TOKENIZER, pack_sequences
from scrubframe.llm.simhash_groups import simhash_groups
from scrubframe.sources.storage import shared_dir

#: Text that is less near to every known language than this is no text in any of them.
LEAST_SCORE = 0.2


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in.

    Rejects texts that are NULL or have no letter, and those that are far from
    every language. If no document is labelled, all texts with a letter stay.
    """
    docs = docs.filter(F.col("text").rlike(r"\p{L}"))
    if docs.filter("lang IS NOT NULL").isEmpty():
        return docs
    added = tuple(max(docs.columns, key=len) + suffix for suffix in ("_lang", "_score"))
    return identify(docs, learn_profiles(docs), added).filter(F.col(f"`{added[1]}`") >= LEAST_SCORE).drop(*added)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each text; white space makes no difference."""
    return distinct_rows(docs, collapsed(F.col("text")))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest doc_id, of each group of near copies.

    Rows that share a doc_id stay or go together; those without one stay.
    """
    dropped = simhash_groups(docs).filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their text replaced by its kind."""
    clean = mask_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with their token ids."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", in_known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is kept in the shared folder of the session."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
