"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns documents with the
same columns; the last one returns the pieces of the packed sequences. Stages are joined
by Parquet tables, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from metafold.llm import line_dedup, near_duplicates, packing, surrogates, toxicity
from metafold.llm.byte_pairs import tokenizer_file
from metafold.llm.staging import documents, stored


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels finds toxic go."""
    return toxicity.without_toxic(docs, toxicity.train_on_labels(docs, spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that nearly repeat an earlier one go; every document stays."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return near_duplicates.without_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data is replaced by surrogates of the same kind.

    The session setting ``metafold.surrogates.key`` is their secret key. Without it each run
    draws its own, so nobody can undo them, but two runs give different surrogates.
    """
    key = spark.conf.get("metafold.surrogates.key", None) or secrets.token_hex(32)
    return surrogates.with_surrogates(docs, key)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents become pieces of training sequences, with their token ids."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
