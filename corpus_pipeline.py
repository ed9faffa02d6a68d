"""Turns raw documents into packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept and is written as
Parquet before the next one reads it, so a lost run resumes cheaply and no
stage repeats another's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm import line_dedup, packing, quality, simhash
from rebuy.llm.queries import WORD_VOCABULARY, table, vocabulary_path
from rebuy.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.judge_documents(docs, table(spark, data_dir, "labels"))
    return judged.filter("kept").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated lines; those left without any word go."""
    return line_dedup.remove_repeated_lines(docs).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents and their places in the training sequences."""
    return packing.pack_pieces(
        packing.token_pieces(docs, vocabulary_path(WORD_VOCABULARY), end_id=0))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the ``documents`` table of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
