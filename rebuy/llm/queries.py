"""Named jobs over a data folder, each a function ``(spark, data_dir)``.

The folder holds parquet tables: ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id,
embedding) and ``pages`` (page_id, url, html).  Vocabulary files are read from
the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm import (chat_format, collocations, line_dedup, metric_search, packing,
                       quality, sentencepiece_codec, simhash, token_files, warc, window_packing)
from rebuy.session import materialize, path_join, work_dir

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def vocabulary_path(name: str) -> str:
    return path_join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path_join(data_dir, f"{name}.parquet"))


def fingerprint_text(fingerprint: str) -> Column:
    """A 64-bit fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.token_pieces(table(spark, data_dir, "documents"),
                                  vocabulary_path(WORD_VOCABULARY), end_id=0)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def window_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each part of each document lies in windows with hardly any padding."""
    return window_packing.pack_windows(table(spark, data_dir, "documents"),
                                       vocabulary_path(WORD_VOCABULARY), end_id=2)


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and lists what they hold."""
    folder = work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), folder,
                                  vocabulary_path(WORD_VOCABULARY), end_id=1)
    return (token_files.read_token_files(spark, folder)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", fingerprint_text("fingerprint"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, language score and verdict of every document."""
    judged = quality.judge_documents(table(spark, data_dir, "documents"),
                                     table(spark, data_dir, "labels"))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "score", "kept")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier line."""
    return line_dedup.remove_repeated_lines(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), metric_search.quantized("embedding").alias("vector"))
    return (metric_search.top_products(vectors, vectors.filter("id % 50 = 0"))
            .withColumnRenamed("id", "vec_id"))


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    model = vocabulary_path(PIECE_VOCABULARY)
    encoded = sentencepiece_codec.encode_texts(table(spark, data_dir, "documents"), model)
    return sentencepiece_codec.decode_ids(encoded, model).select(
        "doc_id", "ids", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Formats conversations as training examples and reads them back as digests."""
    return chat_format.digest_examples(chat_format.expand_replies(turns))


def archived_captures(spark: SparkSession, captures: DataFrame, date: str) -> DataFrame:
    """Archives captures as WARC files and reassembles them: one row a capture.

    The capture's number is read back from its metadata record, the line
    ``capture: <number>``.
    """
    folder = work_dir(spark, "web-archive")
    warc.write_archive(captures, folder, date)
    records = warc.read_records(spark, folder)
    notes = F.when(F.col("record_type") == "metadata", F.col("payload").cast("string"))
    read = materialize(records.withColumn("notes", notes).drop("payload"), "warc-records")
    number = F.regexp_extract(F.get("metadata", F.lit(0))["notes"], r"capture: (-?\d+)", 1)
    found = warc.assemble_captures(read).select(
        "record_id", number.cast("bigint").alias("capture_id"), "response.*").drop("record_id")
    ids = warc.assemble_captures(read).select("record_id", number.cast("bigint").alias("original"))
    # Responses refer to nothing; keys of their own keep them from one task.
    original = F.coalesce("refers_to", F.concat(F.lit("none "), F.col("capture_id").cast("string")))
    return (found.withColumn("refers_to", original)
            .join(ids.withColumnRenamed("record_id", "refers_to"), "refers_to", "left")
            .select("capture_id", "payload_bytes", "payload_digest", "record_type",
                    F.col("original").alias("refers_to")))
