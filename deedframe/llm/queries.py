"""The training-data operators applied to the tables of a folder.

Each function takes ``(spark, folder)``, reads its whole table and returns one
row per document, page or piece. Texts and ids are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import deedframe
from deedframe.llm import (
    byte_bpe,
    exact_duplicates,
    html_text,
    language_model,
    near_duplicates,
    packing,
    token_alignment,
    toxicity,
    url_rules,
    warc,
)
from deedframe.session import ensure_checkpoint_dir, new_output_dir, ship_package

#: Sites by the end of their host and the beginning of the path.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark, deedframe)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into pieces and placed in sequences of 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select(
        "doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks).select("doc_id", "ids"), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    path = new_output_dir(spark, "warc")
    warc.write_warc(_table(spark, folder, "pages"), path)
    return warc.read_records(spark, path)


def exact_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the first document of equal text."""
    return exact_duplicates.find_exact_duplicates(_table(spark, folder, "documents"))


def _checksum(divisor: int) -> Column:
    """The CRC-32 of the document's id, written as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a model that has not seen a quarter of the labels."""
    held_out = _checksum(4) == 2
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of texts that share four fifths of their word pairs."""
    return near_duplicates.find_near_duplicates(_table(spark, folder, "documents"), words=2, percent=80)


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's article as plain text."""
    ensure_checkpoint_dir(spark)
    return html_text.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a model learned from nine tenths of them."""
    held_out = _checksum(10) == 0
    scores = language_model.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out)


def aligned_tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens by two tokenizers, aligned, with how usual their links are in all documents."""
    ensure_checkpoint_dir(spark)
    path = new_output_dir(spark, "aligned")
    aligned = token_alignment.align_documents(
        _table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256").write.parquet(path)
    scored = token_alignment.score_links(spark.read.parquet(path))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address judged by ``SITE_RULES`` and by the pages it is another address of."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_pages(_table(spark, folder, "pages"), rules)
