"""From raw documents to packed training sequences, in four stages.

Each stage takes all documents that the one before it kept, drops what it
rejects, and returns the rest with their columns unchanged; the last one returns
the packed pieces. Every stage's result is written as Parquet and read again, so
a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import deedframe
from deedframe.llm.exact_duplicates import find_exact_duplicates
from deedframe.llm.near_duplicates import find_near_duplicates
from deedframe.llm.packing import pack_documents
from deedframe.llm.toxicity import fit_toxicity, score_toxicity
from deedframe.session import new_output_dir, ship_package

TOXIC = 0.4
#: Dropped ids are broadcast up to this many (8 bytes each) and joined by shuffle beyond it.
BROADCAST_IDS = 2_000_000


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``dropped``."""
    ids = dropped.select("doc_id")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score below ``TOXIC``, by a model fitted to the table ``labels``."""
    ship_package(spark, deedframe)
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model, score_col="_toxicity").where(F.col("_toxicity") < TOXIC).drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each text."""
    found = find_exact_duplicates(docs).select("doc_id", "kept").checkpoint()
    return _without(docs, found.where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    ship_package(spark, deedframe)
    found = find_near_duplicates(docs).select("doc_id", "kept").checkpoint()
    return _without(docs, found.where("not kept"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All remaining documents as pieces of training sequences."""
    ship_package(spark, deedframe)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    output = new_output_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
