"""Exact deduplication as a stateful stream.

Every document becomes a narrow entry: a digest of its normalised text, its id,
and the file that holds its content. A streaming aggregation keeps, per digest,
the smallest id with its location and the number of documents, in a state store
on disk (RocksDB) that never expires, so a later batch or a restart still finds
every earlier document. Where a digest was hit more than once, the full texts
are compared too; texts that only share a digest are told apart.

All of it is built-in Spark functions. Aggregates combine before each shuffle,
so a text with very many copies costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedframe.session import ensure_checkpoint_dir, new_output_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A run handles few batches, so each partition's store is closed when its task ends and holds no memory or disk.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
ENTRY = "id long, digest string, file string"
#: Ids of repeated documents are broadcast up to this many (16 bytes each), and joined by shuffle beyond it.
BROADCAST_IDS = 1_000_000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def keep_first_seen(spark: SparkSession, entries: str, folder: str) -> None:
    """Run new entry files through the keyed state, then stop.

    ``entries`` is a folder of Parquet files (``id, digest, file``). Each batch
    writes the digests it changed to ``<folder>/groups``; the state lies in
    ``<folder>/state``, so calling this again after files were added, or after
    a failure, goes on where it stopped and counts no file twice.
    """
    groups = (
        spark.readStream.schema(ENTRY)
        .parquet(entries)
        .groupBy("digest")
        .agg(F.min(F.struct("id", "file")).alias("first"), F.count("*").alias("group_size"))
    )

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/groups/batch={number}")

    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = (
            groups.writeStream.outputMode("update")
            .trigger(availableNow=True)
            .option("checkpointLocation", f"{folder}/state")
            .foreachBatch(write)
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def latest_groups(spark: SparkSession, folder: str) -> DataFrame:
    """``digest, keep_id, group_size`` as of the last batch.

    Ids only fall and sizes only grow, so the extremes over batches are the latest values.
    """
    schema = "digest string, first struct<id: long, file: string>, group_size long, batch int"
    changes = spark.read.schema(schema).parquet(f"{folder}/groups")
    return changes.groupBy("digest").agg(F.min("first.id").alias("keep_id"), F.max("group_size").alias("group_size"))


def _texts_of(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, digest, text`` of the documents in ``ids``, broadcast only if few."""
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(ids, "id")
    return texts.withColumn("text", normalised(F.col("text")))


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if identical after :func:`normalised`; the row with the
    smallest id stays. Null and empty texts are equal to each other. Ids must be
    unique and not null; other columns are ignored; an empty table gives no
    rows. ``digest`` finds the candidates; texts are compared in full.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_output_dir(spark, "exact-duplicates")
    text = normalised(F.col(text_col))
    docs.select(
        F.col(id_col).cast("long").alias("id"), digest(text).alias("digest"), F.input_file_name().alias("file")
    ).write.parquet(f"{folder}/entries")
    keep_first_seen(spark, f"{folder}/entries", folder)

    entries = spark.read.schema(ENTRY).parquet(f"{folder}/entries").select("id", "digest")
    groups = latest_groups(spark, folder)
    members = entries.join(groups, "digest")
    hits = entries.join(groups.where("group_size > 1"), "digest", "left_semi")
    texts = _texts_of(docs, hits, id_col, text_col)
    unlike = (
        texts.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low != high").select("digest")
    ).persist()
    if not unlike.isEmpty():
        shared = texts.join(unlike, "digest")
        by_text = shared.groupBy("digest", "text").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        apart = shared.join(by_text, ["digest", "text"]).select("id", "digest", "keep_id", "group_size")
        members = members.join(unlike, "digest", "left_anti").unionByName(apart)
    result = members.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "digest"
    )
    if digest is sha256:
        return result.withColumnRenamed("digest", "text_sha256")
    own = docs.select(F.col(id_col).alias("doc_id"), sha256(text).alias("text_sha256"))
    return result.drop("digest").join(own, "doc_id")
