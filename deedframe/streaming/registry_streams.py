"""Continuous registry jobs over a landing folder of workbook loads.

Each load of a workbook lands as Parquet files in one folder, with the
eleven ``deed_rows`` columns (and any extra load columns, which are kept
out of the outputs). The jobs read that folder with Structured Streaming,
one or a few files per micro-batch, and keep their progress in a checkpoint
folder, so a stopped job restarted on the same folders resumes after the
last committed batch: nothing is skipped and nothing counted twice.

Every sink write is idempotent per batch: a batch replayed after a failure
overwrites exactly what its first attempt wrote. The ingest finds repeated loads
by the record ids in the tables that it has written. The daily counts remove them
with streaming deduplication on ``record_id``; that state lives in the state
store (set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
provider on a cluster, so it is kept on local disk rather than in memory).
No watermark is set, because a copy or a late row may arrive at any time
and must still be handled exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deedframe.functions.document import registration_date
from deedframe.functions.text import is_blank
from deedframe.plans.documents import merge_into_current
from deedframe.session import list_dirs, path_exists
from deedframe.sources.tables import DEED_COLUMNS


def read_landing(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 8) -> DataFrame:
    """The landing folder as a stream, oldest files first, a few per batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def _run(writer, available_now: bool):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id:09d}"


def ingest_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    clean: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Validate arriving rows into a clean table and a quarantine table.

    Copies of a ``record_id`` that this or an earlier batch holds are dropped. A row is valid when
    its description holds a non-whitespace character; valid rows keep their
    eleven columns unchanged, invalid ones are quarantined with
    ``record_id, source_file, source_row, reason``. Each batch writes its own
    folder under ``clean`` and ``quarantine``. Returns the streaming query
    (finished when ``available_now``).
    """
    rows = read_landing(spark, landing, schema).select(*DEED_COLUMNS)
    ids = StructType([schema["record_id"]])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # As many partitions as the batch's size calls for: a small load is not written as hundreds of files.
        parts = max(batch.rdd.getNumPartitions(), batch.sparkSession.sparkContext.defaultParallelism)
        batch = batch.repartition(parts, "record_id").dropDuplicates(["record_id"])
        earlier = [
            f"{table}/{name}" for table in (clean, quarantine) for name in list_dirs(spark, table)
            if name.startswith("batch=") and int(name[6:]) < batch_id
        ]
        if earlier:
            seen = batch.sparkSession.read.schema(ids).parquet(*earlier).repartition(parts, "record_id")
            batch = batch.join(seen, "record_id", "left_anti").select(*DEED_COLUMNS)
        flagged = batch.withColumn("_valid", ~is_blank(F.col("property_description"))).persist()
        flagged.where("_valid").drop("_valid").write.mode("overwrite").parquet(_batch_path(clean, batch_id))
        flagged.where(~F.col("_valid")).select(
            "record_id", "source_file", "source_row", F.lit("missing_description").alias("reason")
        ).write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))
        flagged.unpersist()

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def daily_counts_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    counts: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Keep registrations per office and registration day up to date.

    Copies of a ``record_id`` are dropped; records without a usable
    registration date are left out; late rows are counted. The aggregate is
    kept in the state store and each batch's changed counts are merged into
    the next generation of the counts table (``<counts>/batch=<id>``), so a
    replayed batch rewrites its own generation.
    """
    rows = read_landing(spark, landing, schema).select("record_id", "office_code", "deed_dates")
    dated = (
        rows.dropDuplicates(["record_id"])
        .select("office_code", registration_date(F.col("deed_dates")).alias("day"))
        .where(F.col("day").isNotNull())
    )
    totals = dated.groupBy("office_code", "day").agg(F.count(F.lit(1)).alias("records"))

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        previous = [
            name for name in list_dirs(spark, counts)
            if name.startswith("batch=") and int(name[6:]) < batch_id
            and path_exists(spark, f"{counts}/{name}/_SUCCESS")
        ]
        merged = changed.persist()
        if previous:
            old = spark.read.parquet(f"{counts}/{previous[-1]}")
            merged = old.join(changed.select("office_code", "day"), ["office_code", "day"], "left_anti").unionByName(changed)
        merged.write.mode("overwrite").parquet(_batch_path(counts, batch_id))
        changed.unpersist()

    writer = totals.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_daily_counts(spark: SparkSession, counts: str) -> DataFrame:
    """The newest committed generation of the daily counts table."""
    gens = [n for n in list_dirs(spark, counts) if n.startswith("batch=") and path_exists(spark, f"{counts}/{n}/_SUCCESS")]
    if not gens:
        raise FileNotFoundError(f"no committed counts under {counts}")
    return spark.read.parquet(f"{counts}/{gens[-1]}")


def current_documents_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    buckets: int | None = None,
):
    """Merge arriving workbook loads into the current-documents table.

    Each batch is merged with :func:`deedframe.plans.documents.merge_into_current`:
    the newest extract wins whatever the arrival order, and merging the
    same rows again changes nothing, so a replayed batch or a repeated load
    leaves the table as it was. ``buckets`` sets the table's hash buckets
    per office when the first batch creates it; give it for a table that
    will grow well beyond its first batch.
    """
    rows = read_landing(spark, landing, schema).select(*DEED_COLUMNS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_current(batch, table, texts=["property_description"], buckets=buckets)

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_batched_table(spark: SparkSession, base: str) -> DataFrame:
    """All batch folders of a table written by a stream, as one table."""
    return spark.read.parquet(base).drop("batch")
