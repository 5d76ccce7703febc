"""Table sources and sinks: Parquet and CSV through Spark's own readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The eleven columns of a loaded registry row, in table order.
DEED_COLUMNS = [
    "record_id",
    "source_file",
    "source_row",
    "office_code",
    "doc_no",
    "property_description",
    "deed_dates",
    "nature_value",
    "parties",
    "document_type",
    "extracted_at",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a small input over the cluster's task slots.

    A file stored as one row group scans as one task, which would run the
    whole regular-expression workload on one core. Inputs that already scan
    as at least as many partitions as there are task slots, as every large
    table does, are returned unchanged and cost no shuffle.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    if parts >= slots:
        return df
    return df.repartition(slots)


def read_deeds(spark: SparkSession, folder: str) -> DataFrame:
    """The raw registry rows (``deed_rows``), spread over the task slots."""
    return spread(read_table(spark, folder, "deed_rows"))


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """One row per workbook load (``extract_batches``)."""
    return read_table(spark, folder, "extract_batches")


def read_offices(spark: SparkSession, folder: str) -> DataFrame:
    """The office register (``offices``)."""
    return read_table(spark, folder, "offices")


def read_audits(spark: SparkSession, folder: str) -> DataFrame:
    """Audited property classes (``audited_classes``)."""
    return read_table(spark, folder, "audited_classes")


def unique_records(deeds: DataFrame) -> DataFrame:
    """One row per ``record_id``.

    A workbook loaded twice repeats its rows exactly (same ``record_id``,
    all columns equal), so a whole-row ``distinct`` is the deduplication.
    It plans as a hash aggregate with map-side combining, whereas keeping
    the first row per id would sort every row by id.
    """
    return deeds.distinct()


def write_table(df: DataFrame, path: str, format: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Save a table, replacing earlier output at ``path``.

    CSV keeps line feeds inside quoted cells, so it is written with ``"`` as
    the escape character and without trimming; read it back with
    :func:`read_csv_table`.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if format == "csv":
        writer = writer.options(
            header="true",
            escape='"',
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        )
    writer.format(format).save(path)
    return path


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV table written by :func:`write_table`."""
    return (
        spark.read.schema(schema)
        .options(
            header="true",
            escape='"',
            multiLine="true",
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        )
        .csv(path)
    )


def first_records(deeds: DataFrame, n: int, key: str = "record_id") -> DataFrame:
    """The distinct rows of the ``n`` smallest ``key`` values.

    Only the ids are deduplicated and ranked (a shuffle of one short column,
    combined map-side); the raw rows are then picked with a semi-join
    against those ``n`` ids, broadcast because ``n`` bounds their size, so
    no raw text is shuffled except the few rows returned.
    """
    ids = deeds.select(key).distinct().orderBy(key).limit(n)
    return deeds.join(F.broadcast(ids), key, "left_semi").distinct()
