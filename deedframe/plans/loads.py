"""Load checks and the validated, deduplicated registration tables.

Jobs that must leave a table behind write it to an ``output`` folder given by
the caller, or to a fixed place under the session's shared folder
(``spark.checkpoint.dir``) that belongs to their input folder. They replace
earlier output and return what they wrote read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from deedframe.functions.document import registration_date
from deedframe.operators import loads as L
from deedframe.plans import sql_fragments as S
from deedframe.session import kept_output_dir
from deedframe.sources.tables import (
    read_batches,
    read_deeds,
    read_offices,
    unique_records,
    write_table,
)


def detect_double_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks loaded more than once, with first and last load times."""
    return L.detect_double_loads(read_batches(spark, folder))


def reconcile_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each load's found rows against the count its office declared."""
    return L.reconcile_batch_counts(read_batches(spark, folder), read_deeds(spark, folder))


def record_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Each record with the load that first brought its workbook in."""
    return L.record_lineage(read_deeds(spark, folder), read_batches(spark, folder))


def unknown_office_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Office codes in the rows that the office register lacks."""
    return L.unknown_office_rows(read_deeds(spark, folder), read_offices(spark, folder))


def data_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per workbook, how many records lack each source text."""
    return L.data_quality_by_file(read_deeds(spark, folder))


def late_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Records registered outside the period their workbook covers."""
    return L.late_registrations(read_deeds(spark, folder), read_batches(spark, folder))


def ingest(deeds: DataFrame, clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Deduplicate and validate raw rows, writing the clean and quarantine tables.

    Both tables are replaced. Returns them read back from storage.
    """
    valid, quarantined = L.split_valid_rows(deeds)
    spark = deeds.sparkSession
    write_table(valid, clean_path)
    write_table(quarantined, quarantine_path)
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


def ingest_deed_rows(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Valid, distinct registration rows; invalid ones go to a quarantine table.

    A row is valid when its description holds a non-whitespace character.
    The clean table is written to ``<output>/clean`` and the quarantine, with
    a reason per record, to ``<output>/quarantine``.
    """
    base = output or kept_output_dir(spark, "ingest", folder)
    clean, _ = ingest(read_deeds(spark, folder), f"{base}/clean", f"{base}/quarantine")
    return clean


_MANIFEST_SCHEMA = StructType(
    [
        StructField("office", StringType()),
        StructField("year", IntegerType()),
    ]
)


def write_by_office_year(deeds: DataFrame, path: str) -> DataFrame:
    """Write distinct records partitioned by office and registration year.

    Every record keeps its eleven columns in the files, so that any reader gets
    ``office_code`` as text; the partition columns are ``office`` and ``year``, the
    year of the registration date (NULL when it has none).
    Earlier output is replaced. Returns the manifest
    ``office_code, year, rows`` read back from the written table.

    Rows are clustered by the partition columns before the write (a
    ``rebalance`` hint), so each task writes few files; adaptive execution
    splits the partition of a large office-year over several tasks instead
    of leaving it to one writer.
    """
    records = unique_records(deeds)
    keyed = records.withColumns({"office": F.col("office_code"), "year": F.year(registration_date(F.col("deed_dates")))})
    clustered = keyed.hint("rebalance", "office", "year")
    (
        clustered.write.mode("overwrite")
        .partitionBy("office", "year")
        .parquet(path)
    )
    # The schema keeps partition values typed: office ``0012`` stays a string.
    read_schema = StructType(
        [StructField("record_id", records.schema["record_id"].dataType)] + list(_MANIFEST_SCHEMA.fields)
    )
    written = deeds.sparkSession.read.schema(read_schema).parquet(path)
    return written.groupBy(F.col("office").alias("office_code"), "year").agg(F.count(F.lit(1)).alias("rows"))


def write_registrations_by_office_year(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Distinct records written partitioned by office and year; the manifest."""
    path = output or kept_output_dir(spark, "by_office_year", folder)
    return write_by_office_year(read_deeds(spark, folder), path)


# Reference SQL (DuckDB, tables as views) restating each job's result.

DOUBLE_LOADS_SQL = """
SELECT source_file, count(DISTINCT load_id) AS loads, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM extract_batches GROUP BY source_file HAVING count(DISTINCT load_id) >= 2
"""

BATCH_RECONCILIATION_SQL = """
WITH found AS (SELECT source_file, count(DISTINCT record_id) AS n FROM deed_rows GROUP BY source_file)
SELECT b.load_id, b.source_file, b.declared_rows, coalesce(f.n, 0) AS found_rows,
       CASE WHEN b.declared_rows IS NULL THEN 'unknown' WHEN coalesce(f.n, 0) = b.declared_rows THEN 'ok'
            WHEN coalesce(f.n, 0) < b.declared_rows THEN 'short' ELSE 'over' END AS status
FROM extract_batches b LEFT JOIN found f ON f.source_file = b.source_file
"""

RECORD_LINEAGE_SQL = """
WITH recs AS (SELECT DISTINCT record_id, source_file FROM deed_rows),
firsts AS (
  SELECT source_file, arg_min(load_id, (loaded_at, load_id)) AS first_load_id,
         min(loaded_at) AS first_loaded_at, count(*) AS loads
  FROM extract_batches GROUP BY source_file)
SELECT r.record_id, r.source_file, f.first_load_id, f.first_loaded_at, coalesce(f.loads, 0) AS loads
FROM recs r LEFT JOIN firsts f ON f.source_file = r.source_file
"""

UNKNOWN_OFFICE_ROWS_SQL = """
SELECT office_code, count(DISTINCT record_id) AS rows, count(DISTINCT source_file) AS files
FROM deed_rows WHERE office_code NOT IN (SELECT office_code FROM offices)
GROUP BY office_code
"""

FILE_QUALITY_SQL = f"""
WITH {S.RECORDS}
SELECT source_file, count(*) AS records,
       count(*) FILTER (WHERE {S.is_blank('property_description')}) AS null_description,
       count(*) FILTER (WHERE {S.is_blank('deed_dates')}) AS null_dates,
       count(*) FILTER (WHERE {S.is_blank('nature_value')}) AS null_nature,
       count(*) FILTER (WHERE {S.is_blank('parties')}) AS null_parties,
       count(*) FILTER (WHERE doc_no IS NULL) AS null_doc_no,
       bool_or(document_type IS NOT NULL) AS has_document_type
FROM records GROUP BY source_file
"""

LATE_REGISTRATIONS_SQL = f"""
WITH {S.RECORDS}, {S.DERIVED},
periods AS (SELECT source_file, min(period_from) AS period_from, max(period_to) AS period_to
            FROM extract_batches GROUP BY source_file)
SELECT d.record_id, d.source_file, d.reg_date AS registration_date, p.period_from,
       CAST(CASE WHEN d.reg_date < p.period_from THEN p.period_from - d.reg_date
                 ELSE d.reg_date - p.period_to END AS INTEGER) AS days_outside
FROM derived d JOIN periods p ON p.source_file = d.source_file
WHERE d.reg_date IS NOT NULL AND (d.reg_date < p.period_from OR d.reg_date > p.period_to)
"""

VALID_ROWS_SQL = f"""
SELECT DISTINCT * FROM deed_rows WHERE NOT {S.is_blank('property_description')}
"""

ROWS_BY_OFFICE_YEAR_SQL = f"""
WITH {S.RECORDS}, {S.DERIVED}
SELECT office_code, CAST(year(reg_date) AS INTEGER) AS year, count(*) AS rows FROM derived GROUP BY ALL
"""
