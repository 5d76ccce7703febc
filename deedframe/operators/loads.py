"""Checks of workbook loads: double loads, row counts, lineage and quality.

``extract_batches`` has one row per load and grows with the data, so it is
never broadcast by assumption: each check first reduces it to one row per
workbook (or per load) and joins on ``source_file``. Spark's adaptive
execution turns such a join into a broadcast at run time when the reduced
side is measured to be small, and splits a skewed workbook's partition
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedframe.functions.text import is_blank
from deedframe.operators.records import derive


def detect_double_loads(batches: DataFrame) -> DataFrame:
    """Workbooks loaded more than once, with first and last load times."""
    return (
        batches.groupBy("source_file")
        .agg(
            F.count_distinct("load_id").alias("loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("loads") >= 2)
    )


def rows_per_file(deeds: DataFrame) -> DataFrame:
    """Distinct records per source file."""
    return (
        deeds.select("source_file", "record_id")
        .distinct()
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("found_rows"))
    )


def reconcile_batch_counts(batches: DataFrame, deeds: DataFrame) -> DataFrame:
    """Each load against the row count its office declared."""
    found = F.coalesce(F.col("found_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("unknown"))
        .when(found == F.col("declared_rows"), F.lit("ok"))
        .when(found < F.col("declared_rows"), F.lit("short"))
        .otherwise(F.lit("over"))
    )
    return (
        batches.select("load_id", "source_file", "declared_rows")
        .join(rows_per_file(deeds), "source_file", "left")
        .select("load_id", "source_file", "declared_rows", found.alias("found_rows"), status.alias("status"))
    )


def first_loads(batches: DataFrame) -> DataFrame:
    """Per workbook: its earliest load (ties to the smaller id) and load count."""
    first = F.min(F.struct("loaded_at", "load_id"))
    return batches.groupBy("source_file").agg(first.alias("first"), F.count(F.lit(1)).alias("loads"))


def record_lineage(deeds: DataFrame, batches: DataFrame) -> DataFrame:
    """Each record with the load that first brought its workbook in."""
    records = deeds.select("record_id", "source_file").distinct()
    return records.join(first_loads(batches), "source_file", "left").select(
        "record_id",
        "source_file",
        F.col("first.load_id").alias("first_load_id"),
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.coalesce(F.col("loads"), F.lit(0)).cast("bigint").alias("loads"),
    )


def unknown_office_rows(deeds: DataFrame, offices: DataFrame) -> DataFrame:
    """Office codes in the rows that the office register lacks."""
    per_code = deeds.groupBy("office_code").agg(
        F.count_distinct("record_id").alias("rows"), F.count_distinct("source_file").alias("files")
    )
    return per_code.join(offices.select("office_code"), "office_code", "left_anti")


def data_quality_by_file(deeds: DataFrame) -> DataFrame:
    """Per workbook, how many records lack each source text."""
    flags = deeds.select(
        "source_file",
        "record_id",
        is_blank(F.col("property_description")).alias("d"),
        is_blank(F.col("deed_dates")).alias("t"),
        is_blank(F.col("nature_value")).alias("n"),
        is_blank(F.col("parties")).alias("p"),
        F.col("doc_no").isNull().alias("k"),
        F.col("document_type").isNotNull().alias("has_type"),
    ).distinct()
    return flags.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("d").alias("null_description"),
        F.count_if("t").alias("null_dates"),
        F.count_if("n").alias("null_nature"),
        F.count_if("p").alias("null_parties"),
        F.count_if("k").alias("null_doc_no"),
        F.bool_or("has_type").alias("has_document_type"),
    )


def late_registrations(deeds: DataFrame, batches: DataFrame) -> DataFrame:
    """Records registered outside the period their workbook claims to cover."""
    periods = batches.groupBy("source_file").agg(
        F.min("period_from").alias("period_from"), F.max("period_to").alias("period_to")
    )
    rec = derive(deeds, ["record_id", "source_file"], ["registration_date"]).distinct()
    dated = rec.where(F.col("registration_date").isNotNull()).join(periods, "source_file")
    date = F.col("registration_date")
    outside = (date < F.col("period_from")) | (date > F.col("period_to"))
    days = F.when(date < F.col("period_from"), F.datediff("period_from", date)).otherwise(
        F.datediff(date, "period_to")
    )
    return dated.where(outside).select(
        "record_id", "source_file", "registration_date", "period_from", days.cast("int").alias("days_outside")
    )


def split_valid_rows(deeds: DataFrame, description: str = "property_description"):
    """Deduplicate rows by record and split them into valid and quarantined.

    A row is valid when its description holds a non-whitespace character.
    Returns ``(valid, quarantined)``; the quarantine has ``record_id``,
    ``source_file``, ``source_row`` and ``reason``.
    """
    if description not in deeds.columns:
        raise ValueError(f"column {description!r} is required")
    rows = deeds.distinct()
    flagged = rows.withColumn("_valid", ~is_blank(F.col(description)))
    valid = flagged.where("_valid").drop("_valid")
    quarantined = flagged.where(~F.col("_valid")).select(
        "record_id", "source_file", "source_row", F.lit("missing_description").alias("reason")
    )
    return valid, quarantined
