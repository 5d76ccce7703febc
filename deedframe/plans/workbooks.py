"""Workbook jobs: the registration table exported as one workbook per office."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedframe.session import new_output_dir
from deedframe.sources import workbooks as W
from deedframe.sources.tables import DEED_COLUMNS, read_deeds, unique_records

# The registry text columns a workbook carries, by their loaded names.
WORKBOOK_TEXT_COLUMNS = ["property_description", "deed_dates", "nature_value", "parties", "document_type"]


def export_office_workbooks(deeds: DataFrame, folder: str) -> DataFrame:
    """Distinct records written as one workbook per office; the manifest.

    The manifest is saved next to the workbooks and returned read back, so
    the workbooks are written exactly once.
    """
    records = unique_records(deeds)
    manifest = W.export_workbooks(records, folder, by="office_code", key="record_id", columns=DEED_COLUMNS)
    manifest.write.mode("overwrite").parquet(f"{folder}/_manifest")
    return deeds.sparkSession.read.parquet(f"{folder}/_manifest")


def export_workbooks(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One workbook per office of the registry rows in ``folder``."""
    return export_office_workbooks(read_deeds(spark, folder), output or new_output_dir(spark, "workbooks"))


def read_registry_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Registry workbooks under ``folder`` as one table of text cells.

    The first sheet of each must have a ``property_description`` column.
    """
    return W.read_workbooks(spark, folder, WORKBOOK_TEXT_COLUMNS, required="property_description")
