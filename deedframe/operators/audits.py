"""Audited property classes: the current label and auditor disagreements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_audit_label(audits: DataFrame) -> DataFrame:
    """Per record, the non-null class of its latest audit (ties: larger id)."""
    labelled = F.when(
        F.col("property_class").isNotNull(), F.struct("audited_on", "audit_id", "property_class")
    )
    agg = audits.groupBy("record_id").agg(F.max(labelled).alias("_w"), F.count(F.lit(1)).alias("audits"))
    return agg.where(F.col("_w").isNotNull()).select(
        "record_id",
        F.col("_w.property_class").alias("property_class"),
        F.col("_w.audit_id").alias("audit_id"),
        F.col("_w.audited_on").alias("audited_on"),
        "audits",
    )


def audit_conflicts(audits: DataFrame) -> DataFrame:
    """Records whose auditors gave two or more different classes.

    The class set per record is bounded by the six classes, so collecting it
    is safe whatever the number of audits.
    """
    labelled = audits.where(F.col("property_class").isNotNull())
    return (
        labelled.groupBy("record_id")
        .agg(
            F.sort_array(F.collect_set("property_class")).alias("classes"),
            F.count(F.lit(1)).alias("audits"),
        )
        .where(F.size("classes") >= 2)
    )
