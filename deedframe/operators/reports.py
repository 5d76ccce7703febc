"""Summary and inspection reports over enriched or raw registration rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedframe.functions.vocab import COMMON_TAGS, LEASE_DEEDS, PARTY_TAGS, SALES_DEEDS
from deedframe.operators.extract import q
from deedframe.operators.records import barrier


def transaction_summary(classes: DataFrame, col: str = "Transaction Type") -> DataFrame:
    """One row: ``sales, lease, others, total`` from a class column.

    A single global aggregate; each task sends one partial row.
    """
    c = q(col)
    return classes.agg(
        F.count_if(c == "Sales").alias("sales"),
        F.count_if(c == "Lease").alias("lease"),
        F.count_if(c == "Others").alias("others"),
        F.count(F.lit(1)).alias("total"),
    )


def property_summary(classes: DataFrame, col: str = "Property Type") -> DataFrame:
    """Count per class present, largest first, ties by class name."""
    return (
        classes.groupBy(q(col).alias("property_type"))
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("records"), F.asc("property_type"))
    )


def missing_boundaries(
    df: DataFrame, key: str = "record_id", description: str = "property_description", boundaries: str = "Boundires", n: int = 10
) -> DataFrame:
    """Records without a boundary clause: the first ``n`` by key with their
    raw description, each carrying the total count of such records.

    The count is a scalar subquery and the listing a top-k, so neither the
    matching rows nor their count pass through the driver; no rows come back
    when nothing is missing.
    """
    flagged = barrier(df.select(q(key).alias(key), q(description).alias(description), q(boundaries).alias("_b")))
    missing = flagged.where(F.col("_b") == "").drop("_b")
    total = missing.agg(F.count(F.lit(1)))
    return missing.orderBy(key).limit(n).withColumn("missing_total", total.scalar())


def _tag_pattern(tags) -> str:
    return "\\((?:" + "|".join(tags) + ")\\)"


RARE_TAGS = tuple(t for t in PARTY_TAGS if t not in COMMON_TAGS)


def audit_party_roles(
    df: DataFrame,
    key: str = "record_id",
    parties: str = "parties",
    seller: str = "Seller",
    buyer: str = "Buyer",
    n: int = 50,
) -> DataFrame:
    """Among the first ``n`` records by key, those using a less common role tag.

    The tags are matched case-sensitively, so ``(mr)`` does not count.
    """
    first = df.select(q(key).alias(key), q(parties).alias("_p"), q(seller).alias(seller), q(buyer).alias(buyer)).orderBy(key).limit(n)
    return first.where(F.col("_p").rlike(_tag_pattern(RARE_TAGS))).select(key, F.col("_p").alias("parties_text"), seller, buyer)


SAMPLE_VIEWS = {
    "built": (["BUILT", "BUILT in SqFt"], 10),
    "extent": (["EXTENT", "EXTENT in SqFt"], 10),
    "parties": (["parties", "Seller", "Buyer"], 20),
    "classes": (["Document Type", "Transaction Type", "Property Type"], 20),
}


def sample_extractions(enriched: DataFrame, view: str, key: str = "record_id") -> DataFrame:
    """Source and derived columns side by side for the first records by key.

    Views: ``built`` and ``extent`` (10 rows of the field and its square
    feet), ``parties`` (20 rows of party text, sellers and buyers) and
    ``classes`` (20 rows of deed name and both classes). The plan is a top-k.
    """
    cols, n = SAMPLE_VIEWS[view]
    return enriched.select(q(key).alias(key), *[q(c).alias(c) for c in cols]).orderBy(key).limit(n)


def all_samples(enriched: DataFrame, key: str = "record_id") -> DataFrame:
    """All four sample views in one long table ``(view, key, column, value)``."""
    parts = []
    for view in SAMPLE_VIEWS:
        sample = sample_extractions(enriched, view, key)
        cols = [c for c in sample.columns if c != key]
        pairs = F.array(*[F.struct(F.lit(c).alias("column"), q(c).cast("string").alias("value")) for c in cols])
        parts.append(sample.select(F.lit(view).alias("view"), key, F.inline(pairs)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def deed_type_catalog(docs: DataFrame) -> DataFrame:
    """Records per distinct (deed code, deed name) with the transaction class.

    ``docs`` holds one row per record with ``doc_code``, ``doc_name`` and
    ``transaction_type``.
    """
    return docs.groupBy("doc_code", "doc_name", "transaction_type").agg(F.count(F.lit(1)).alias("records")).select(
        "doc_code", "doc_name", "records", "transaction_type"
    )


def unknown_deed_names(docs: DataFrame) -> DataFrame:
    """Non-empty deed names classed ``Others``, with their record counts.

    ``matches_ignoring_case`` tells a misspelt case (``SALE DEED``) from a
    deed type outside the vocabularies.
    """
    known = [n.lower() for n in SALES_DEEDS + LEASE_DEEDS]
    others = docs.where((F.col("doc_name") != "") & (F.col("transaction_type") == "Others"))
    return others.groupBy("doc_name").agg(F.count(F.lit(1)).alias("records")).withColumn(
        "matches_ignoring_case", F.lower("doc_name").isin(*known)
    )
