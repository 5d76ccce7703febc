"""Registration documents across extracts.

A registration document is identified by ``office_code`` and ``doc_key``
(``doc_no`` without whitespace). An office can re-extract a document under
a new ``record_id`` with small text changes, so one document can have several
versions. Every operator here groups by the document key; winners are picked
with ``max(struct(...))`` aggregates, which combine map-side, so a document
with very many versions never has to be sorted or held in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedframe.functions.text import normalize_one_line
from deedframe.operators.records import barrier, derive, doc_key

TEXT_COLUMNS = ["property_description", "deed_dates", "nature_value", "parties"]

#: Document numbers are searched for gaps in blocks of this many, so that a busy office is spread over tasks.
NUMBER_BLOCK = 1 << 16


def with_doc_key(deeds: DataFrame) -> DataFrame:
    """Rows that have a document identity, with ``doc_key`` added."""
    keyed = deeds.withColumn("doc_key", doc_key(F.col("doc_no")))
    return keyed.where(F.col("doc_key").isNotNull() & (F.col("doc_key") != ""))


def current_versions(deeds: DataFrame, texts: list[str] = TEXT_COLUMNS) -> DataFrame:
    """One row per document: the newest extract, ties to the larger id.

    Columns: ``office_code, doc_key, record_id, extracted_at``, the ``texts``
    of the kept row unchanged, and ``versions`` (distinct record ids).
    """
    rows = with_doc_key(deeds.select("record_id", "office_code", "doc_no", "extracted_at", *texts))
    newest = F.max(F.struct("extracted_at", "record_id", *texts))
    agg = rows.groupBy("office_code", "doc_key").agg(
        newest.alias("_w"), F.count_distinct("record_id").alias("versions")
    )
    return agg.select(
        "office_code",
        "doc_key",
        F.col("_w.record_id").alias("record_id"),
        F.col("_w.extracted_at").alias("extracted_at"),
        *[F.col(f"_w.{c}").alias(c) for c in texts],
        "versions",
    )


def duplicate_documents(deeds: DataFrame) -> DataFrame:
    """Documents with two or more versions and whether their texts differ.

    Texts differ when the versions do not all carry the same four texts;
    NULLs compare equal to each other. The count of distinct text tuples is
    exact and computed by a two-level aggregate, never by collecting them;
    each record has one text tuple, so the per-tuple record counts add up to
    the versions.
    """
    rows = with_doc_key(deeds.select("record_id", "office_code", "doc_no", "extracted_at", *TEXT_COLUMNS))
    texts = F.struct(*TEXT_COLUMNS)
    per_text = rows.groupBy("office_code", "doc_key", texts.alias("t")).agg(
        F.count_distinct("record_id").alias("ids"),
        F.min("extracted_at").alias("first"),
        F.max("extracted_at").alias("last"),
    )
    per_doc = per_text.groupBy("office_code", "doc_key").agg(
        F.sum("ids").alias("versions"),
        F.count(F.lit(1)).alias("texts"),
        F.min("first").alias("first_extracted_at"),
        F.max("last").alias("last_extracted_at"),
    )
    return per_doc.where(F.col("versions") >= 2).select(
        "office_code",
        "doc_key",
        F.col("versions").cast("bigint"),
        "first_extracted_at",
        "last_extracted_at",
        (F.col("texts") > 1).alias("texts_differ"),
    )


def value_changes_between_extracts(deeds: DataFrame) -> DataFrame:
    """Documents whose market or consideration value differs between versions."""
    rec = derive(
        deeds, ["record_id", "office_code"], ["doc_key", "market_text", "consideration_text"]
    ).distinct()
    keyed = rec.where(F.col("doc_key").isNotNull() & (F.col("doc_key") != ""))
    return (
        keyed.groupBy("office_code", "doc_key")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("market_text").alias("market_values"),
            F.count_distinct("consideration_text").alias("consideration_values"),
        )
        .where((F.col("versions") >= 2) & ((F.col("market_values") > 1) | (F.col("consideration_values") > 1)))
    )


def description_key(description) -> F.Column:
    """Lower-cased one-line description, the identity of a described property."""
    return F.lower(normalize_one_line(description))


def repeated_property_descriptions(deeds: DataFrame) -> DataFrame:
    """Descriptions shared by two or more documents."""
    rec = barrier(
        deeds.select(
            "record_id",
            "office_code",
            description_key(F.col("property_description")).alias("description_key"),
            doc_key(F.col("doc_no")).alias("doc_key"),
        )
    ).distinct()
    described = rec.where(F.col("description_key").isNotNull() & (F.col("description_key") != ""))
    doc = F.when(F.col("doc_key").isNotNull() & (F.col("doc_key") != ""), F.struct("office_code", "doc_key"))
    return (
        described.groupBy("description_key")
        .agg(
            F.count_distinct(doc).alias("documents"),
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("office_code").alias("offices"),
        )
        .where(F.col("documents") >= 2)
    )


def counted_extracts(rows: DataFrame, document: list[str]) -> DataFrame:
    """One row per document and ``extracted_at``: the one with the largest ``record_id``."""
    order = Window.partitionBy(*document).orderBy("extracted_at", "record_id")
    following = rows.withColumn("_next", F.lead("extracted_at").over(order))
    return following.where("_next is null or _next <> extracted_at").drop("_next")


def periods(extracts: DataFrame, document: list[str]) -> DataFrame:
    """The periods in which the texts of each document stayed the same.

    ``extracts`` comes from :func:`counted_extracts`. Its successive rows with equal
    texts (NULLs being equal) form a period, which is given by its first row and gets
    ``version`` (from 1), ``valid_from``, ``valid_to`` (NULL for the last) and
    ``changed``: the text columns that differ from the period before, none for the
    first. All windows share one sort by document and time.
    """
    order = Window.partitionBy(*document).orderBy("extracted_at", "record_id")
    names = [F.when(~F.col(t).eqNullSafe(F.lag(t).over(order)), F.lit(t)) for t in TEXT_COLUMNS]
    states = extracts.withColumns({"_first": F.lag("record_id").over(order).isNull(), "changed": F.array_compact(F.array(*names))})
    begun = states.where("_first or size(changed) > 0")
    return begun.select(
        *document,
        F.row_number().over(order).alias("version"),
        "record_id",
        *TEXT_COLUMNS,
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(order).alias("valid_to"),
        F.when(F.col("_first"), F.array().cast("array<string>")).otherwise(F.col("changed")).alias("changed"),
    )


def missing_document_numbers(deeds: DataFrame) -> DataFrame:
    """Ranges of document numbers that were skipped, per office and year.

    Counts documents numbered ``<digits>/<four-digit year>``; other forms and
    numbers beyond 64 bits are ignored. A number is missing when it lies between two
    delivered ones. Columns: ``office_code, year, first_missing, last_missing``.
    """
    form = r"^([0-9]+)/([0-9]{4})\z"
    key = doc_key(F.col("doc_no"))
    numbers = barrier(
        deeds.select(
            "office_code",
            F.regexp_extract(key, form, 2).try_cast("int").alias("year"),
            F.regexp_extract(key, form, 1).try_cast("bigint").alias("number"),
        )
    ).where("number is not null")
    numbers = numbers.withColumn("block", F.expr(f"number div {NUMBER_BLOCK}")).distinct()
    year = ["office_code", "year"]
    inside = Window.partitionBy(*year, "block").orderBy("number")
    blocks = numbers.groupBy(*year, "block").agg(F.min("number").alias("first"), F.max("number").alias("number"))
    between = Window.partitionBy(*year).orderBy("number")
    steps = numbers.select(*year, "number", F.lead("number").over(inside).alias("next")).unionByName(
        blocks.select(*year, "number", F.lead("first").over(between).alias("next"))
    )
    return steps.where("next - number > 1").select(
        *year, (F.col("number") + 1).alias("first_missing"), (F.col("next") - 1).alias("last_missing")
    )
