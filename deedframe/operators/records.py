"""Record-level derived fields shared by the registry reports.

Loaded rows can repeat: a workbook loaded twice repeats its rows exactly,
with the same ``record_id``. Reports therefore derive the few columns they
need first (narrow, in the scan's stage) and then deduplicate that narrow
projection, so the shuffle moves a handful of short columns instead of the
raw text. Because copies are equal in every column, a whole-row ``distinct``
of the projection is the record deduplication, and it runs as a hash
aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedframe.functions import description as D
from deedframe.functions import document as Doc
from deedframe.functions.classify import transaction_class
from deedframe.functions.text import WS


def barrier(df: DataFrame) -> DataFrame:
    """Materialise the columns once before filters are applied on them.

    Spark pushes a filter below the projections that define its columns by
    inlining their expressions, which would run the regular expressions
    again. A one-row ``inline`` generator in between keeps the filter above.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def doc_key(doc_no: Column) -> Column:
    """Document number with every whitespace character removed."""
    return F.regexp_replace(doc_no, f"{WS}+", "")


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp, whatever the session zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
    return F.trunc(day, "month")


def add_texts(df: DataFrame, dates: str = "deed_dates", nature: str = "nature_value") -> DataFrame:
    """Stage 1: the extracted texts that later columns are read from.

    Adds ``registration_text``, ``execution_text``, ``doc_name``,
    ``market_text`` and ``consideration_text``, for the columns present.
    """
    cols = {}
    if dates in df.columns:
        cols["registration_text"] = Doc.tagged_date(F.col(dates), "R")
        cols["execution_text"] = Doc.tagged_date(F.col(dates), "E")
    if nature in df.columns:
        cols["doc_name"] = Doc.document_name(F.col(nature))
        cols["market_text"] = Doc.market_value(F.col(nature))
        cols["consideration_text"] = Doc.consideration_value(F.col(nature))
    return df.withColumns(cols)


def add_typed(df: DataFrame) -> DataFrame:
    """Stage 2: dates, amounts and transaction class from the stage-1 texts."""
    cols = {}
    if "registration_text" in df.columns:
        cols["registration_date"] = Doc.day_first_date(F.col("registration_text"))
        cols["execution_date"] = Doc.day_first_date(F.col("execution_text"))
    if "doc_name" in df.columns:
        cols["transaction_type"] = transaction_class(F.col("doc_name"))
        cols["market"] = Doc.as_amount(F.col("market_text"))
        cols["consideration"] = Doc.as_amount(F.col("consideration_text"))
    return df.withColumns(cols)


def derive(df: DataFrame, keep: list[str], derived: list[str]) -> DataFrame:
    """Input columns ``keep`` plus the ``derived`` fields, behind a barrier.

    ``derived`` may name any column made by :func:`add_texts` and
    :func:`add_typed`, plus ``registration_year``, ``built_area`` (square feet
    of the built-up area in the description, as a double) and ``doc_key``.
    """
    staged = add_typed(add_texts(df))
    extra = {}
    if "registration_year" in derived:
        extra["registration_year"] = F.year("registration_date")
    if "built_area" in derived:
        extra["built_area"] = D.built_square_feet(F.col("property_description")).try_cast("double")
    if "doc_key" in derived:
        extra["doc_key"] = doc_key(F.col("doc_no"))
    staged = staged.withColumns(extra)
    return barrier(staged.select(*keep, *derived))
