"""Properties and the documents registered on them.

The offices' property index says which document concerns which property. Its
document numbers are compared without whitespace. The document texts are parsed
where they are read; after that only short columns move, and windows over a
property hold document numbers and dates, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedframe.functions import document as Doc
from deedframe.functions.classify import transaction_class
from deedframe.functions.parties import distinct_names, party_entries
from deedframe.functions.text import strip_ws
from deedframe.operators.documents import with_doc_key
from deedframe.operators.records import barrier

DOCUMENT = ["office_code", "doc_key"]
PROPERTY = ["office_code", "property_id"]
ORDER = ["registration_date", "doc_key"]

#: Deeds besides sales that pass a property on, as the registry spells them.
OTHER_TRANSFERS = ("Gift Settlement", "Settlement in favour of famil", "Release", "Partition")


def newest_versions(deeds: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of the newest version of each document, with ``doc_key`` and ``columns``.

    The version is chosen on ids and times alone, and only the rows of chosen
    versions are joined to their texts. Repeated loads of a row are kept.
    """
    versions = with_doc_key(deeds.select("record_id", "office_code", "doc_no", "extracted_at"))
    newest = versions.groupBy(*DOCUMENT).agg(F.max(F.struct("extracted_at", "record_id")).alias("v"))
    rows = with_doc_key(deeds.select("record_id", "office_code", "doc_no", *columns)).drop("doc_no")
    return rows.join(newest.select("v.record_id"), "record_id", "left_semi")


def documents_of_properties(index: DataFrame) -> DataFrame:
    """Distinct ``office_code, doc_key, property_id`` of the index; entries without a property are left out."""
    return with_doc_key(index.where("property_id is not null")).select(*DOCUMENT, "property_id").distinct()


def dated_documents(deeds: DataFrame, columns: dict[str, Column], texts: list[str]) -> DataFrame:
    """One row per document: its registration date and ``columns``, which read the ``texts`` of its newest version."""
    parsed = newest_versions(deeds, ["deed_dates", *texts]).select(
        *DOCUMENT, Doc.registration_date(F.col("deed_dates")).alias("registration_date"), *(c.alias(n) for n, c in columns.items())
    )
    return parsed.distinct()


def encumbrance_statements(deeds: DataFrame, index: DataFrame) -> DataFrame:
    """Every document of every property, numbered by registration date (null last) and document number.

    Columns: ``office_code, property_id, entry_no, doc_key, registration_date,
    doc_code, doc_name, market_value, consideration_value, sellers, buyers``. A
    document that concerns several properties stands in each one's statement;
    documents without an index entry are left out.
    """
    nature, parties = F.col("nature_value"), party_entries(F.col("parties"))
    documents = dated_documents(
        deeds,
        {
            "doc_code": Doc.document_code(nature),
            "doc_name": Doc.document_name(nature),
            "market_value": Doc.market_value(nature),
            "consideration_value": Doc.consideration_value(nature),
            "sellers": distinct_names(parties, "seller"),
            "buyers": distinct_names(parties, "buyer"),
        },
        ["nature_value", "parties"],
    )
    # Numbered on narrow rows, so that a property with very many documents gathers no texts.
    dates = dated_documents(deeds, {}, []).join(documents_of_properties(index), DOCUMENT)
    order = Window.partitionBy(*PROPERTY).orderBy(F.asc_nulls_last("registration_date"), "doc_key")
    numbered = dates.select(*DOCUMENT, "property_id", F.row_number().over(order).alias("entry_no"))
    return numbered.join(documents, DOCUMENT).select(
        *PROPERTY,
        "entry_no",
        "doc_key",
        "registration_date",
        "doc_code",
        "doc_name",
        "market_value",
        "consideration_value",
        "sellers",
        "buyers",
    )


def _people(deeds: DataFrame, index: DataFrame, wanted: str) -> DataFrame:
    """One row per property, dated document that is ``wanted``, and person, with the sides the person is on.

    Documents are chosen by date and ``wanted``, a condition on ``kind`` and
    ``transfers``, before their parties are parsed.
    """
    name = Doc.document_name(F.col("nature_value"))
    documents = barrier(
        dated_documents(
            deeds,
            {
                "kind": transaction_class(name),
                "transfers": (transaction_class(name) == "Sales") | strip_ws(name).isin(*OTHER_TRANSFERS),
                "parties": F.col("parties"),
            },
            ["nature_value", "parties"],
        )
    ).where(f"registration_date is not null and {wanted}")
    # An inner explode would parse twice, first to find documents without parties.
    people = (
        documents.withColumn("p", F.explode_outer(party_entries(F.col("parties"))))
        .where("p.key <> ''")
        .groupBy(*DOCUMENT, "registration_date", "kind", "transfers", F.col("p.key").alias("party_key"))
        .agg(
            F.max(F.col("p.side") == "buyer").alias("buys"),
            F.max(F.col("p.side") == "seller").alias("sells"),
            F.min(F.when(F.col("p.side") == "buyer", F.struct("p.position", "p.name"))).getField("name").alias("buyer_name"),
        )
    )
    return people.join(documents_of_properties(index), DOCUMENT)


def title_breaks(deeds: DataFrame, index: DataFrame) -> DataFrame:
    """Sales of a property by people who, going by its earlier documents, don't hold it.

    A person holds a property if the latest earlier document that has them as
    buyer, or as seller in a sale, has them as buyer. Leases and undated documents
    don't count. Sales without a seller, and those before which nobody bought the
    property, are left out. Columns: ``office_code, property_id, doc_key,
    registration_date, previous_doc_key`` (the latest earlier document with a buyer)
    and ``reason``: ``sold_before`` if one of the sellers sold the property in an
    earlier sale, else ``never_acquired``.

    Each person's documents on a property are read in order by a window of their
    own, so the state of a busy property is spread over its people.
    """
    people = _people(deeds, index, "kind <> 'Lease'")
    sold = F.col("sells") & (F.col("kind") == "Sales")
    own = Window.partitionBy(*PROPERTY, "party_key").orderBy(*ORDER)
    earlier = own.rowsBetween(Window.unboundedPreceding, -1)
    state = (
        people.withColumn("sold", sold)
        .where("buys or sold")
        .withColumn("holds", F.lag("buys", 1, False).over(own))
        .withColumn("sold_before", F.coalesce(F.max("sold").over(earlier), F.lit(False)))
    )
    sales = (
        state.groupBy(*PROPERTY, *ORDER)
        .agg(
            F.max("buys").alias("bought"),
            F.max("sold").alias("sold"),
            F.max(F.col("sold") & F.col("holds")).alias("held"),
            F.max(F.col("sold") & F.col("sold_before")).alias("sold_before"),
        )
    )
    before = Window.partitionBy(*PROPERTY).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    bought = F.last(F.when(F.col("bought"), F.col("doc_key")), ignorenulls=True).over(before)
    return (
        sales.withColumn("previous_doc_key", bought)
        .where("sold and not held and previous_doc_key is not null")
        .select(
            *PROPERTY,
            "doc_key",
            "registration_date",
            "previous_doc_key",
            F.when(F.col("sold_before"), "sold_before").otherwise("never_acquired").alias("reason"),
        )
    )


def current_owners(deeds: DataFrame, index: DataFrame) -> DataFrame:
    """Who holds each property now, and by which document.

    Sales, gifts, settlements, releases and partitions pass a property on. A person
    owns it if the latest of these that names them has them as buyer; who stands on
    both sides counts as buyer. Undated documents don't count. Columns:
    ``office_code, property_id, party_key, owner_name`` (as written in that
    document), ``doc_key, registration_date``.
    """
    latest = F.max(F.struct(*ORDER, "buys", "buyer_name")).alias("last")
    owners = _people(deeds, index, "transfers").groupBy(*PROPERTY, "party_key").agg(latest)
    return owners.where("last.buys").select(
        *PROPERTY, "party_key", F.col("last.buyer_name").alias("owner_name"), "last.doc_key", "last.registration_date"
    )
