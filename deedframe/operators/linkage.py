"""Find the property that a description speaks of among those already indexed.

Descriptions of one property agree in most fields, but any field can be missing
from one of them. Each description therefore gives several keys, combinations of
fields that together tell one property from its neighbours. A key that only one
property of the office has proposes that property, so candidates come from grouping
keys and never from comparing pairs. The proposed property is then compared field
by field: fields that one side lacks don't count, and it is accepted if at least
twice as many fields agree as differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedframe.functions.vocab import BOUNDARY_LABEL, FIELD_LABELS
from deedframe.operators.extract import AREA_FIELDS, extract_property_fields
from deedframe.operators.properties import DOCUMENT, PROPERTY, documents_of_properties, newest_versions

FIELDS = [f for f in FIELD_LABELS if f not in ("EXTENT", "BUILT")] + [BOUNDARY_LABEL, *AREA_FIELDS]
_PLACE, _EXTENT, _BUILT = "VILL/COL", *AREA_FIELDS
#: Fields that together identify a property within its office.
KEYS = [
    (_PLACE, BOUNDARY_LABEL),
    (_PLACE, "HOUSE"),
    (_PLACE, "APARTMENT", "FLAT"),
    (_PLACE, _EXTENT, _BUILT),
    (_PLACE, "PLOT", _EXTENT),
    (_PLACE, "SURVEY", _EXTENT),
    (BOUNDARY_LABEL, _EXTENT),
]


def described_documents(deeds: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """The newest version of each document with its fields, and the fields by name.

    Fields count by their lower-cased letters and digits; empty ones are null.
    """
    columns = {field: f"f{i}" for i, field in enumerate(FIELDS)}
    spare = {"EXTENT": "extent", "BUILT": "built"}
    parsed = extract_property_fields(newest_versions(deeds, ["property_description"]), "property_description", names=columns | spare)
    plain = {c: F.nullif(F.regexp_replace(F.lower(c), "[^\\p{L}\\p{N}]", ""), F.lit("")) for c in columns.values()}
    return parsed.select(*DOCUMENT, *(p.alias(c) for c, p in plain.items())).distinct(), {f: F.col(c) for f, c in columns.items()}


def match_unindexed(deeds: DataFrame, index: DataFrame) -> DataFrame:
    """``office_code, doc_key, property_id`` for every document that ``index`` has no property for.

    ``property_id`` is null if no indexed description of the office shows the same
    property. Of several accepted properties the one with the most agreeing fields
    wins (less twice the differing ones), then the smallest id.
    """
    documents, fields = described_documents(deeds)
    documents = documents.checkpoint()
    known = documents_of_properties(index)
    indexed = documents.join(known, DOCUMENT)
    wanted = documents.join(known, DOCUMENT, "left_anti")

    # concat_ws skips nulls, so a key counts only if all of its fields are there.
    keys = [
        F.when(F.concat(*(fields[f] for f in key)).isNotNull(), F.concat_ws("|", F.lit(i), *(fields[f] for f in key)))
        for i, key in enumerate(KEYS)
    ]
    key = F.explode(F.array_compact(F.array(*keys))).alias("key")
    owners = (
        indexed.select(*PROPERTY, key)
        .groupBy("office_code", "key")
        .agg(F.min("property_id").alias("property_id"), F.max("property_id").alias("other"))
        .where("property_id = other")
        .drop("other")
    )
    proposed = wanted.select(*DOCUMENT, key).join(owners, ["office_code", "key"]).select(*DOCUMENT, "property_id").distinct()

    names = [c for c in documents.columns if c not in DOCUMENT]
    usual = indexed.groupBy(*PROPERTY).agg(*(F.mode(c, deterministic=True).alias(f"usual_{c}") for c in names))
    compared = proposed.join(wanted, DOCUMENT).join(usual, PROPERTY)
    same = [F.col(c) == F.col(f"usual_{c}") for c in names]
    agree, differ = (sum((F.coalesce(t.cast("int"), F.lit(0)) for t in side), F.lit(0)) for side in (same, [~s for s in same]))
    best = Window.partitionBy(*DOCUMENT).orderBy(F.desc(agree - 2 * differ), "property_id")
    found = compared.where(agree >= 2 * differ).withColumn("place", F.row_number().over(best)).where("place = 1")
    return wanted.select(*DOCUMENT).join(found.select(*DOCUMENT, "property_id"), DOCUMENT, "left")
