"""The whole enrichment: raw registration rows in, 24 derived columns out.

Stages run only for the source columns present. Every stage is a projection
of built-in expressions, so the job is one scan-to-write stage with no
shuffle and no Python evaluation; the final ``select`` places each derived
group after its source column.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedframe.functions.vocab import (
    DATES_COL,
    DESCRIPTION_COL,
    DOCUMENT_TYPE_COL,
    NATURE_COL,
    PARTIES_COL,
)
from deedframe.operators.extract import (
    AREA_FIELDS,
    DATE_FIELDS,
    DOCUMENT_FIELDS,
    PARTY_FIELDS,
    PROPERTY_FIELDS,
    VALUE_FIELDS,
    check_free,
    classify_transaction,
    extract_dates,
    extract_document_type,
    extract_parties,
    extract_property_fields,
    extract_values,
    q,
)

# Source column names of a registry workbook, by role.
WORKBOOK_COLUMNS = {
    "description": DESCRIPTION_COL,
    "dates": DATES_COL,
    "nature": NATURE_COL,
    "parties": PARTIES_COL,
    "document_type": DOCUMENT_TYPE_COL,
}

# The same roles in the loaded ``deed_rows`` table.
DEED_ROW_COLUMNS = {
    "description": "property_description",
    "dates": "deed_dates",
    "nature": "nature_value",
    "parties": "parties",
    "document_type": "document_type",
}

CLASS_FIELDS = ["Transaction Type", "Property Type"]


def _typed(df: DataFrame) -> DataFrame:
    """Cast derived strings to their natural types; ``""`` becomes NULL."""
    casts = {}
    for name in DATE_FIELDS:
        if name in df.columns:
            casts[name] = F.try_to_date(F.nullif(q(name), F.lit("")), "d-M-yyyy")
    for name in VALUE_FIELDS:
        if name in df.columns:
            casts[name] = F.nullif(q(name), F.lit("")).try_cast("bigint")
    for name in AREA_FIELDS:
        if name in df.columns:
            casts[name] = F.nullif(q(name), F.lit("")).try_cast("decimal(18,2)")
    for name in PARTY_FIELDS:
        if name in df.columns:
            casts[name] = F.filter(F.split(q(name), "\n"), lambda s: s != "")
    return df.withColumns(casts)


def enrich(df: DataFrame, columns: dict[str, str] | None = None, typed: bool = False) -> DataFrame:
    """Add the derived registration columns, each group after its source.

    ``columns`` maps the roles ``description`` (required), ``dates``,
    ``nature``, ``parties`` and ``document_type`` to column names; it defaults
    to the workbook headers. Missing optional columns skip their stage. The
    classes need a deed name, extracted from the nature column or supplied as
    ``document_type``; without one they are skipped with a warning. Rows are
    never added or removed and input columns are unchanged. ``typed=True``
    casts dates, values, areas and party lists to their natural types.
    """
    cols = dict(WORKBOOK_COLUMNS, **(columns or {}))
    desc = cols["description"]
    if desc not in df.columns:
        raise ValueError(f"the description column {desc!r} is required")
    present = {role: name for role, name in cols.items() if name in df.columns}
    inputs = list(df.columns)

    derived_names = list(PROPERTY_FIELDS) + list(AREA_FIELDS)
    if "dates" in present:
        derived_names += DATE_FIELDS
    if "nature" in present:
        derived_names += DOCUMENT_FIELDS + VALUE_FIELDS
    if "parties" in present:
        derived_names += PARTY_FIELDS
    deed_name = None
    if "nature" in present:
        deed_name = DOCUMENT_FIELDS[1]
    elif "document_type" in present:
        deed_name = present["document_type"]
    if deed_name is not None:
        derived_names += CLASS_FIELDS
    supplied_type = deed_name is not None and deed_name == present.get("document_type")
    clash_check = [n for n in derived_names if not (supplied_type and n.lower() == deed_name.lower())]
    check_free(df, clash_check)

    out = extract_property_fields(df, desc, class_out=CLASS_FIELDS[1] if deed_name is not None else None)
    after = {}
    if "dates" in present:
        out = extract_dates(out, present["dates"])
        after[present["dates"]] = list(DATE_FIELDS)
    if "nature" in present:
        out = extract_document_type(out, present["nature"])
        out = extract_values(out, present["nature"])
        after[present["nature"]] = list(DOCUMENT_FIELDS)
    if deed_name is not None:
        out = classify_transaction(out, deed_name)
        anchor = present["nature"] if "nature" in present else deed_name
        after.setdefault(anchor, []).extend(CLASS_FIELDS)
    else:
        warnings.warn("no deed name column: transaction and property classes are skipped")
    if "nature" in present:
        after[present["nature"]] += VALUE_FIELDS
    if "parties" in present:
        out = extract_parties(out, present["parties"])
        after[present["parties"]] = list(PARTY_FIELDS)

    order = []
    for name in inputs:
        order.append(name)
        order.extend(after.get(name, []))
    order += list(PROPERTY_FIELDS) + list(AREA_FIELDS)
    out = out.select(*[q(c) for c in order])
    return _typed(out) if typed else out
