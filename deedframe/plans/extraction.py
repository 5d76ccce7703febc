"""Extraction and classification jobs over the loaded registry rows.

Each job reads ``deed_rows`` from a folder, derives its columns with the
operators of :mod:`deedframe.operators.extract` (built-in expressions only,
fused with the scan), and then keeps one row per ``record_id``. The
deduplication is a ``distinct`` of the narrow derived projection (copies of a
record derive equal values), so the shuffle moves a few short columns rather
than the raw text, and a workbook loaded twice is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedframe.functions import document as Doc
from deedframe.functions.classify import transaction_class
from deedframe.functions.text import normalize_lines, normalize_one_line
from deedframe.operators import extract as X
from deedframe.operators import reports as R
from deedframe.operators.pipeline import DEED_ROW_COLUMNS, enrich
from deedframe.operators.records import barrier
from deedframe.plans import sql_fragments as S
from deedframe.session import kept_output_dir
from deedframe.sources.tables import first_records, read_deeds, unique_records, write_table

# Snake-case names for the eleven description outputs and the two areas.
FIELD_NAMES = {
    "VILL/COL": "locality",
    "W-B": "ward_block",
    "SURVEY": "survey",
    "PLOT": "plot",
    "HOUSE": "house",
    "APARTMENT": "apartment",
    "BLOCK": "block",
    "FLAT": "flat",
    "EXTENT": "extent",
    "BUILT": "built",
    "Boundires": "boundaries",
    "EXTENT in SqFt": "extent_sqft",
    "BUILT in SqFt": "built_sqft",
}


def _records(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_deeds(spark, folder).select("record_id", *cols)


def normalize_description(spark: SparkSession, folder: str) -> DataFrame:
    """One-line description: locality label unified, whitespace collapsed."""
    deeds = _records(spark, folder, "property_description")
    out = deeds.select("record_id", normalize_one_line(F.col("property_description")).alias("description_norm"))
    return out.distinct()


def normalize_party_text(spark: SparkSession, folder: str) -> DataFrame:
    """Party text with each line's whitespace cleaned and line feeds kept."""
    deeds = _records(spark, folder, "parties")
    out = deeds.select("record_id", normalize_lines(F.col("parties")).alias("parties_norm"))
    return out.distinct()


def extract_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """The boundary clause and the description text before it, per record."""
    deeds = _records(spark, folder, "property_description")
    out = X.extract_boundaries(deeds, "property_description", out="boundaries", main_out="description_main")
    return out.select("record_id", "boundaries", "description_main").distinct()


def extract_property_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The ten labelled fields, the boundary clause and both areas per record."""
    deeds = _records(spark, folder, "property_description")
    out = X.extract_property_fields(deeds, "property_description", names=FIELD_NAMES)
    return out.select("record_id", *FIELD_NAMES.values()).distinct()


def convert_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Square-yard land area in the description as square feet, two decimals."""
    deeds = _records(spark, folder, "property_description")
    out = X.convert_extent(deeds, "property_description", out="extent_sqft")
    return out.select("record_id", "extent_sqft").distinct()


def convert_built(spark: SparkSession, folder: str) -> DataFrame:
    """Square-feet built-up area in the description, two decimals."""
    deeds = _records(spark, folder, "property_description")
    out = X.convert_built(deeds, "property_description", out="built_sqft")
    return out.select("record_id", "built_sqft").distinct()


def extract_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Registration, execution and presentation date texts per record."""
    deeds = _records(spark, folder, "deed_dates")
    names = ["registration_date", "execution_date", "presentation_date"]
    out = X.extract_dates(deeds, "deed_dates", names=names)
    return out.select("record_id", *names).distinct()


def extract_document_type(spark: SparkSession, folder: str) -> DataFrame:
    """Four-digit deed code and deed name per record."""
    deeds = _records(spark, folder, "nature_value")
    out = X.extract_document_type(deeds, "nature_value", names=["doc_code", "doc_name"])
    return out.select("record_id", "doc_code", "doc_name").distinct()


def extract_values(spark: SparkSession, folder: str) -> DataFrame:
    """Market and consideration values as digit strings per record."""
    deeds = _records(spark, folder, "nature_value")
    out = X.extract_values(deeds, "nature_value", names=["market_value", "consideration_value"])
    return out.select("record_id", "market_value", "consideration_value").distinct()


def explode_parties(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tagged party: ``record_id, position, tag, side, name``.

    Records are deduplicated before the explode, on ``(record_id, parties)``
    only, so a repeated load does not repeat its parties.
    """
    deeds = unique_records(_records(spark, folder, "parties"))
    return X.explode_parties(deeds, "parties", key="record_id")


def extract_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct, ordered seller and buyer names per record, one per line."""
    deeds = _records(spark, folder, "parties")
    out = X.extract_parties(deeds, "parties", names=["sellers", "buyers"])
    return out.select("record_id", "sellers", "buyers").distinct()


def _transaction_types(spark: SparkSession, folder: str) -> DataFrame:
    deeds = _records(spark, folder, "nature_value")
    typed = deeds.select("record_id", transaction_class(Doc.document_name(F.col("nature_value"))).alias("transaction_type"))
    return typed.distinct()


def classify_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """``Sales``, ``Lease`` or ``Others`` per record from its deed name."""
    return _transaction_types(spark, folder)


def _property_types(spark: SparkSession, folder: str) -> DataFrame:
    deeds = _records(spark, folder, "property_description")
    out = X.classify_property(deeds, "property_description", out="property_type")
    return out.select("record_id", "property_type").distinct()


def classify_property(spark: SparkSession, folder: str) -> DataFrame:
    """Property class per record from its description, clause excluded."""
    return _property_types(spark, folder)


def transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: records classed Sales, Lease and Others, and the total."""
    return R.transaction_summary(_transaction_types(spark, folder), col="transaction_type")


def property_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records per property class present, largest first, ties by name."""
    return R.property_summary(_property_types(spark, folder), col="property_type")


def missing_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten records by id without a boundary clause, with the count.

    Columns: ``record_id, property_description, missing_total``; no rows
    when every record has a clause. Only ids move through shuffles: the
    parse yields a missing flag per row, the distinct missing ids give the
    count and the first ten, and the raw descriptions of those ten are then
    picked with a semi-join (broadcast, bounded by ten). The flag is
    materialised behind a barrier, so the parse runs once per row.
    """
    deeds = _records(spark, folder, "property_description")
    clauses = X.extract_boundaries(deeds, "property_description", out="boundaries", main_out="_main")
    flags = barrier(clauses.select("record_id", (F.col("boundaries") == "").alias("_missing")))
    missing = flags.where("_missing").select("record_id").distinct()
    total = missing.agg(F.count(F.lit(1)))
    first = missing.orderBy("record_id").limit(10)
    listing = deeds.join(F.broadcast(first), "record_id", "left_semi").distinct()
    return listing.orderBy("record_id").withColumn("missing_total", total.scalar())


def audit_party_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Among the first fifty records by id, those using a less common tag.

    The first fifty distinct records are picked before any parsing
    (:func:`deedframe.sources.tables.first_records`), so only those fifty
    party texts are parsed and no other raw text is shuffled.
    """
    first = first_records(_records(spark, folder, "parties"), 50)
    parsed = X.extract_parties(first, "parties", names=["sellers", "buyers"])
    return R.audit_party_roles(parsed, seller="sellers", buyer="buyers")


def enrich_registrations(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The whole enrichment, written as a Parquet table and read back.

    Every raw row gets the 24 derived columns with the registry's headers;
    rows are neither added nor removed, so on a table that scans as many
    tasks the job is one scan-to-write stage with no shuffle. Copies from a repeated load get equal derived values;
    enrich the output of :func:`deedframe.plans.loads.ingest_deed_rows` for
    one row per record. The table goes to ``output``, or to a fixed place
    of the input folder under the session's shared folder, replacing earlier output.
    """
    enriched = enrich(read_deeds(spark, folder), columns=DEED_ROW_COLUMNS)
    path = output or kept_output_dir(spark, "enriched", folder)
    write_table(enriched, path)
    return spark.read.parquet(path)


def enriched_records(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment of the distinct records, without writing it."""
    return enrich(unique_records(read_deeds(spark, folder)), columns=DEED_ROW_COLUMNS)


def sample_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """The four sample views in one long table: ``view, record_id, column, value``.

    The first twenty records by id are picked before any parsing
    (:func:`deedframe.sources.tables.first_records`) and only those are
    enriched, so the samples cost a scan and no full parse or shuffle of text.
    """
    first = barrier(first_records(read_deeds(spark, folder), 20))
    enriched = enrich(first, columns=DEED_ROW_COLUMNS)
    return R.all_samples(enriched)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    deeds = _records(spark, folder, "nature_value")
    named = deeds.select(
        "record_id",
        Doc.document_code(F.col("nature_value")).alias("doc_code"),
        Doc.document_name(F.col("nature_value")).alias("doc_name"),
    )
    return named.withColumn("transaction_type", transaction_class(F.col("doc_name"))).distinct()


def deed_type_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Records per distinct (deed code, deed name) with the transaction class."""
    return R.deed_type_catalog(_documents(spark, folder))


def unknown_deed_names(spark: SparkSession, folder: str) -> DataFrame:
    """Deed names outside the sales and lease vocabularies, with counts."""
    return R.unknown_deed_names(_documents(spark, folder))


# Reference SQL (DuckDB, tables as views) restating each job's result.

NORMALIZED_DESCRIPTIONS_SQL = f"""
WITH {S.RECORDS}
SELECT record_id, {S.normalize_one_line('property_description')} AS description_norm FROM records
"""

NORMALIZED_PARTY_TEXTS_SQL = f"""
WITH {S.RECORDS}
SELECT record_id,
       regexp_replace(regexp_replace(parties, '{S.WS_NO_LF}+', ' ', 'g'), '(?m)^ | $', '', 'g') AS parties_norm
FROM records
"""

EXTENT_SQUARE_FEET_SQL = f"""
WITH {S.RECORDS}
SELECT record_id,
       {S.two_decimals(f"TRY_CAST(regexp_extract(property_description, '(?i)([0-9.]+){S.WS}*SQ\\.?Yd', 1) AS DOUBLE) * 9")} AS extent_sqft
FROM records
"""

BUILT_SQUARE_FEET_SQL = f"""
WITH {S.RECORDS}
SELECT record_id,
       {S.two_decimals(f"TRY_CAST(regexp_extract(property_description, '(?i)([0-9.]+){S.WS}*SQ\\.?{S.WS}*FT', 1) AS DOUBLE)")} AS built_sqft
FROM records
"""

DATE_TEXTS_SQL = f"""
WITH {S.RECORDS}
SELECT record_id, {S.date_text('deed_dates', 'R')} AS registration_date,
       {S.date_text('deed_dates', 'E')} AS execution_date, {S.date_text('deed_dates', 'P')} AS presentation_date
FROM records
"""

DEED_CODES_AND_NAMES_SQL = f"""
WITH {S.RECORDS}
SELECT record_id, {S.doc_code('nature_value')} AS doc_code, {S.doc_name('nature_value')} AS doc_name FROM records
"""

DEED_VALUES_SQL = f"""
WITH {S.RECORDS}
SELECT record_id, {S.value_text('nature_value', 'Mkt')} AS market_value,
       {S.value_text('nature_value', 'Cons')} AS consideration_value
FROM records
"""

TRANSACTION_TYPES_SQL = f"""
WITH {S.RECORDS}
SELECT record_id, {S.transaction_type(S.doc_name('nature_value'))} AS transaction_type FROM records
"""

TRANSACTION_COUNTS_SQL = f"""
WITH {S.RECORDS}, typed AS (
  SELECT record_id, {S.transaction_type(S.doc_name('nature_value'))} AS t FROM records)
SELECT count(*) FILTER (WHERE t = 'Sales') AS sales, count(*) FILTER (WHERE t = 'Lease') AS lease,
       count(*) FILTER (WHERE t = 'Others') AS others, count(*) AS total
FROM typed
"""

DEED_TYPE_COUNTS_SQL = f"""
WITH {S.RECORDS}, named AS (
  SELECT record_id, {S.doc_code('nature_value')} AS doc_code, {S.doc_name('nature_value')} AS doc_name FROM records)
SELECT doc_code, doc_name, count(*) AS records, {S.transaction_type('doc_name')} AS transaction_type
FROM named GROUP BY doc_code, doc_name
"""

UNKNOWN_DEED_NAME_COUNTS_SQL = f"""
WITH {S.RECORDS}, named AS (SELECT record_id, {S.doc_name('nature_value')} AS doc_name FROM records)
SELECT doc_name, count(*) AS records,
       lower(doc_name) IN (SELECT lower(unnest([{S.SALES_LIST}, {S.LEASE_LIST}]))) AS matches_ignoring_case
FROM named
WHERE doc_name <> '' AND {S.transaction_type('doc_name')} = 'Others'
GROUP BY doc_name
"""
