"""Registration documents across extracts: upsert, duplicates, changes.

The current-documents table and the set of document versions already merged
(``seen``) are Parquet tables partitioned by office and by a hash bucket of
the document key. A merge reads only the partitions its new rows touch,
combines them with those rows, and overwrites just those partitions
(dynamic partition overwrite), so a small batch, such as one workbook load
of one office, costs a small rewrite however large the table has grown.
The merge is idempotent and independent of arrival order, so a job lost
midway is repaired by running it again on the same rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from deedframe.operators import documents as Dc
from deedframe.plans import sql_fragments as S
from deedframe.session import ensure_checkpoint_dir, kept_output_dir, list_dirs, make_dir, path_exists
from deedframe.sources.tables import read_deeds

# A new table gets about this many rows per office bucket (from its first
# merge), at most MAX_BUCKETS buckets; it keeps that count for good, recorded
# as a ``buckets=<n>`` folder beside its tables.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 256
KEYS = ["office_code", "bucket", "doc_key"]

SEEN_SCHEMA = StructType(
    [
        StructField("doc_key", StringType()),
        StructField("record_id", LongType()),
        StructField("office_code", StringType()),
        StructField("bucket", IntegerType()),
    ]
)


EXTRACTS_SCHEMA = StructType(
    [
        StructField("doc_key", StringType()),
        StructField("record_id", LongType()),
        StructField("extracted_at", TimestampType()),
        *[StructField(t, StringType()) for t in Dc.TEXT_COLUMNS],
        StructField("office_code", StringType()),
        StructField("bucket", IntegerType()),
    ]
)

HISTORY_SCHEMA = (
    "doc_key string, version int, record_id long, property_description string, deed_dates string, nature_value string, "
    "parties string, valid_from timestamp, valid_to timestamp, changed array<string>, office_code string, bucket int"
)
HISTORY_COLUMNS = ["doc_key", "version", "record_id", *Dc.TEXT_COLUMNS, "valid_from", "valid_to", "changed"]


def _current_schema(texts: list[str]) -> StructType:
    return StructType(
        [
            StructField("doc_key", StringType()),
            StructField("record_id", LongType()),
            StructField("extracted_at", TimestampType()),
            *[StructField(t, StringType()) for t in texts],
            StructField("versions", LongType()),
            StructField("office_code", StringType()),
            StructField("bucket", IntegerType()),
        ]
    )


def read_current(spark: SparkSession, base: str, texts: list[str] = Dc.TEXT_COLUMNS) -> DataFrame | None:
    """The current-documents table under ``base``, if one was written."""
    if not path_exists(spark, f"{base}/current"):
        return None
    table = spark.read.schema(_current_schema(texts)).parquet(f"{base}/current")
    return table.select("office_code", "doc_key", "record_id", "extracted_at", *texts, "versions")


def _write_partitions(df: DataFrame, path: str) -> None:
    """Replace the (office, bucket) partitions present in ``df``, one file each."""
    (
        df.repartition("office_code", "bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("office_code", "bucket")
        .parquet(path)
    )


def table_buckets(spark: SparkSession, base: str, rows: DataFrame, buckets: int | None = None) -> int:
    """The bucket count of the table at ``base``; for a new table, record one.

    A new table takes ``buckets`` if given, else one bucket per
    :data:`ROWS_PER_BUCKET` rows of the busiest office in ``rows`` (at least
    one, at most :data:`MAX_BUCKETS`). Streams that start small but grow
    should pass ``buckets``.
    """
    marks = [n for n in list_dirs(spark, base) if n.startswith("buckets=")]
    if marks:
        return int(marks[0].split("=", 1)[1])
    if buckets is None:
        busiest = rows.groupBy("office_code").count().agg(F.max("count")).first()[0] or 0
        buckets = max(1, min(MAX_BUCKETS, -(-busiest // ROWS_PER_BUCKET)))
    make_dir(spark, f"{base}/buckets={buckets}")
    return buckets


def _with_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("doc_key"), F.lit(buckets)).cast("int"))


def _touched(rows: DataFrame) -> list[Row]:
    """The (office, bucket) pairs in ``rows``, at most offices x buckets."""
    return rows.select("office_code", "bucket").distinct().collect()


def _stored(spark: SparkSession, path: str, schema: StructType, pairs: list[Row]) -> DataFrame | None:
    """The (office, bucket) partitions ``pairs`` of the table at ``path``; None if there is no table."""
    if not path_exists(spark, path):
        return None
    return _partitions(spark.read.schema(schema).parquet(path), pairs)


def _partitions(table: DataFrame, pairs: list[Row]) -> DataFrame:
    buckets: dict[int, list[str]] = {}
    for office, bucket in pairs:
        buckets.setdefault(bucket, []).append(office)
    return table.where(reduce(or_, ((F.col("bucket") == b) & F.col("office_code").isin(o) for b, o in buckets.items()), F.lit(False)))


def merge_into_current(
    updates: DataFrame, base: str, texts: list[str] = Dc.TEXT_COLUMNS, buckets: int | None = None
) -> DataFrame:
    """Merge raw deed rows into the current-documents table at ``base``.

    Per document (``office_code``, ``doc_key``) the newest extract wins, ties
    to the larger ``record_id``, whatever the order the rows arrive in; an
    older extract never replaces a newer one. ``versions`` counts the
    distinct record ids ever merged, so merging the same rows again leaves
    the table unchanged. Returns the whole table read back from storage.

    Only the partitions of record ids that were not merged before are rewritten, so a
    repeated load rewrites nothing. Winners are ``max(struct(...))`` aggregates, which
    combine map-side. A dynamic overwrite replaces the stored partitions after all of its
    tasks have ended, so they can be read by the job that replaces them. The record ids
    are stored last, so a merge that stops midway is made good by the next run.
    ``buckets`` applies only when the table is created (see :func:`table_buckets`); an
    existing table keeps its own count.
    """
    spark = updates.sparkSession
    rows = Dc.with_doc_key(updates.select("record_id", "office_code", "doc_no", "extracted_at", *texts)).drop("doc_no").persist()
    keyed = _with_bucket(rows, table_buckets(spark, base, rows, buckets))
    ids = keyed.select(*KEYS, "record_id").distinct().persist()
    try:
        touched = _touched(ids)
        seen = _stored(spark, f"{base}/seen", SEEN_SCHEMA, touched)
        if seen is not None:
            touched = _touched(ids.join(seen.select("record_id"), "record_id", "left_anti"))
            if not touched:
                return read_current(spark, base, texts)
            ids = _partitions(ids.unionByName(seen.select(*KEYS, "record_id")), touched).distinct()
        newest = F.struct("extracted_at", "record_id", *texts).alias("_w")
        versions = _partitions(keyed, touched).select(*KEYS, newest)
        current = _stored(spark, f"{base}/current", _current_schema(texts), touched)
        if current is not None:
            versions = versions.unionByName(current.select(*KEYS, newest))
        winners = versions.groupBy(*KEYS).agg(F.max("_w").alias("_w"))
        merged = winners.join(ids.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("versions")), KEYS).select(
            "doc_key",
            F.col("_w.record_id").alias("record_id"),
            F.col("_w.extracted_at").alias("extracted_at"),
            *[F.col(f"_w.{t}").alias(t) for t in texts],
            "versions",
            "office_code",
            "bucket",
        )
        _write_partitions(merged, f"{base}/current")
        _write_partitions(ids.select("doc_key", "record_id", "office_code", "bucket"), f"{base}/seen")
    finally:
        ids.unpersist()
        rows.unpersist()
    return read_current(spark, base, texts)


def current_registrations(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One current row per registration document, merged into ``output``.

    Without ``output``, the table of each input folder has a fixed place of its own.
    Columns: ``office_code, doc_key, record_id, extracted_at``, the four raw
    texts of the kept row, and ``versions``.
    """
    base = output or kept_output_dir(spark, "current", folder)
    return merge_into_current(read_deeds(spark, folder), base)


def merge_into_history(updates: DataFrame, base: str, buckets: int | None = None) -> DataFrame:
    """Merge raw deed rows into the history of documents at ``base`` and return it.

    ``<base>/extracts`` keeps every extract that counts, since a late one can split a
    period between two others; ``<base>/history`` has the periods. Only partitions
    with new extracts are rewritten, so the order in which extracts arrive doesn't
    matter and merging the same rows again changes nothing. See
    :func:`deedframe.operators.documents.periods` for the columns.
    """
    spark = updates.sparkSession
    ensure_checkpoint_dir(spark)
    rows = Dc.with_doc_key(updates.select("record_id", "office_code", "doc_no", "extracted_at", *Dc.TEXT_COLUMNS)).drop("doc_no").persist()
    try:
        keyed = _with_bucket(rows, table_buckets(spark, base, rows, buckets))
        stored = _stored(spark, f"{base}/extracts", EXTRACTS_SCHEMA, _touched(keyed))
        if stored is not None:
            keyed = keyed.join(stored.select("record_id"), "record_id", "left_anti")
            stored = _partitions(stored, _touched(keyed))
            keyed = keyed.unionByName(stored)
        extracts = Dc.counted_extracts(keyed, KEYS).checkpoint()
        if stored is None or not extracts.isEmpty():
            # The extracts are stored last: until then, a run that stopped is made good by the next.
            _write_partitions(Dc.periods(extracts, KEYS), f"{base}/history")
            _write_partitions(extracts, f"{base}/extracts")
    finally:
        rows.unpersist()
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{base}/history").select("office_code", *HISTORY_COLUMNS)


def registration_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every state of each registered document with the time it was valid, kept in ``output`` between runs.

    Without ``output``, the history of each input folder has a fixed place of its own.
    """
    return merge_into_history(read_deeds(spark, folder), output or kept_output_dir(spark, "history", folder))


def missing_document_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Document numbers that no extract delivered, as ranges per office and year."""
    return Dc.missing_document_numbers(read_deeds(spark, folder))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with two or more versions and whether their texts differ."""
    return Dc.duplicate_documents(read_deeds(spark, folder))


def value_changes_between_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose market or consideration value changed between versions."""
    return Dc.value_changes_between_extracts(read_deeds(spark, folder))


def repeated_property_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions shared by two or more registration documents."""
    return Dc.repeated_property_descriptions(read_deeds(spark, folder))


# Reference SQL (DuckDB, tables as views) restating each job's result.
_KEYED = f"""{S.RECORDS}, keyed AS (
  SELECT *, {S.doc_key('doc_no')} AS doc_key FROM records
  WHERE doc_no IS NOT NULL AND {S.doc_key('doc_no')} <> '')"""

CURRENT_DOCUMENTS_SQL = f"""
WITH {_KEYED}, ranked AS (
  SELECT *, count(*) OVER (PARTITION BY office_code, doc_key) AS versions,
         row_number() OVER (PARTITION BY office_code, doc_key ORDER BY extracted_at DESC, record_id DESC) AS rn
  FROM keyed)
SELECT office_code, doc_key, record_id, extracted_at, property_description, deed_dates, nature_value, parties,
       versions
FROM ranked WHERE rn = 1
"""

DUPLICATE_DOCUMENTS_SQL = f"""
WITH {_KEYED}
SELECT office_code, doc_key, count(*) AS versions, min(extracted_at) AS first_extracted_at,
       max(extracted_at) AS last_extracted_at,
       count(DISTINCT (property_description, deed_dates, nature_value, parties)) > 1 AS texts_differ
FROM keyed GROUP BY office_code, doc_key HAVING count(*) >= 2
"""

VALUE_CHANGES_SQL = f"""
WITH {_KEYED}, v AS (
  SELECT office_code, doc_key, {S.value_text('nature_value', 'Mkt')} AS m,
         {S.value_text('nature_value', 'Cons')} AS c FROM keyed)
SELECT office_code, doc_key, count(*) AS versions, count(DISTINCT m) AS market_values,
       count(DISTINCT c) AS consideration_values
FROM v GROUP BY office_code, doc_key
HAVING count(*) >= 2 AND (count(DISTINCT m) > 1 OR count(DISTINCT c) > 1)
"""

REPEATED_DESCRIPTIONS_SQL = f"""
WITH {S.RECORDS}, d AS (
  SELECT record_id, office_code, lower({S.normalize_one_line('property_description')}) AS description_key,
         CASE WHEN doc_no IS NOT NULL AND {S.doc_key('doc_no')} <> ''
              THEN office_code || chr(1) || {S.doc_key('doc_no')} END AS doc
  FROM records)
SELECT description_key, count(DISTINCT doc) AS documents, count(*) AS records, count(DISTINCT office_code) AS offices
FROM d WHERE description_key IS NOT NULL AND description_key <> ''
GROUP BY description_key HAVING count(DISTINCT doc) >= 2
"""

_CHANGES = ", ".join(f"CASE WHEN {t} IS DISTINCT FROM lag({t}) OVER w THEN '{t}' END" for t in Dc.TEXT_COLUMNS)

DOCUMENT_HISTORY_SQL = f"""
WITH {_KEYED}, counted AS (
  SELECT * FROM keyed
  QUALIFY row_number() OVER (PARTITION BY office_code, doc_key, extracted_at ORDER BY record_id DESC) = 1),
compared AS (
  SELECT *, lag(record_id) OVER w IS NULL AS first, list_filter([{_CHANGES}], lambda c: c IS NOT NULL) AS changes
  FROM counted WINDOW w AS (PARTITION BY office_code, doc_key ORDER BY extracted_at))
SELECT office_code, doc_key, CAST(row_number() OVER w AS INTEGER) AS version, record_id,
       property_description, deed_dates, nature_value, parties,
       extracted_at AS valid_from, lead(extracted_at) OVER w AS valid_to,
       CASE WHEN first THEN [] ELSE changes END AS changed
FROM compared WHERE first OR len(changes) > 0
WINDOW w AS (PARTITION BY office_code, doc_key ORDER BY extracted_at)
"""

MISSING_DOCUMENT_NUMBERS_SQL = f"""
WITH {_KEYED}, numbers AS (
  SELECT DISTINCT office_code, CAST(right(doc_key, 4) AS INTEGER) AS year,
         TRY_CAST(left(doc_key, length(doc_key) - 5) AS BIGINT) AS number
  FROM keyed WHERE regexp_full_match(doc_key, '[0-9]+/[0-9]{{4}}')),
steps AS (
  SELECT *, lead(number) OVER (PARTITION BY office_code, year ORDER BY number) AS next
  FROM numbers WHERE number IS NOT NULL)
SELECT office_code, year, number + 1 AS first_missing, next - 1 AS last_missing FROM steps WHERE next > number + 1
"""
