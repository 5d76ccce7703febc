"""WARC archives as chunked record tables.

A payload longer than ``chunk_bytes`` becomes several rows of record id and
chunk number, written as WARC segments: a first record and ``continuation``
records. Every chunk carries its own digest, and the digest of a whole payload
grows chunk by chunk, so no step has to hold a long payload in one piece.

Records are separated by ``RECORD_START``. The writer cuts a payload wherever it
holds the version that stands in that text, so that no segment can be taken for a
record start, not even together with the line ends around it. The reader can then
split large files at record starts and read them in parallel through Spark's own
text source.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedframe.session import ensure_checkpoint_dir

RECORD_END = "\r\n\r\n"
VERSION = "WARC/1.1"
RECORD_START = f"{RECORD_END}{VERSION}\r\n"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Revisits are broadcast to the payloads up to this many (about 100 bytes each) and joined by shuffle beyond it.
BROADCAST_REVISITS = 1_000_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in upper-case base 32: five hex digits make four characters."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(payloads: DataFrame, id_col: str, digest_col: str, bytes_col: str, smallest: int) -> DataFrame:
    """Append ``refers_to``: the smallest id with an equal payload, null for that record itself.

    Only ids and digests move. Payloads under ``smallest`` bytes are never revisits.
    """
    firsts = (
        payloads.where(F.col(bytes_col) >= smallest)
        .groupBy(digest_col)
        .agg(F.min(id_col).alias("_first"), F.count("*").alias("_n"))
        .where("_n > 1")
    )
    others = (
        payloads.where(F.col(bytes_col) >= smallest)
        .select(id_col, digest_col)
        .join(firsts, digest_col)
        .where(F.col(id_col) != F.col("_first"))
        .select(id_col, F.col("_first").alias("refers_to"))
    )
    return payloads.join(others, id_col, "left")


def _chunks(payload: Column, chunk_bytes: int) -> Column:
    """Array of the payload's chunks, as binary values; one empty chunk for an empty payload."""
    # The cut falls inside the version, so no chunk contains it, wherever a chunk starts or ends.
    cut = F.when(F.contains(payload, F.lit(VERSION)), F.split(payload, r"(?<=WARC)(?=/1\.1)", -1)).otherwise(F.array(payload))

    def in_bytes(text: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.octet_length(text) - 1, F.lit(0)), F.lit(chunk_bytes))
        return F.transform(starts, lambda i: F.substring(text.cast("binary"), i + 1, F.lit(chunk_bytes)))

    return F.flatten(F.transform(cut, in_bytes))


def write_warc(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    chunk_bytes: int = 1 << 20,
    smallest_revisit: int = 0,
) -> None:
    """Write one WARC record per page into the new folder ``path``.

    The payload is the text in UTF-8; null counts as empty, a null address is
    written as an empty one, other columns are ignored. Of pages with equal
    payloads of at least ``smallest_revisit`` bytes, the one with the smallest
    id is a response and the others are revisits without payload. Ids must be
    unique integers.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    keys = pages.select(
        F.col(id_col).alias("id"), base32_sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size")
    )
    ensure_checkpoint_dir(pages.sparkSession)
    revisits = mark_revisits(keys, "id", "digest", "size", smallest_revisit).where("refers_to is not null")
    revisits = revisits.select("id", "digest", "refers_to").checkpoint()
    revisits = F.broadcast(revisits) if revisits.count() <= BROADCAST_REVISITS else revisits
    records = pages.select(
        F.col(id_col).alias("id"), F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"\s", "%20").alias("url"), payload.alias("payload")
    ).join(revisits, "id", "left")
    is_revisit = F.col("refers_to").isNotNull()
    parts = F.when(is_revisit, F.array(F.lit("").cast("binary"))).otherwise(_chunks(F.col("payload"), chunk_bytes))
    chunks = records.withColumn("parts", parts).select(
        "id", "url", "digest", "refers_to",
        F.octet_length("payload").alias("size"),
        (F.size("parts") > 1).alias("segmented"),
        F.posexplode("parts").alias("chunk_no", "chunk"),
        F.when(~is_revisit, base32_sha1(F.col("payload").cast("binary"))).alias("own_digest"),
    )
    first = F.col("chunk_no") == 0
    block = F.when(first, F.concat(F.lit(HTTP_HEADER).cast("binary"), F.col("chunk"))).otherwise(F.col("chunk"))

    def line(name: str, *value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), *(v if isinstance(v, Column) else F.lit(v) for v in value), F.lit("\r\n"))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(~first, "continuation").when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", "<urn:page:", F.col("id").cast("string"), ":", F.col("chunk_no").cast("string"), ">"),
        line("WARC-Date", "1970-01-01T00:00:00Z"),
        F.when(F.col("segmented"), line("WARC-Segment-Number", (F.col("chunk_no") + 1).cast("string"))).otherwise(F.lit("")),
        line("WARC-Block-Digest", "sha1:", base32_sha1(F.col("block"))),
        F.when(
            first,
            F.concat(
                line("WARC-Target-URI", F.col("url")),
                line("WARC-Payload-Digest", "sha1:", F.coalesce("own_digest", "digest")),
                line("Content-Type", "application/http; msgtype=response"),
            ),
        ).otherwise(line("WARC-Segment-Origin-ID", "<urn:page:", F.col("id").cast("string"), ":0>")),
        F.when(
            is_revisit,
            F.concat(
                line("WARC-Profile", SAME_PAYLOAD),
                line("WARC-Refers-To", "<urn:page:", F.col("refers_to").cast("string"), ":0>"),
            ),
        ).otherwise(F.lit("")),
        F.lit("Content-Length: "), F.octet_length("block").cast("string"), F.lit(RECORD_END),
    )
    record = F.concat(header.cast("binary"), F.col("block")).cast("string").alias("value")
    chunks.withColumn("block", block).select(record).write.option("lineSep", RECORD_END).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of the archives in ``path``.

    One row per segment: ``record_id`` and ``refers_to`` (page ids),
    ``chunk_no``, ``record_type``, ``url``, ``payload`` (binary), ``digest``
    (as its header states it), ``segmented`` (the payload has further chunks) and
    ``intact`` (the block fits its own digest).
    """
    lines = spark.read.option("lineSep", RECORD_START).text(path)
    at = F.instr("value", RECORD_END)
    split = lines.select(F.substring("value", F.lit(1), at - 1).alias("head"), F.col("value").cast("binary").alias("raw"))

    def field(pattern: str) -> Column:
        found = F.regexp_extract("head", rf"(?m)^{pattern}", 1)
        return F.when(found != "", found)

    size = field(r"Content-Length: (\d+)").cast("int")
    block = F.substring(F.col("raw"), F.octet_length("head") + 5, size)
    rows = split.select("head", size.alias("size"), block.alias("block"))
    origin = F.length(F.lit(HTTP_HEADER)) + 1
    segment = field(r"WARC-Segment-Number: (\d+)").cast("int")
    number = F.coalesce(segment, F.lit(1)) - 1
    return rows.select(
        field(r"WARC-Record-ID: <urn:page:(-?\d+):").cast("long").alias("record_id"),
        number.alias("chunk_no"),
        field(r"WARC-Type: (\w+)").alias("record_type"),
        field(r"WARC-Target-URI: (\S*)").alias("url"),
        F.when(number > 0, F.col("block")).otherwise(F.substring(F.col("block"), origin, F.col("size"))).alias("payload"),
        field(r"WARC-Payload-Digest: sha1:(\w+)").alias("digest"),
        field(r"WARC-Refers-To: <urn:page:(-?\d+):").cast("long").alias("refers_to"),
        segment.isNotNull().alias("segmented"),
        (base32_sha1(F.col("block")) == field(r"WARC-Block-Digest: sha1:(\w+)")).alias("intact"),
    )


def _running_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and size of each record from its chunks in order, holding one chunk at a time."""
    record, digest, size, done = None, None, 0, []

    def close() -> None:
        if digest is not None:
            done.append((record, size, base64.b32encode(digest.digest()).decode()))

    def table() -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.string())
        made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        done.clear()
        return pa.RecordBatch.from_arrays(made, names=["record_id", "payload_bytes", "payload_digest"])

    for batch in batches:
        for key, chunk in zip(batch.column("record_id").to_pylist(), batch.column("payload"), strict=True):
            if digest is None or key != record:
                close()
                record, digest, size = key, hashlib.sha1(), 0
            digest.update(chunk.as_buffer())
            size += len(chunk.as_buffer())
        yield table()
    close()
    yield table()


def record_digests(chunks: DataFrame) -> DataFrame:
    """``record_id, payload_bytes, payload_digest`` recomputed from the payload of each response.

    A payload in one chunk is digested where it was read. Only longer ones are
    brought together by record, in chunk order, and digested as they stream by.
    """
    one = chunks.where("record_type = 'response' and not segmented").select(
        "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    long = (
        chunks.where("segmented")
        .select("record_id", "chunk_no", "payload")
        .repartition("record_id")
        .sortWithinPartitions("record_id", "chunk_no")
        .mapInArrow(_running_digests, "record_id long, payload_bytes long, payload_digest string")
    )
    return one.unionByName(long)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per page of the archives, with the size and digest of its full payload.

    Columns ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to``; a revisit has the payload of the response it refers to. Fails if
    a block does not fit its own digest.
    """
    chunks = read_warc(spark, path)
    digests = record_digests(chunks)
    damaged = F.raise_error(F.concat(F.lit("damaged WARC record of page "), F.coalesce(F.col("record_id").cast("string"), F.lit("?"))))
    # The filter below reads the type of every record, so each block is checked once.
    checked = chunks.withColumn("record_type", F.when(F.coalesce("intact", F.lit(False)), F.col("record_type")).otherwise(damaged))
    heads = checked.where("record_type != 'continuation'").select("record_id", "url", "record_type", "refers_to")
    source = F.coalesce("refers_to", "record_id").alias("source_id")
    return (
        heads.select(F.col("record_id").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), "record_type", "refers_to", source)
        .join(digests.withColumnRenamed("record_id", "source_id"), "source_id")
        .select("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )
