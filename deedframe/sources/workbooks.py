"""Spreadsheet workbooks (.xlsx) in and out, cell values only.

A workbook is a zip of XML parts. Reading runs on executors: Spark lists
the files with the ``binaryFile`` source, and each task unzips its files and
streams the first sheet's XML with ``iterparse``, emitting one row per data
row, so no file passes through the driver. Writing also runs on executors:
rows are clustered by shard and sorted by key, and each task streams every
shard it holds into its own workbook, so memory stays bounded whatever the
shard size. Cells are strings; styles, formulas and number formats are not
carried. Paths must be on a file system that executors can open as local
paths (a local disk in tests, a shared mount on a cluster).

Text round-trips exactly: characters XML cannot hold are written in the
spreadsheet ``_xHHHH_`` escape, carriage returns as character references,
and leading or trailing spaces are preserved.
"""

from __future__ import annotations

import io
import os
import re
import uuid
import zipfile
from xml.etree.ElementTree import iterparse
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Largest number of data rows one worksheet holds under its header row.
SHEET_DATA_ROW_LIMIT = 1_048_575

_CONTROL = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")


def column_letters(index: int) -> str:
    """Spreadsheet column name of a 0-based column index (0 -> A, 26 -> AA)."""
    name = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        name = chr(65 + rem) + name
    return name


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def encode_text(text: str) -> str:
    """Cell text as XML content that reads back unchanged."""
    text = _CONTROL.sub(lambda m: "_x005F_" if m.group(0) == "_" else f"_x{ord(m.group(0)):04X}_", text)
    return escape(text).replace("\r", "&#13;")


def decode_text(text: str) -> str:
    """Undo the ``_xHHHH_`` escape of cell text."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    "{sheets}</Types>"
)
_SHEET_TYPE = (
    '<Override PartName="/xl/worksheets/sheet{n}.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)


def _workbook_parts(sheet_names: list[str]) -> dict[str, str]:
    sheets = "".join(
        f'<sheet name="{escape(name)}" sheetId="{i}" r:id="rId{i}"/>' for i, name in enumerate(sheet_names, 1)
    )
    rels = "".join(
        f'<Relationship Id="rId{i}" '
        'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
        f'Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, len(sheet_names) + 1)
    )
    return {
        "[Content_Types].xml": _CONTENT_TYPES.format(
            sheets="".join(_SHEET_TYPE.format(n=i) for i in range(1, len(sheet_names) + 1))
        ),
        "_rels/.rels": _ROOT_RELS,
        "xl/workbook.xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f"<sheets>{sheets}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f"{rels}</Relationships>"
        ),
    }


def _row_xml(row_number: int, values) -> str:
    cells = []
    for i, value in enumerate(values):
        if value is None:
            continue
        text = encode_text(str(value))
        cells.append(
            f'<c r="{column_letters(i)}{row_number}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
        )
    return f'<row r="{row_number}">{"".join(cells)}</row>'


class WorkbookWriter:
    """Streams one workbook: a header row, then data rows, then extra sheets."""

    def __init__(self, path: str, header: list[str], extra_sheets: dict[str, list[list[str]]] | None = None):
        os.makedirs(os.path.dirname(path) or ".", exist_ok=True)
        self.path = path
        self.extra = extra_sheets or {}
        self.zip = zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED)
        self.sheet = io.TextIOWrapper(self.zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=True), encoding="utf-8")
        self.sheet.write(
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        )
        self.sheet.write(_row_xml(1, header))
        self.next_row = 2
        self.rows = 0

    def add(self, values, row_number: int | None = None) -> None:
        number = row_number if row_number is not None else self.next_row
        self.sheet.write(_row_xml(number, values))
        self.next_row = number + 1
        self.rows += 1

    def close(self) -> int:
        self.sheet.write("</sheetData></worksheet>")
        self.sheet.close()
        for i, (name, rows) in enumerate(self.extra.items(), 2):
            body = "".join(_row_xml(r, vals) for r, vals in enumerate(rows, 1))
            self.zip.writestr(
                f"xl/worksheets/sheet{i}.xml",
                '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                f"<sheetData>{body}</sheetData></worksheet>",
            )
        for name, content in _workbook_parts(["Sheet1", *self.extra.keys()]).items():
            self.zip.writestr(name, content)
        self.zip.close()
        return self.rows


def _first_sheet_part(zf: zipfile.ZipFile) -> str:
    with zf.open("xl/workbook.xml") as fh:
        root = _parse(fh)
    first = root.find(f"{NS}sheets").find(f"{NS}sheet")
    rel_id = first.get(f"{REL_NS}id")
    with zf.open("xl/_rels/workbook.xml.rels") as fh:
        rels = _parse(fh)
    for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


def _parse(fh):
    for _, elem in iterparse(fh, events=("end",)):
        root = elem
    return root


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, elem in iterparse(fh, events=("end",)):
            if elem.tag == f"{NS}si":
                out.append(decode_text("".join(t.text or "" for t in elem.iter(f"{NS}t"))))
                elem.clear()
    return out


def read_first_sheet(content: bytes):
    """Yield ``(row_number, {column_index: text})`` for every row of sheet one."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        part = _first_sheet_part(zf)
        with zf.open(part) as fh:
            implicit_row = 0
            for _, elem in iterparse(fh, events=("end",)):
                if elem.tag != f"{NS}row":
                    continue
                implicit_row = int(elem.get("r") or implicit_row + 1)
                cells = {}
                implicit_col = -1
                for c in elem.iter(f"{NS}c"):
                    ref = c.get("r")
                    implicit_col = _column_index(ref) if ref else implicit_col + 1
                    kind = c.get("t")
                    if kind == "inlineStr":
                        text = "".join(t.text or "" for t in c.iter(f"{NS}t"))
                    else:
                        v = c.find(f"{NS}v")
                        if v is None or v.text is None:
                            continue
                        text = shared[int(v.text)] if kind == "s" else v.text
                    cells[implicit_col] = decode_text(text) if kind != "s" else text
                yield implicit_row, cells
                elem.clear()


def workbook_rows_schema(columns: list[str]) -> StructType:
    return StructType(
        [StructField("source_file", StringType()), StructField("source_row", IntegerType())]
        + [StructField(c, StringType()) for c in columns]
    )


def _workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, content`` of every ``*.xlsx`` under ``folder``.

    Spark packs files into scan tasks by size, so a large folder is already
    spread over the cluster; only a folder that scans as fewer tasks than
    there are slots is redistributed (round-robin, before any parsing).
    """
    import deedframe
    from deedframe.session import ship_package
    from deedframe.sources.tables import spread

    ship_package(spark, deedframe)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    return spread(files)


def workbook_headers(spark: SparkSession, folder: str) -> list[str]:
    """The distinct header names of the first sheets under ``folder``.

    Each task parses only the header row of its files; the names (one short
    list per file, bounded by the number of distinct columns) are
    deduplicated by Spark, and only that distinct list reaches the driver.
    Names are ordered by their earliest column position, then by name.
    """
    schema = StructType([StructField("header", StringType()), StructField("position", IntegerType())])

    def heads(batches):
        for batch in batches:
            rows = []
            for content in batch["content"]:
                for _, cells in read_first_sheet(content):
                    rows.extend((text, idx) for idx, text in cells.items() if text)
                    break
            if rows:
                yield pd.DataFrame(rows, columns=["header", "position"])

    found = (
        _workbook_files(spark, folder)
        .mapInPandas(heads, schema)
        .groupBy("header")
        .agg(F.min("position").alias("position"))
        .orderBy("position", "header")
        .collect()
    )
    return [r["header"] for r in found]


def read_workbooks(
    spark: SparkSession, folder: str, columns: list[str] | None = None, required: str | None = None
) -> DataFrame:
    """All ``*.xlsx`` files under ``folder`` as one table of string cells.

    Only the first sheet is read; row 1 is the header, and columns are
    matched by header name, so files may order them differently. Output:
    ``source_file`` (file name), ``source_row`` (sheet row) and ``columns``
    (by default every header name found, see :func:`workbook_headers`); a
    blank cell or a column the file lacks gives NULL, and rows whose cells
    are all blank are skipped. A header named ``source_file`` or
    ``source_row`` is read as ``sheet_source_file`` or ``sheet_source_row``,
    so it cannot shadow the provenance columns. A file whose header lacks
    ``required`` fails the job with an error naming it.
    """
    if columns is None:
        columns = workbook_headers(spark, folder)
    schema = workbook_rows_schema([f"sheet_{c}" if c in ("source_file", "source_row") else c for c in columns])

    def parse(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = path.rsplit("/", 1)[-1]
                header = None
                out = []
                for number, cells in read_first_sheet(content):
                    if header is None:
                        header = {text: idx for idx, text in cells.items()}
                        if required is not None and required not in header:
                            raise ValueError(f"workbook {name} has no {required!r} column")
                        continue
                    values = [cells.get(header[c]) if c in header else None for c in columns]
                    values = [v if v != "" else None for v in values]
                    if all(v is None for v in values):
                        continue
                    out.append([name, number, *values])
                    if len(out) >= 10_000:
                        yield pd.DataFrame(out, columns=schema.fieldNames())
                        out = []
                if header is None and required is not None:
                    raise ValueError(f"workbook {name} has no {required!r} column: its first sheet is empty")
                if out:
                    yield pd.DataFrame(out, columns=schema.fieldNames())

    return _workbook_files(spark, folder).mapInPandas(parse, schema)


def _col(name: str):
    """A column by its exact name; dots, spaces and ``&`` are not paths."""
    return F.col("`" + name.replace("`", "``") + "`")


MANIFEST_SCHEMA = StructType(
    [StructField("shard", StringType()), StructField("path", StringType()), StructField("rows", LongType())]
)


def export_workbooks(df: DataFrame, folder: str, by: str, key: str, columns: list[str]) -> DataFrame:
    """Write one workbook per value of ``by``, rows ascending by ``key``.

    Each workbook holds a header row and the ``columns`` of its rows, cell
    text unchanged and NULL cells blank, at ``<folder>/<by>=<value>.xlsx``.
    Earlier workbooks of the same shards are replaced. A shard above the
    sheet's row limit fails the job before anything is written. Returns the
    manifest ``shard, path, rows``.

    The shard sizes come from one aggregate; the rows are then hash-clustered
    by shard and sorted by ``(shard, key)`` within each task, so every shard
    is one contiguous run that a task streams into its file.
    """
    import deedframe
    from deedframe.session import ship_package

    spark = df.sparkSession
    ship_package(spark, deedframe)
    sizes = df.groupBy(_col(by).cast("string").alias("shard")).agg(F.count(F.lit(1)).alias("rows"))
    too_big = sizes.where(F.col("rows") > SHEET_DATA_ROW_LIMIT).select("shard").limit(1).collect()
    if too_big:
        raise ValueError(f"shard {too_big[0]['shard']!r} exceeds {SHEET_DATA_ROW_LIMIT} rows of one sheet")
    base = folder.rstrip("/")
    if base.startswith("file:"):
        base = base[5:]
    if re.match("[A-Za-z][A-Za-z0-9+.-]*:", base):
        raise ValueError(f"workbooks are written through a mounted folder that all executors share, not to {folder!r}")
    rows = df.select(
        _col(by).cast("string").alias("_shard"), _col(key).alias("_key"), *[_col(c).cast("string").alias(f"_c{i}") for i, c in enumerate(columns)]
    )
    ordered = rows.repartition("_shard").sortWithinPartitions("_shard", "_key")

    def write(batches):
        writer = None
        shard = None
        done = []

        def finish():
            # A retried or repeated attempt writes its own file; the last complete one stays.
            rows = writer.close()
            path = f"{base}/{by}={shard}.xlsx"
            os.replace(writer.path, path)
            done.append((shard, path, rows))

        for batch in batches:
            for rec in batch.itertuples(index=False):
                if writer is None or rec[0] != shard:
                    if writer is not None:
                        finish()
                    shard = rec[0]
                    writer = WorkbookWriter(f"{base}/.{by}={shard}.{uuid.uuid4().hex}.part", list(columns))
                writer.add([None if (v is None or (isinstance(v, float) and pd.isna(v))) else v for v in rec[2:]])
        if writer is not None:
            finish()
        if done:
            yield pd.DataFrame(done, columns=["shard", "path", "rows"])

    return ordered.mapInPandas(write, MANIFEST_SCHEMA)
