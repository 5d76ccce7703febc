"""Workbook export and import: round trips and a hand-assembled file."""

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from deedframe.plans.workbooks import export_office_workbooks, read_registry_workbooks
from deedframe.sources import workbooks as W

# Made-up cell texts for the test, with characters a writer must escape.
ODD_TEXTS = [
    "  leading and trailing  ",
    "line one\nline two\r\nline three",
    "A & B < C > D \"quoted\" 'single'",
    "తెలుగు పదం VILL/COL: X",
    "tab\there and \x1c separator and _x0041_ literal",
    "",
]


def test_text_escape_round_trip():
    for text in ODD_TEXTS:
        assert W.decode_text(W.encode_text(text).replace("&#13;", "\r").replace("&amp;", "&").replace("&lt;", "<").replace("&gt;", ">")) == text


def test_column_letters():
    assert [W.column_letters(i) for i in (0, 25, 26, 27, 701, 702)] == ["A", "Z", "AA", "AB", "ZZ", "AAA"]


def test_export_then_read_round_trip(spark):
    rows = [
        (1, "0001", ODD_TEXTS[0], "(R) 1-1-2020", None, "1.(EX)A", None),
        (3, "0001", ODD_TEXTS[1], None, "0101 Sale Deed", "1.(EX)B 2.(CL)C", "Sale Deed"),
        (2, "0002", ODD_TEXTS[2], ODD_TEXTS[3], ODD_TEXTS[4], None, None),
        (4, "0002", None, None, None, None, None),
    ]
    cols = ["record_id", "office_code", "property_description", "deed_dates", "nature_value", "parties", "document_type"]
    df = spark.createDataFrame(rows, cols).withColumn("source_file", F.lit("f")).withColumn("source_row", F.lit(2)) \
        .withColumn("doc_no", F.lit(None).cast("string")).withColumn("extracted_at", F.current_timestamp())
    folder = tempfile.mkdtemp(prefix="wb-")
    manifest = {r["shard"]: r["rows"] for r in export_office_workbooks(df, folder).collect()}
    assert manifest == {"0001": 2, "0002": 2}
    back = read_registry_workbooks(spark, folder).collect()
    # Row 2 of office 0002 is record 2; record 4 is all blank except its id columns.
    got = {(r["source_file"], r["source_row"]): (r["property_description"], r["deed_dates"], r["nature_value"], r["parties"], r["document_type"]) for r in back}
    assert got[("office_code=0001.xlsx", 2)] == (ODD_TEXTS[0], "(R) 1-1-2020", None, "1.(EX)A", None)
    assert got[("office_code=0001.xlsx", 3)] == (ODD_TEXTS[1], None, "0101 Sale Deed", "1.(EX)B 2.(CL)C", "Sale Deed")
    assert got[("office_code=0002.xlsx", 2)] == (ODD_TEXTS[2], ODD_TEXTS[3], ODD_TEXTS[4], None, None)


def test_export_rejects_oversized_shard(spark, monkeypatch):
    monkeypatch.setattr(W, "SHEET_DATA_ROW_LIMIT", 2)
    df = spark.range(5).select(F.lit("X").alias("office_code"), F.col("id").alias("record_id"))
    with pytest.raises(ValueError, match="'X'"):
        W.export_workbooks(df, tempfile.mkdtemp(prefix="wb-"), by="office_code", key="record_id", columns=["record_id"])


def _hand_made_workbook(path):
    """A workbook written the way office software does: shared strings,
    rich-text runs, skipped cells, a numeric cell, sheet order in workbook.xml."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    shared = (
        f'<sst {ns} count="5" uniqueCount="5">'
        "<si><t>parties</t></si>"
        "<si><t>property_description</t></si>"
        '<si><r><t xml:space="preserve">VILL/COL: </t></r><r><rPr><b/></rPr><t>LAKE &amp; HILL</t></r></si>'
        "<si><t>1.(EX)RAVI</t></si>"
        "<si><t>deed_dates</t></si>"
        "</sst>"
    )
    sheet = (
        f"<worksheet {ns}><sheetData>"
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c r="D1" t="s"><v>4</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="C2" t="s"><v>2</v></c><c r="D2"><v>44197</v></c></row>'
        '<row r="4"><c r="C4" t="inlineStr"><is><t>PLOT: 5</t></is></c></row>'
        '<row r="5"><c r="A5" t="s"/></row>'
        "</sheetData></worksheet>"
    )
    junk = f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>junk</t></is></c></row></sheetData></worksheet>'
    workbook = (
        f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
        '<sheet name="Data" sheetId="1" r:id="rId7"/><sheet name="Junk" sheetId="2" r:id="rId3"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId3" Type="t" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId7" Type="t" Target="/xl/worksheets/data.xml"/></Relationships>'
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/sheet1.xml", junk)
        z.writestr("xl/worksheets/data.xml", sheet)


def test_reads_hand_made_workbook(spark):
    folder = tempfile.mkdtemp(prefix="wb-")
    _hand_made_workbook(os.path.join(folder, "hand.xlsx"))
    rows = sorted(read_registry_workbooks(spark, folder).collect(), key=lambda r: r["source_row"])
    assert [(r["source_row"], r["property_description"], r["deed_dates"], r["parties"], r["nature_value"]) for r in rows] == [
        (2, "VILL/COL: LAKE & HILL", "44197", "1.(EX)RAVI", None),
        (4, "PLOT: 5", None, None, None),
    ]


def test_missing_required_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="wb-")
    w = W.WorkbookWriter(os.path.join(folder, "bad.xlsx"), ["parties"])
    w.add(["1.(EX)A"])
    w.close()
    with pytest.raises(Exception, match="property_description"):
        read_registry_workbooks(spark, folder).collect()


def test_headers_are_discovered_across_files(spark):
    folder = tempfile.mkdtemp(prefix="wb-")
    first = W.WorkbookWriter(os.path.join(folder, "a.xlsx"), ["property_description", "parties"])
    first.add(["PLOT: 1", "1.(EX)A"])
    first.close()
    second = W.WorkbookWriter(os.path.join(folder, "b.xlsx"), ["Document Type", "property_description"])
    second.add(["Sale Deed", "PLOT: 2"])
    second.close()
    assert W.workbook_headers(spark, folder) == ["Document Type", "property_description", "parties"]
    rows = {r["source_file"]: r.asDict() for r in W.read_workbooks(spark, folder).collect()}
    assert rows["a.xlsx"]["parties"] == "1.(EX)A" and rows["a.xlsx"]["Document Type"] is None
    assert rows["b.xlsx"]["Document Type"] == "Sale Deed" and rows["b.xlsx"]["property_description"] == "PLOT: 2"


def test_workbook_enrich_export_round_trip(spark):
    from deedframe.operators.pipeline import enrich

    src, out = tempfile.mkdtemp(prefix="in-"), tempfile.mkdtemp(prefix="out-")
    headers = ["Description of property", "Nature & Mkt.Value Con. Value", "Name of Parties Executant(EX) & Claimants(CL)"]
    w = W.WorkbookWriter(os.path.join(src, "sro_a.xlsx"), headers)
    # A made-up registration row.
    w.add(["VILL/COL: X PLOT: 5 EXTENT: 10SQ.Yds", "0101 Sale Deed Mkt.Value:5", "1.(EX)A 2.(CL)B"])
    w.close()
    raw = W.read_workbooks(spark, src, required="Description of property")
    enriched = enrich(raw.withColumnRenamed("source_row", "record_row"))
    manifest = W.export_workbooks(enriched, out, by="source_file", key="record_row", columns=enriched.columns).collect()
    assert [(m["shard"], m["rows"]) for m in manifest] == [("sro_a.xlsx", 1)]
    back = W.read_workbooks(spark, out).first()
    assert (back["PLOT"], back["Transaction Type"], back["Seller"], back["EXTENT in SqFt"]) == ("5", "Sales", "A", "90.00")
    assert back["sheet_source_file"] == "sro_a.xlsx"
