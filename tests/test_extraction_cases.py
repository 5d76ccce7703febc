"""Hand-traced extraction cases: descriptions, areas, dates, deeds, parties.

All texts are made up for the tests.
"""

import time

import pytest
from pyspark.sql import functions as F

from deedframe.operators import extract as X
from deedframe.operators.pipeline import enrich

FIELDS = ["VILL/COL", "W-B", "SURVEY", "PLOT", "HOUSE", "APARTMENT", "BLOCK", "FLAT", "EXTENT", "BUILT", "Boundires"]

DESCRIPTIONS = [
    ("D1", "VILL/COL: LAKEVIEW W-B: 7-1 SURVEY: 12/A PLOT: 5 HOUSE: 7-1-20 APARTMENT: LOTUS BLOCK: B FLAT: 302 EXTENT: 40SQ.Yds BUILT: 1150SQ. FT Boundires: [N]: ROAD [S]: LIFT",
     {"VILL/COL": "LAKEVIEW", "W-B": "7-1", "SURVEY": "12/A", "PLOT": "5", "HOUSE": "7-1-20", "APARTMENT": "LOTUS", "BLOCK": "B", "FLAT": "302", "EXTENT": "40SQ.Yds", "BUILT": "1150SQ. FT", "Boundires": "[N]: ROAD [S]: LIFT"},
     "360.00", "1150.00", "Flat"),
    ("D2", "HILLTOP-1 W-B: 8-3 HOUSE: 8-3-1 EXTENT: 190.5SQ.Yd Boundires: [N]: SHOP",
     {"VILL/COL": "HILLTOP-1", "W-B": "8-3", "HOUSE": "8-3-1", "EXTENT": "190.5SQ.Yd", "Boundires": "[N]: SHOP"}, "1714.50", "", "House"),
    ("D3", "vill / col: LAKEVIEW/HOUSE SITE PLOT 12 EXTENT: 200SQ.YdsBoundires: [E]: ROAD",
     {"VILL/COL": "LAKEVIEW/HOUSE SITE", "PLOT": "12", "EXTENT": "200SQ.Yds", "Boundires": "[E]: ROAD"}, "1800.00", "", "Land"),
    ("D4", "PLOT: 5 EXTENT: 190 SQ.Yd", {"PLOT": "5", "EXTENT": "190 SQ.Yd"}, "1710.00", "", "Land"),
    ("D5", "PLOT: HOUSE: 1-2 EXTENT: 10SQ.Yds", {"HOUSE": "1-2", "EXTENT": "10SQ.Yds"}, "90.00", "", "House"),
    ("D6", "PLOT : 5", {"PLOT": "5"}, "", "", "Land"),
    ("D7", "PLOT: 5 Boundires: [N]: ROAD EXTENT: 100SQ.Yds", {"PLOT": "5", "EXTENT": "100SQ.Yds", "Boundires": "[N]: ROAD"}, "900.00", "", "Land"),
    ("D8", "PLOT: 5 EXTENT: 100SQ.Yds [N] ROAD [S] LANE", {"PLOT": "5", "EXTENT": "100SQ.Yds", "Boundires": "[N] ROAD [S] LANE"}, "900.00", "", "Land"),
    ("D9", "HOUSE: 4 Boundires: [N]:  FLAT 2", {"HOUSE": "4", "Boundires": "[N]: FLAT 2"}, "", "", "House"),
    ("D10", "EXTENT: 1,200SQ.Yds BUILT: 1,250 SQ.FT", {"EXTENT": "1,200SQ.Yds", "BUILT": "1,250 SQ.FT"}, "10800.00", "1250.00", "Others"),
    ("D11", "PLOT: 9Boundires : OPEN [N] ROAD", {"PLOT": "9", "Boundires": "OPEN [N] ROAD"}, "", "", "Land"),
    ("D12", "APARTMENT: SAI APARTMENT FLAT: 101", {"APARTMENT": "SAI APARTMENT", "FLAT": "101"}, "", "", "Flat"),
    ("D13", "VILL/COL: X/OPEN PLOT W-B: 0-0 PLOT: 7", {"VILL/COL": "X/OPEN PLOT", "W-B": "0-0", "PLOT": "7"}, "", "", "Land"),
    ("D14", "LAKEVIEW Boundires: [N]: ROAD", {"Boundires": "[N]: ROAD"}, "", "", "Others"),
    ("D15", "PLOT: 1 Boundires: EXTENT: 5SQ.Yds BUILT: 9SQ.FT", {"PLOT": "1", "EXTENT": "5SQ.Yds", "BUILT": "9SQ.FT"}, "45.00", "9.00", "Land"),
    ("D18", "PLOT 12 EXTENT 140 SQ.Yds ACBOUNDARIES : [N]: GOVT LAND [S]: PLOT NO 4 BUILT: 900Sq.Ft",
     {"PLOT": "12", "EXTENT": "140 SQ.Yds AC", "Boundires": "[N]: GOVT LAND [S]: PLOT NO 4", "BUILT": "900Sq.Ft"}, "1260.00", "900.00", "Land"),
    ("D16", "FLATS NEAR SHOPPING CENTRE", {}, "", "", "Others"),
    ("D17", None, {}, "", "", "Others"),
]


@pytest.fixture(scope="module")
def described(spark):
    df = spark.createDataFrame([(c[0], c[1]) for c in DESCRIPTIONS], "case string, d string")
    out = X.extract_property_fields(df, "d")
    out = X.classify_property(out, "d", out="cls")
    return {r["case"]: r for r in out.collect()}


@pytest.mark.parametrize("case", DESCRIPTIONS, ids=[c[0] for c in DESCRIPTIONS])
def test_description_case(described, case):
    cid, _, fields, extent_sqft, built_sqft, cls = case
    row = described[cid]
    assert {f: row[f] for f in FIELDS} == {f: fields.get(f, "") for f in FIELDS}
    assert row["EXTENT in SqFt"] == extent_sqft
    assert row["BUILT in SqFt"] == built_sqft
    assert row["cls"] == cls


def test_long_descriptions_take_time_in_proportion(spark):
    """Ten times the text without any side tag must not take a hundred times as long."""

    def seconds(words):
        text = "near some noted site with no sides " * words
        df = spark.range(60).select(F.concat(F.lit(text), F.col("id").cast("string")).alias("d")).coalesce(1)
        started = time.monotonic()
        X.extract_property_fields(df, "d").write.format("noop").mode("overwrite").save()
        return time.monotonic() - started

    seconds(60)
    assert seconds(3000) < 40 * max(seconds(300), 0.2)


AREAS = [
    ("190 SQ.Yd", "1710.00", ""), ("190sqyds", "1710.00", ""), ("190SQ. Yd", "", ""),
    ("1.2.3SQ.Yd", "", ""), ("10.125SQ.Yd", "91.12", ""), ("50SQ. FT", "", "50.00"),
    ("2.675 sqft", "", "2.67"), ("50 SFT", "", ""), (None, "", ""),
]


def test_area_cases(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in AREAS], "t string")
    out = X.convert_built(X.convert_extent(df, "t", out="e"), "t", out="b").collect()
    assert [(r["e"], r["b"]) for r in out] == [(e, b) for _, e, b in AREAS]


DATES = [
    ("(R) 05-01-2021 (E) 4-1-2021 (P) 05-01-2021", ("05-01-2021", "4-1-2021", "05-01-2021")),
    ("(p)1-2-2020\n(r) 31-02-2020", ("31-02-2020", "", "1-2-2020")),
    ("(R) 1-1-2020 (R) 2-2-2021", ("1-1-2020", "", "")),
    ("(R) 05/01/2021", ("", "", "")),
    ("(R) x (R) 3-3-2021", ("3-3-2021", "", "")),
    (None, ("", "", "")),
]


def test_date_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    out = X.extract_dates(df, "t", names=["r", "e", "p"]).collect()
    assert [(r["r"], r["e"], r["p"]) for r in out] == [want for _, want in DATES]


DOCUMENTS = [
    ("0101 Sale Deed Mkt.Value:Rs. 12,50,000 Cons.Value:Rs. 1300000", "0101", "Sale Deed", "1250000", "1300000", "Sales"),
    ("0901\nLease Deed\nmkt.value: 99.50\nCons.Value:Rs0", "0901", "Lease Deed", "99", "0", "Lease"),
    (" 0101 Sale Deed Mkt.Value:5", "0101", "", "5", "", "Others"),
    ("0101 Sale\nDeed Mkt.Value:5", "0101", "", "5", "", "Others"),
    ("0101 Sale Deed Cons.Value:5", "0101", "Sale Deed Cons.Value:5", "", "5", "Others"),
    ("0101 SALE DEED", "0101", "SALE DEED", "", "", "Others"),
    ("01011 Sale Deed", "0101", "", "", "", "Others"),
    (None, "", "", "", "", "Others"),
]


def test_document_cases(spark):
    df = spark.createDataFrame([(d[0],) for d in DOCUMENTS], "t string")
    out = X.extract_values(X.extract_document_type(df, "t", names=["code", "name"]), "t", names=["m", "c"])
    out = X.classify_transaction(out, "name", out="cls").collect()
    assert [(r["code"], r["name"], r["m"], r["c"], r["cls"]) for r in out] == [d[1:] for d in DOCUMENTS]


PARTIES = [
    ("N1", "1.(EX)RAVI KUMAR 2.(CL)SITA DEVI", "RAVI KUMAR", "SITA DEVI"),
    ("N2", "1.(EX)K.RAO 2.(ex)k rao 3.(EX)ANIL 4.(CL)K.RAO", "K.RAO\nANIL", "K.RAO"),
    ("N3", "1.(MR)RAVI 2.(ME)BANK1.(MR)RAVI 2.(ME)BANK", "RAVI", "BANK"),
    ("N4", "1.(EX)K.RAO", "K.RAO", ""),
    ("N5", "(EX)RAVI", "RAVI", ""),
    ("N6", "(EX)RAVI 2.(CL)SITA", "RAVI", "SITA"),
    ("N7", "1.(EX)RAVI\nKUMAR 2.(CL)SITA", "RAVI KUMAR", "SITA"),
    ("N8", "1.RAVI (DR) KUMAR 2.(XX)ANIL 3.(DE)--", "RAVI KUMAR", ""),
    ("N9", "1.(EX)RAVI2.(CL)SITA", "RAVI", "SITA"),
    ("N10", "1.(EX)(CL)RAVI 2.(CL)SITA", "RAVI", "SITA"),
    ("N11", "1.RAVI (EX)2. 3.(CL)SITA", "RAVI", "SITA"),
    ("N13", "1.(EX)RAVI 2.(CL)SITA 1.(EX)RAVI 2.(CL)SITA", "RAVI", "SITA"),
    ("N14", "(ex)raluanna\nl kahaumar (CL)SITA", "raluanna l kahaumar", "SITA"),
    ("N12", None, "", ""),
]


def test_party_cases(spark):
    df = spark.createDataFrame([(p[0], p[1]) for p in PARTIES], "case string, t string")
    out = {r["case"]: (r["Seller"], r["Buyer"]) for r in X.extract_parties(df, "t").collect()}
    assert out == {p[0]: (p[2], p[3]) for p in PARTIES}


def test_explode_parties_sides_and_positions(spark):
    df = spark.createDataFrame([(1, "1.(EX)A 2.(cl)B 3.(XX)C 4.(ME)D")], "record_id long, t string")
    rows = [tuple(r) for r in X.explode_parties(df, "t").orderBy("position").collect()]
    assert rows == [(1, 1, "EX", "seller", "A"), (1, 2, "CL", "buyer", "B"), (1, 4, "ME", "buyer", "D")]


def test_enrich_schema_variants(spark):
    base = spark.createDataFrame([(1, "PLOT: 5")], "record_id long, `Description of property` string")
    with pytest.warns(UserWarning, match="deed name"):
        assert len(enrich(base).columns) == 2 + 13
    with_type = base.withColumn("Document Type", F.lit("Sale Deed"))
    out = enrich(with_type)
    assert out.columns[:5] == ["record_id", "Description of property", "Document Type", "Transaction Type", "Property Type"]
    assert out.first()["Transaction Type"] == "Sales"
    with pytest.raises(ValueError):
        enrich(spark.createDataFrame([(1,)], "record_id long"))
    with pytest.raises(ValueError):
        enrich(base.withColumn("Plot", F.lit("x")))


def test_enrich_keeps_rows_and_empty_input(spark):
    empty = spark.createDataFrame([], "record_id long, `Description of property` string, `Nature & Mkt.Value Con. Value` string")
    out = enrich(empty, typed=True)
    assert out.count() == 0
    assert dict(out.dtypes)["Market Value"] == "bigint"


def test_normalize_text_both_modes(spark):
    # Made-up texts with every kind of whitespace the rules name.
    rows = [("  vill / Col: A  B \r\n\tPLOT:  5 \n\n\u001cX  ",), (None,), ("   ",)]
    df = spark.createDataFrame(rows, "t string")
    one = [r["o"] for r in X.normalize_text(df, "t", keep_lines=False, out="o").collect()]
    lines = [r["l"] for r in X.normalize_text(df, "t", keep_lines=True, out="l").collect()]
    assert one == ["VILL/COL: A B PLOT: 5 X", None, ""]
    assert lines == ["vill / Col: A B\nPLOT: 5\n\nX", None, ""]
    again = X.normalize_text(X.normalize_text(df, "t", out="o"), "o", out="o2").collect()
    assert all(r["o"] == r["o2"] for r in again)
