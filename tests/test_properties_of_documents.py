"""Statements, title and ownership equal plain Python ledgers; linkage and values keep their error bounds."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedframe.functions.vocab import SALES_DEEDS
from deedframe.operators import extract as X
from deedframe.operators.documents import current_versions
from deedframe.operators.linkage import match_unindexed
from deedframe.operators.properties import OTHER_TRANSFERS, documents_of_properties
from deedframe.plans import extraction, properties, values
from deedframe.sources.tables import read_deeds, read_table

FOLDERS = ["sf0.01", "odd"]


def _day(text):
    found = re.search(r"(?i)\(R\)\s*(\d{1,2})-(\d{1,2})-(\d{4})", text or "")
    try:
        return found and dt.date(int(found[3]), int(found[2]), int(found[1]))
    except ValueError:
        return None


@pytest.fixture(scope="module", params=FOLDERS)
def register(request, spark, data_dir):
    """The documents of each property in order, from separately tested extractions."""
    folder = f"{data_dir}/{request.param}"
    documents = {}
    current = X.extract_document_type(current_versions(read_deeds(spark, folder)), "nature_value", ["doc_code", "doc_name"])
    current = X.extract_values(current, "nature_value", ["market_value", "consideration_value"])
    types = {r.record_id: r.transaction_type for r in extraction.classify_transaction(spark, folder).collect()}
    people = defaultdict(list)
    for r in extraction.explode_parties(spark, folder).orderBy("record_id", "position").collect():
        people[r.record_id].append(r)
    for r in current.collect():
        documents[r.office_code, r.doc_key] = r.asDict() | {"day": _day(r.deed_dates), "type": types[r.record_id], "people": people[r.record_id]}
    ledger = defaultdict(set)
    for r in read_table(spark, folder, "property_index").collect():
        key = (r.office_code, re.sub(r"\s", "", r.doc_no or ""))
        if r.property_id is not None and key in documents:
            ledger[r.office_code, r.property_id].add(key[1])
    order = {
        p: sorted((documents[p[0], d] for d in docs), key=lambda d: (d["day"] is None, d["day"] or 0, d["doc_key"]))
        for p, docs in ledger.items()
    }
    return folder, order


def _key(name):
    return re.sub(r"[^\w]", "", name.upper())


def _sides(document):
    """First name per key, for sellers and buyers."""
    sides = {"seller": {}, "buyer": {}}
    for p in document["people"]:
        if _key(p.name):
            sides[p.side].setdefault(_key(p.name), p.name)
    return sides["seller"], sides["buyer"]


def test_statements_number_every_document_of_a_property(spark, register):
    folder, order = register
    expected = set()
    for (office, prop), documents in order.items():
        for n, d in enumerate(documents, 1):
            sellers, buyers = _sides(d)
            names = tuple(sellers.values()), tuple(buyers.values())
            code, name, market, paid = (d[c] for c in ("doc_code", "doc_name", "market_value", "consideration_value"))
            expected.add((office, prop, n, d["doc_key"], d["day"], code, name, market, paid, *names))
    rows = properties.encumbrance_statements(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows} == expected


def test_title_breaks_match_a_ledger(spark, register):
    folder, order = register
    expected = set()
    for (office, prop), documents in order.items():
        holds, sold, bought = {}, set(), None
        for d in documents:
            if d["day"] is None or d["type"] == "Lease":
                continue
            sellers, buyers = _sides(d)
            sells = set(sellers) if d["type"] == "Sales" else set()
            if sells and bought and not any(holds.get(s) for s in sells):
                reason = "sold_before" if sells & sold else "never_acquired"
                expected.add((office, prop, d["doc_key"], d["day"], bought, reason))
            holds |= dict.fromkeys(sells, False) | dict.fromkeys(buyers, True)
            sold |= sells
            bought = d["doc_key"] if buyers else bought
    rows = properties.title_breaks(spark, folder).collect()
    assert expected and sorted(map(tuple, rows)) == sorted(expected)


def test_current_owners_match_a_ledger(spark, register):
    folder, order = register
    expected = set()
    for (office, prop), documents in order.items():
        owners = {}
        for d in documents:
            if d["day"] is not None and (d["type"] == "Sales" or d["doc_name"] in OTHER_TRANSFERS):
                sellers, buyers = _sides(d)
                owners = {k: o for k, o in owners.items() if k not in sellers}
                owners |= {k: (name, d["doc_key"], d["day"]) for k, name in buyers.items()}
        expected |= {(office, prop, k, *o) for k, o in owners.items()}
    rows = properties.current_owners(spark, folder).collect()
    assert expected and len(rows) == len(expected) and set(map(tuple, rows)) == expected


def test_price_index_fits_the_resales(spark, register):
    """The levels of years explain single pairs of sales best, by a general solver."""
    folder, order = register
    properties_of = Counter((office, d["doc_key"]) for (office, _), documents in order.items() for d in documents)
    districts = {r.office_code: r.district for r in read_table(spark, folder, "offices").collect()}
    pairs = defaultdict(list)
    for (office, _), documents in order.items():
        sales = [(d["day"].year, int(d["consideration_value"])) for d in documents
                 if d["type"] == "Sales" and d["day"] and 0 < int(d["consideration_value"] or 0) < 1 << 63 and properties_of[office, d["doc_key"]] == 1]
        if office in districts:
            pairs[districts[office]] += [(y, z, math.log(q / p)) for (y, p), (z, q) in pairwise(sales) if y < z]
    expected = {}
    for district, found in pairs.items():
        years = sorted({y for pair in found for y in pair[:2]})
        reached = set(years[:1])
        while more := {y for a, b, _ in found for y in (a, b) if {a, b} & reached} - reached:
            reached |= more
        design = np.zeros((len(found), len(years)))
        for row, (a, b, _) in zip(design, found, strict=True):
            row[years.index(a)], row[years.index(b)] = -1, 1
        levels = np.linalg.lstsq(design, np.array([g for *_, g in found]), rcond=None)[0] if found else []
        for year, level in zip(years, levels, strict=True):
            index = 100 * math.exp(level - levels[0]) if year in reached else None
            expected[district, year] = (sum(year in pair[:2] for pair in found), index and pytest.approx(index))
    rows = properties.sale_price_index(spark, folder).collect()
    assert len(rows) == len(expected) and {(r.district, r.year): (r.pairs, r.price_index) for r in rows} == expected


# Made-up resales; none connects 2018 and 2019 with 2015.
def test_unconnected_years_have_no_index(spark):
    sold = [(1, 2015, 100), (1, 2016, 200), (2, 2018, 100), (2, 2019, 300), (3, 2016, 50), (3, 2016, 90), (3, 2017, 45)]
    deeds = spark.createDataFrame(
        [(n, "1", f"{n}/1", dt.datetime(2024, 1, 1), f"(R) 1-{n}-{y}", f"0101 Sale Deed Mkt.Value:Rs. 5 Cons.Value:Rs. {p}") for n, (_, y, p) in enumerate(sold, 1)],
        "record_id long, office_code string, doc_no string, extracted_at timestamp, deed_dates string, nature_value string",
    )
    index = spark.createDataFrame([("1", f"{n}/1", h) for n, (h, *_) in enumerate(sold, 1)], "office_code string, doc_no string, property_id long")
    offices = spark.createDataFrame([("1", "D")], "office_code string, district string")
    rows = {r.year: (r.pairs, r.price_index and round(r.price_index, 6)) for r in properties.prices.sale_price_index(deeds, index, offices).collect()}
    assert rows == {2015: (1, 100), 2016: (2, 200), 2017: (1, 100), 2018: (1, None), 2019: (1, None)}
    assert properties.prices.sale_price_index(deeds.limit(0), index, offices).isEmpty()


# Made-up documents on one property.
def test_each_person_is_followed_through_a_property(spark):
    def deed(n, name, parties, day="1-1-2020"):
        return (n, "1", f" {n} /2020", dt.datetime(2024, 1, 1), "", f"(R) {day}", f"0101 {name} Mkt.Value:Rs. 5", parties)

    columns = "record_id long, office_code string, doc_no string, extracted_at timestamp, property_description string, deed_dates string, nature_value string, parties string"
    assert "Sale Deed" in SALES_DEEDS
    deeds = [
        deed(1, "Sale Deed", "1.(EX)A 2.(CL)B 3.(CL)C"),
        deed(2, "Sale Deed", "1.(EX)B. 2.(CL)D"),  # B sells a share; C still holds hers
        deed(3, "Sale Deed", "1.(EX)b 2.(CL)E"),  # B again
        deed(4, "Sale Deed", "1.(EX)X 2.(CL)F"),  # X never bought
        deed(5, "Lease Deed", "1.(EX)Y 2.(LE)Z"),  # leases don't count
        deed(6, "Sale Deed", "1.(EX)X 2.(EX)C 3.(CL)G"),  # C holds the property, so the sale is sound
        deed(7, "Sale Deed", "1.(EX)Z 2.(CL)H", "31-02-2020"),  # no such day
    ]
    deeds = spark.createDataFrame(deeds, columns)
    index = spark.createDataFrame([("1", f"{n}/2020", 9) for n in range(1, 8)] * 2 + [("1", "1/2020", None)], "office_code string, doc_no string, property_id long")
    breaks = {(r.doc_key, r.previous_doc_key, r.reason) for r in properties.P.title_breaks(deeds, index).collect()}
    assert breaks == {("3/2020", "2/2020", "sold_before"), ("4/2020", "3/2020", "never_acquired")}
    owners = {r.owner_name for r in properties.P.current_owners(deeds, index).collect()}
    assert owners == {"D", "E", "F", "G"}
    empty = deeds.limit(0)
    assert all(f(empty, index).isEmpty() for f in (properties.P.title_breaks, properties.P.current_owners, properties.P.encumbrance_statements))


def test_unindexed_documents_find_their_property(spark, data_dir):
    """Each fifth of the indexed documents in turn is treated as not indexed."""
    folder = f"{data_dir}/sf0.1"
    deeds = read_deeds(spark, folder)
    known = documents_of_properties(read_table(spark, folder, "property_index")).withColumn(
        "fold", F.pmod(F.xxhash64("office_code", "doc_key"), F.lit(5))
    )
    known = known.join(current_versions(deeds, ["nature_value"]).select("office_code", "doc_key"), ["office_code", "doc_key"]).cache()
    given = right = findable = 0
    for fold in range(5):
        rest, held = known.where(F.col("fold") != fold), known.where(F.col("fold") == fold)
        found = match_unindexed(deeds, rest.withColumnRenamed("doc_key", "doc_no"))
        found = found.where("property_id is not null").join(held.select("office_code", "doc_key").distinct(), ["office_code", "doc_key"])
        given += found.count()
        right += found.join(held, ["office_code", "doc_key", "property_id"]).count()
        shared = held.join(rest.select("office_code", "property_id").distinct(), ["office_code", "property_id"], "left_semi")
        findable += shared.select("office_code", "doc_key").distinct().count()
    assert right / given >= 0.95
    assert right / findable >= 0.75


def test_every_unindexed_document_is_listed_once(spark, data_dir):
    for name in FOLDERS:
        folder = f"{data_dir}/{name}"
        index = documents_of_properties(read_table(spark, folder, "property_index"))
        documents = current_versions(read_deeds(spark, folder), []).select("office_code", "doc_key")
        expected = documents.join(index, ["office_code", "doc_key"], "left_anti")
        rows = properties.match_unindexed_registrations(spark, folder).select("office_code", "doc_key")
        assert sorted(rows.collect()) == sorted(expected.collect())


def test_market_values_beat_office_medians(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = values.estimate_market_values(spark, folder)
    rows = found.collect()
    assert found.columns == ["record_id", "market", "estimated_value"]
    assert len({r.record_id for r in rows}) == len(rows) == read_deeds(spark, folder).select("record_id").distinct().count()
    assert all(r.estimated_value > 0 for r in rows)
    estimates = values.estimate(*values.described_values(read_deeds(spark, folder).repartition(3))).checkpoint()
    again = {r.record_id: r.estimated_value for r in estimates.collect()}
    assert again == {r.record_id: r.estimated_value for r in rows}
    overall = values.mean_errors(estimates).where("fold is null").first()
    assert overall.records == sum(r.market is not None for r in rows)
    assert overall.model_error <= 0.9 * overall.office_median_error


def test_a_document_never_sees_its_own_value(spark, data_dir):
    """Changing what one document states leaves its estimate alone."""
    deeds = read_table(spark, f"{data_dir}/sf0.001", "deed_rows")
    one = deeds.where("doc_no is not null").agg(F.min("record_id")).first()[0]
    raised = deeds.withColumn("nature_value", F.when(F.col("record_id") == one, "0101 Sale Deed Mkt.Value:Rs. 999999999").otherwise(F.col("nature_value")))
    estimates = [
        values.estimate(*values.described_values(d)).where(F.col("record_id") == one).first().estimated_value for d in (deeds, raised)
    ]
    assert estimates[0] == estimates[1]


def test_parties_are_parsed_only_for_documents_that_count(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for job in (properties.title_breaks, properties.current_owners):
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        parsed, chosen = plan.split("Generate inline")
        assert "EX|MR" in parsed and "EX|MR" not in chosen
