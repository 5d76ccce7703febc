"""Texts are parsed once per record, however often the results are used."""

import pytest
from pyspark.sql import functions as F

from deedframe.functions import description, parties
from deedframe.operators.extract import explode_parties
from deedframe.plans.audits import description_features
from deedframe.plans.parties import tagged_parties


def parses(df, pattern):
    """How often the plan of ``df`` applies ``pattern``."""
    return df._jdf.queryExecution().optimizedPlan().toString().count(pattern)


@pytest.fixture
def records(spark):
    # Made up for the test.
    rows = [(1, "1.(EX)RAMA RAO 2.(CL)SITA 3.(CL)SITA 4.(EX)SITA", "VILL/COL: A FLAT: 1"), (2, None, None)]
    schema = "record_id long, parties string, property_description string"
    return spark.createDataFrame(rows, schema).repartition(2)


def test_party_text_is_read_once_for_all_its_parties(records):
    read = records.select("record_id", parties.party_entries(F.col("parties")).alias("p"))
    assert parses(read, parties._NUMBER) == 1
    found = {r.record_id: [(p.position, p.side, p.name) for p in r.p] for r in read.collect()}
    assert found == {1: [(1, "seller", "RAMA RAO"), (2, "buyer", "SITA"), (4, "seller", "SITA")], 2: []}


def test_names_of_a_side_read_the_party_text_once(records):
    names = parties.distinct_names(parties.party_entries(F.col("parties")), "seller")
    read = records.select(names.alias("sellers"))
    assert parses(read, parties._NUMBER) == 1
    assert sorted(r.sellers for r in read.collect()) == [[], ["RAMA RAO", "SITA"]]


def test_description_is_cut_into_fields_once_for_its_class(records):
    features = description_features(records)
    assert parses(features, description._FIELD_START) == 1
    assert {r.record_id: r.words[-1] for r in features.collect()} == {1: "rule_flat", 2: "rule_others"}


def test_rows_of_parties_read_the_party_text_once(records):
    rows = explode_parties(records, "parties")
    assert parses(rows, parties._NUMBER) == 1
    assert sorted((r.record_id, r.position, r.name) for r in rows.collect()) == [(1, 1, "RAMA RAO"), (1, 2, "SITA"), (1, 4, "SITA")]


def test_keyed_parties_read_the_party_text_once(records):
    deeds = records.selectExpr("*", "'A1' as office_code", "'(R) 01-02-2020' as deed_dates")
    keyed = tagged_parties(deeds)
    assert parses(keyed, parties._NUMBER) == 1
    assert sorted((r.side, r.party_key) for r in keyed.collect()) == [("buyer", "SITA"), ("seller", "RAMARAO"), ("seller", "SITA")]


def test_text_before_the_boundary_clause_is_found_in_one_pass(records):
    # Made up for the test.
    texts = ["FLAT: 1 Boundaries: [N] road", "PLOT: 2 [S] lane [N] x", "no clause", "Bounds : ", ""]
    rows = records.sparkSession.createDataFrame([(t,) for t in texts], "t string")
    before = rows.select("t", description.text_before_clause(F.col("t")).alias("before"))
    assert parses(before, "bound[a-z]") == 1
    assert {r.t: r.before for r in before.collect()} == dict(zip(texts, ["FLAT: 1 ", "PLOT: 2 ", "no clause", "", ""], strict=True))
