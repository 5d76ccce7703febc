"""Jobs that leave tables behind: merges, ingest and partitioned writes."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from deedframe.plans import documents, loads
from deedframe.sources.tables import read_deeds

TEXTS = ["property_description", "deed_dates", "nature_value", "parties"]


def _table(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_current_merge_is_idempotent_and_order_free(spark, data_dir):
    deeds = read_deeds(spark, f"{data_dir}/sf0.01")
    once = tempfile.mkdtemp(prefix="cur-")
    first = _table(documents.merge_into_current(deeds, once))
    again = _table(documents.merge_into_current(deeds, once))
    assert first == again

    # The same rows merged in two halves, newest extracts first, give the same table.
    split = tempfile.mkdtemp(prefix="cur-")
    cut = deeds.approxQuantile("record_id", [0.5], 0.0)[0]
    newer = deeds.where(F.col("record_id") > cut)
    older = deeds.where(F.col("record_id") <= cut)
    documents.merge_into_current(newer, split)
    assert _table(documents.merge_into_current(older, split)) == first


def test_a_merge_writes_changed_partitions_without_an_extra_copy(spark, monkeypatch):
    def deeds(ids):
        # Made-up registrations, two versions of each document.
        rows = spark.createDataFrame([(i,) for i in ids], "record_id long")
        texts = [f"'text ' || record_id as {t}" for t in TEXTS]
        return rows.selectExpr("*", "'A1' as office_code", "record_id div 2 || '/2020' as doc_no", "timestamp_seconds(record_id) as extracted_at", *texts)

    def copied(*_):
        raise AssertionError("the merged rows were copied")

    table = tempfile.mkdtemp(prefix="cur-")
    monkeypatch.setattr(type(deeds([0])), "checkpoint", copied)
    documents.merge_into_current(deeds(range(0, 8, 2)), table)
    merged = documents.merge_into_current(deeds(range(1, 10)), table)
    assert sorted((r.doc_key, r.record_id, r.versions) for r in merged.collect()) == [
        ("0/2020", 1, 2), ("1/2020", 3, 2), ("2/2020", 5, 2), ("3/2020", 7, 2), ("4/2020", 9, 2)
    ]


def test_a_table_keeps_its_place_between_runs(spark, data_dir):
    folder = f"{data_dir}/odd"
    first = documents.current_registrations(spark, folder)
    rows, files = _table(first), sorted(first.inputFiles())
    again = documents.current_registrations(spark, folder)
    assert files and sorted(again.inputFiles()) == files  # not even rewritten
    assert _table(again) == rows


# Made-up extracts of one document.
def test_late_extracts_enter_the_history_where_they_belong(spark):
    def extract(n, day, text):
        return (n, "0012", "7 /2020", dt.datetime(2024, 1, day), text, None, "x", "y")

    columns = "record_id long, office_code string, doc_no string, extracted_at timestamp, property_description string, deed_dates string, nature_value string, parties string"
    out = tempfile.mkdtemp(prefix="hist-")

    def merged(*rows):
        table = documents.merge_into_history(spark.createDataFrame(list(rows), columns), out).orderBy("version").collect()
        ends = [r.valid_to for r in table]
        assert ends == [r.valid_from for r in table[1:]] + [None]
        assert all(r.changed == (["property_description"] if r.version > 1 else []) for r in table)
        return [(r.version, r.record_id, r.property_description, r.valid_from.day) for r in table]

    assert merged(extract(1, 1, "a"), extract(2, 9, "a"), extract(2, 9, "a")) == [(1, 1, "a", 1)]
    split = [(1, 1, "a", 1), (2, 3, "b", 5), (3, 2, "a", 9)]
    assert merged(extract(3, 5, "b")) == split
    assert merged(extract(1, 1, "a"), extract(3, 5, "b")) == split
    assert merged(extract(4, 5, None)) == [(1, 1, "a", 1), (2, 4, None, 5), (3, 2, "a", 9)]  # of two at one time, the larger id counts
    assert merged(extract(3, 5, "b")) == [(1, 1, "a", 1), (2, 4, None, 5), (3, 2, "a", 9)]


def test_history_is_the_same_in_any_order(spark, data_dir):
    deeds = read_deeds(spark, f"{data_dir}/odd")
    once, split = tempfile.mkdtemp(prefix="hist-"), tempfile.mkdtemp(prefix="hist-")
    whole = _table(documents.merge_into_history(deeds, once))
    for part in (1, 0):
        table = documents.merge_into_history(deeds.where(F.col("record_id") % 2 == part), split)
    assert _table(table) == whole


# Made-up document numbers.
def test_ranges_of_missing_numbers(spark):
    numbers = ["1/2020", " 0002/2020", "2/2020", "5/2020", "70000/2020", "200000/2020", "9/2021", "99999999999999999999/2020", "8/20", "x/2020", None]
    deeds = spark.createDataFrame([("1", n) for n in numbers] + [("2", "3/2020")], "office_code string, doc_no string")
    found = documents.Dc.missing_document_numbers(deeds)
    assert sorted(map(tuple, found.collect())) == [("1", 2020, 3, 4), ("1", 2020, 6, 69999), ("1", 2020, 70001, 199999)]
    assert documents.Dc.missing_document_numbers(deeds.limit(0)).isEmpty()


def test_ingest_writes_clean_and_quarantine(spark, data_dir):
    folder = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="ing-")
    clean = loads.ingest_deed_rows(spark, folder, output=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    distinct_ids = read_deeds(spark, folder).select("record_id").distinct().count()
    n_clean, n_quarantine = clean.count(), quarantine.count()
    assert n_clean + n_quarantine == distinct_ids
    assert clean.select("record_id").distinct().count() == n_clean
    assert {r["reason"] for r in quarantine.collect()} <= {"missing_description"}
    # Running again replaces the output instead of adding to it.
    assert loads.ingest_deed_rows(spark, folder, output=out).count() == n_clean
    assert spark.read.parquet(f"{out}/quarantine").count() == n_quarantine


def test_ingest_requires_description_column(spark):
    df = spark.createDataFrame([(1, "f", 2)], "record_id long, source_file string, source_row int")
    with pytest.raises(ValueError, match="property_description"):
        loads.ingest(df, tempfile.mkdtemp() + "/c", tempfile.mkdtemp() + "/q")


def test_partitioned_write_replaces_and_reads_back_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    out = tempfile.mkdtemp(prefix="part-") + "/t"
    manifest = loads.write_registrations_by_office_year(spark, folder, output=out)
    total = sum(r["rows"] for r in manifest.collect())
    ids = read_deeds(spark, folder).select("record_id").distinct().count()
    assert total == ids
    loads.write_registrations_by_office_year(spark, folder, output=out)
    back = spark.read.parquet(out)
    assert back.count() == ids == back.select("record_id").distinct().count()
    assert dict(back.dtypes)["office_code"] == "string"


def test_one_shot_versions_equal_the_merge(spark, data_dir):
    from deedframe.operators.documents import current_versions

    deeds = read_deeds(spark, f"{data_dir}/sf0.01")
    merged = documents.merge_into_current(deeds, tempfile.mkdtemp(prefix="cur-"))
    assert _table(current_versions(deeds).select(*merged.columns)) == _table(merged)


def test_first_records_are_the_smallest_distinct_ids(spark, data_dir):
    from deedframe.sources.tables import first_records

    deeds = read_deeds(spark, f"{data_dir}/odd")
    ids = sorted(r[0] for r in deeds.select("record_id").distinct().collect())[:20]
    rows = first_records(deeds, 20).collect()
    assert sorted(r["record_id"] for r in rows) == ids
