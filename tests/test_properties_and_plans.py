"""Properties of the enrichment and the shape of its plan."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deedframe.operators.pipeline import DEED_ROW_COLUMNS, enrich
from deedframe.operators.records import barrier
from deedframe.plans import extraction
from deedframe.sources.tables import read_csv_table, read_deeds, unique_records, write_table

# Text built from the pieces the parsers look for, plus arbitrary characters,
# so generated inputs reach every branch; all of it is made up for the test.
PIECES = st.sampled_from([
    "VILL/COL:", "vill / col", "W-B:", "SURVEY", "PLOT :", "HOUSE:", "/HOUSE SITE", "APARTMENT", "FLAT:",
    "EXTENT:", "BUILT:", "Boundires:", "boundaries :", "[N]", "[S]", "[E]", "[W]", "12", "1,200", "SQ.Yds",
    "SQ. FT", " ", "\n", "\r\n", "\t", " ", "\u001c", "(R)", "(e)", "5-1-2021", "31-02-2020", "0101",
    "Sale Deed", "Mkt.Value:", "Cons.Value:Rs.", "1.", "2.", "(EX)", "(cl)", "(XX)", "RAVI", "తెలుగు", ":", ".",
])
TEXT = st.one_of(st.none(), st.lists(st.one_of(PIECES, st.text(max_size=3)), max_size=25).map("".join))
ROWS = st.lists(st.tuples(TEXT, TEXT, TEXT, TEXT), min_size=1, max_size=20)

SCHEMA = "record_id long, property_description string, deed_dates string, nature_value string, parties string"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_enrich_never_raises_and_keeps_rows(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)
    out = enrich(df, columns=DEED_ROW_COLUMNS)
    got = out.collect()
    assert len(got) == len(rows)
    for row, src in zip(sorted(got, key=lambda r: r["record_id"]), rows):
        assert (row["property_description"], row["deed_dates"], row["nature_value"], row["parties"]) == src
        assert row["Transaction Type"] in ("Sales", "Lease", "Others")
        assert row["Property Type"] in ("Flat", "Shop", "Apartment", "House", "Land", "Others")
        assert all(row[c] is not None for c in ("VILL/COL", "Boundires", "EXTENT in SqFt", "Seller", "Buyer"))
    typed = enrich(df, columns=DEED_ROW_COLUMNS, typed=True)
    assert typed.count() == len(rows)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    deeds = read_deeds(spark, folder)
    a = enrich(unique_records(deeds), columns=DEED_ROW_COLUMNS)
    b = enrich(unique_records(deeds.repartition(3, "parties")), columns=DEED_ROW_COLUMNS)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_transaction_summary_adds_up(spark, data_dir):
    row = extraction.transaction_summary(spark, f"{data_dir}/sf0.001").first()
    assert row["sales"] + row["lease"] + row["others"] == row["total"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrich_plan_has_no_python_and_no_shuffle(spark, data_dir):
    deeds = spark.read.parquet(f"{data_dir}/sf0.001/deed_rows.parquet")
    plan = _plan(enrich(deeds, columns=DEED_ROW_COLUMNS))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = extraction.transaction_summary(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "property_description" not in plan and "parties" not in plan


def test_barrier_keeps_filter_from_repeating_parse(spark):
    df = spark.createDataFrame([("PLOT: 1 Boundires: [N] X",)], "d string")
    parsed = barrier(df.select(F.regexp_extract("d", "Boundires: (.*)", 1).alias("b")))
    plan = parsed.where(F.col("b") == "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract") == 1


def test_csv_round_trip_keeps_line_feeds_and_spaces(spark):
    # Made-up texts with the characters a CSV writer must quote.
    rows = [(1, "  lead, trail  ", "a\nb"), (2, 'quote " inside', ""), (3, None, "x")]
    df = spark.createDataFrame(rows, "record_id long, a string, b string")
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    write_table(df, path, format="csv")
    back = read_csv_table(spark, path, df.schema).orderBy("record_id").collect()
    assert [tuple(r) for r in back] == [(1, "  lead, trail  ", "a\nb"), (2, 'quote " inside', None), (3, None, "x")]
