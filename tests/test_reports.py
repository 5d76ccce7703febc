"""The printed reports of the enrichment, with results stated by hand over made-up rows."""

from deedframe.operators import reports as R
from deedframe.operators.registry import lower_median_by_group


def test_property_counts_are_ordered(spark):
    classes = spark.createDataFrame([(c,) for c in ["Land", "Flat", "Shop", "Flat", "Land", "House", "Flat"]], "`Property Type` string")
    assert [tuple(r) for r in R.property_summary(classes).collect()] == [("Flat", 3), ("Land", 2), ("House", 1), ("Shop", 1)]
    assert R.property_summary(classes.limit(0)).isEmpty()


def test_role_audit_limits_before_it_filters(spark):
    texts = ["1.(EX)A 2.(CL)B", "1.(MR)A 2.(ME)B", "1.(mr)A 2.(CL)B", None, "1.(EX)A 2.(LE)B"]
    rows = spark.createDataFrame([(n, t, "A", "B") for n, t in enumerate(texts, 1)], "record_id long, parties string, Seller string, Buyer string")
    assert [tuple(r) for r in R.audit_party_roles(rows, n=4).collect()] == [(2, texts[1], "A", "B")]
    assert [r.record_id for r in R.audit_party_roles(rows).orderBy("record_id").collect()] == [2, 5]


def test_samples_show_the_first_records(spark):
    columns = sorted({c for names, _ in R.SAMPLE_VIEWS.values() for c in names})
    schema = ", ".join(["record_id long", *(f"`{c}` string" for c in columns)])
    rows = spark.createDataFrame([(n, *(f"{c} {n}" for c in columns)) for n in range(30, 0, -1)], schema)
    built = R.sample_extractions(rows, "built").collect()
    assert [tuple(r) for r in built] == [(n, f"BUILT {n}", f"BUILT in SqFt {n}") for n in range(1, 11)]
    every = R.all_samples(rows).collect()
    assert len(every) == 10 * 2 + 10 * 2 + 20 * 3 + 20 * 3
    assert ("classes", 20, "Document Type", "Document Type 20") in {tuple(r) for r in every}


def test_medians_of_few_groups_do_not_gather_their_values(spark):
    values = spark.range(1000).selectExpr("id % 2 as side", "id as value")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        medians = lower_median_by_group(values, ["side"], "value")
        assert "SortMergeJoin" not in medians._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.side, r.records, r.median) for r in medians.collect()) == [(0, 500, 498), (1, 500, 499)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
