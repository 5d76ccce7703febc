"""Property classes follow the fields of a description and agree with the auditors."""

import pytest
from pyspark.sql import functions as F

from deedframe.operators.extract import classify_property
from deedframe.plans import audits, extraction

CASES = [
    ("VILL/COL: LAKEVIEW APARTMENT: ROSE HEIGHTS FLAT: 12 Boundaries: [N]: SHOP [S]: ROAD", "Flat"),
    ("VILL/COL: LAKEVIEW APARTMENT: ROSE HEIGHTS BUILT: 900SQ.FT", "Apartment"),
    ("VILL/COL: LAKEVIEW SURVEY: 12 HOUSE: 1-2-3", "House"),
    ("VILL/COL: LAKEVIEW SHOP NO 4 HOUSE: 1-2-3", "Shop"),
    ("VILL/COL: LAKEVIEW/HOUSE SITE PLOT: 7", "Land"),
    ("SURVEY: 88/A EXTENT: 2AC", "Land"),
    ("VILL/COL: LAKEVIEW GODOWN Boundaries: [N]: FLAT NO 3 [S]: HOUSE", "Others"),
    ("", "Others"),
    (None, "Others"),
]


def test_fields_decide_the_class(spark):
    rows = classify_property(spark.createDataFrame(CASES, "text string, expected string"), "text", out="found").collect()
    assert [r.found for r in rows] == [r.expected for r in rows]


@pytest.mark.parametrize("name", ["sf0.1"])
def test_most_audited_classes_agree(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    found = extraction.classify_property(spark, folder).toDF("record_id", "found")
    audited = audits.latest_audit_label(spark, folder).select("record_id", "property_class")
    agreement = found.join(audited, "record_id").agg(F.avg((F.col("found") == F.col("property_class")).cast("double"))).first()[0]
    assert agreement >= 0.85, agreement
