import hashlib
import re

import pytest
from pyspark.sql import functions as F

from deedframe.llm.exact_duplicates import find_exact_duplicates, keep_first_seen, latest_groups, sha256
from deedframe.session import new_output_dir

TEXTS = ["a b", "a\t\n b", None, "", " ", "\n", "a b ", "a\u00a0b", "A b", "a b", "x" * 300_000, "x" * 300_000]


def expected():
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    return {
        (i, ids[0], len(ids), i == ids[0], hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }


# The second digest puts most texts together, so only the comparison of full texts can tell them apart.
@pytest.mark.parametrize("digest", [sha256, lambda text: F.substring(text, 1, 1)])
def test_matches_grouping_by_text(spark, digest):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, digest string")
    rows = find_exact_duplicates(docs.repartition(3), digest=digest)
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in rows.select(columns).collect()} == expected()


def test_state_outlives_a_run(spark):
    folder = new_output_dir(spark, "state-test")
    for batch in ([(5, "d", "f1"), (7, "e", "f1")], [(3, "d", "f2"), (9, "d", "f2")]):
        spark.createDataFrame(batch, "id long, digest string, file string").write.mode("append").parquet(f"{folder}/in")
        keep_first_seen(spark, f"{folder}/in", folder)
    got = {tuple(r) for r in latest_groups(spark, folder).select("digest", "keep_id", "group_size").collect()}
    assert got == {("d", 3, 3), ("e", 7, 1)}


def test_no_documents(spark):
    assert find_exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
