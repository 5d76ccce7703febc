from pyspark.sql import functions as F

from deedframe.llm.fingerprints import as_text, deleted, fingerprint, inserted, likeness


def compare(spark, a, b):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y")
    )
    return row.select(F.col("x") == F.col("y"), likeness(F.col("x"), F.col("y"))).first()


def test_paragraph_order_does_not_matter(spark):
    assert compare(spark, "One, two.\nThree.", "Three.\nOne, two.") == (True, 1.0)
    assert compare(spark, "One, two.", "Two, one.")[0] is False
    assert compare(spark, "a\na", "a")[0] is False
    assert compare(spark, None, "") == (True, 1.0)


def test_likeness_follows_shared_phrases(spark):
    phrases = [f"phrase number {i}" for i in range(100)]
    same, near = compare(spark, ", ".join(phrases), ", ".join(phrases[:50] + [p + "x" for p in phrases[50:]]))
    assert not same and 0.3 < near < 0.7
    assert compare(spark, ", ".join(phrases), ", ".join(p + "y" for p in phrases))[1] < 0.35
    assert compare(spark, "", "text") == (False, 0.0)


def test_insertion_and_deletion(spark):
    df = spark.createDataFrame([("a, b\nc", "new. par", "a, b\nnew. par\nc")], "old string, par string, new string")
    old, par, new = (fingerprint(F.col(c)) for c in ("old", "par", "new"))
    assert df.select(inserted(old, par) == new, deleted(new, par) == old).first() == (True, True)
    assert len(df.select(as_text(old)).first()[0]) == 41 * 16


def test_hashes_of_a_paragraph_are_independent(spark):
    """A hash that took the paragraph first would carry a collision on to all hashes."""
    hashes = fingerprint(F.lit("one"))
    row = spark.range(1).select(*(F.get(hashes, F.lit(i)) == F.xxhash64(F.lit(i), F.lit("one")).bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(8)))
    assert all(row.first())
