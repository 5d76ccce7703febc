import numpy as np

from deedframe.llm.toxicity import fit_toxicity, score_toxicity


def texts(n, seed):
    """Made-up texts; every third one holds some of three made-up insults."""
    rng = np.random.default_rng(seed)
    syllables = ["an", "the", "or", "ing", "es", "ti", "on", "re"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(80)]
        if i % 3 == 0:
            for at in rng.choice(80, 4, replace=False):
                words[at] = str(rng.choice(["grumblepot", "snotface", "dunderhead"]))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, toxic int"
    labelled = spark.createDataFrame(texts(600, 1), schema)
    model = fit_toxicity(labelled, labelled)
    rows = score_toxicity(spark.createDataFrame(texts(300, 2), schema), model).collect()
    assert sum((r.score >= 0.3) == (r.toxic == 1) for r in rows) >= 0.95 * len(rows)


def test_odd_rows(spark):
    labelled = spark.createDataFrame(texts(300, 3), "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled, labelled)
    odd = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, " ", 9), (3, "x" * 200_000, 9)], "doc_id long, text string, score int")
    scores = [r.score for r in score_toxicity(odd, model).collect()]
    assert len(scores) == 4 and all(0 <= s < 0.3 for s in scores)
    assert score_toxicity(odd.limit(0), model).count() == 0


def test_labels_of_one_class(spark):
    rows = [(1, "a", 0), (2, None, 0), (3, "b", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert all(r.score < 0.01 for r in score_toxicity(labelled, fit_toxicity(labelled, labelled)).collect())
    assert fit_toxicity(labelled, labelled.limit(0)).toxic == b""


def test_sample_is_bounded_and_repeated_rows_count_once(spark):
    schema = "doc_id long, text string, toxic int"
    labelled = spark.createDataFrame(texts(900, 4) * 2, schema)
    labels = labelled.select("doc_id", "toxic").unionAll(spark.createDataFrame([(None, 1), (-5, 1), (3, None)], "doc_id long, toxic int"))
    model = fit_toxicity(labelled, labels, sample_size=200)
    rows = score_toxicity(spark.createDataFrame(texts(300, 5), schema), model).collect()
    assert sum((r.score >= 0.3) == (r.toxic == 1) for r in rows) >= 0.95 * len(rows)
