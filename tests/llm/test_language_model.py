import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedframe.llm import language_model
from deedframe.llm.language_model import fit_kinds, score_texts, tokens_of
from deedframe.session import new_output_dir


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(1)
    syllables = [["ba", "ko", "ri", "tu"], ["xen", "yol", "zim", "wek"]]
    texts = [" ".join("".join(rng.choice(syllables[i % 2], rng.integers(1, 5))) for _ in range(60)) for i in range(300)]
    texts += [None, "", " \n", "The\tTHE the", "the É", "Z" * 50_000, texts[0]]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    rows = {r.doc_id: r for r in score_texts(docs.repartition(4), F.col("doc_id") % 10 != 0).collect()}
    return texts, rows


def test_plain_counts(scored):
    texts, rows = scored
    counts = Counter(t for i, text in enumerate(texts) if i % 10 for t in tokens_of(text))
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        tokens = tokens_of(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert rows[i].base_score == pytest.approx(base)
        assert (rows[i].n_tokens, rows[i].train_tokens) == (len(tokens), total)
        assert rows[i].n_known == sum(counts[t] > 0 for t in tokens)


def test_the_model_beats_plain_counts_on_held_out_texts(scored):
    _, rows = scored
    held_out = [rows[i] for i in range(0, 300, 10)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert all(-math.inf < r.score < 0 for r in rows.values())
    assert rows[0].score == pytest.approx(rows[306].score)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert all(r.score < 0 for r in score_texts(docs, F.lit(False)).collect())
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_kinds_are_fitted_on_all_texts_and_copies_count_once(spark, monkeypatch):
    monkeypatch.setattr(language_model, "START_TEXTS", 12)
    rng = np.random.default_rng(2)
    languages = [[f"{start}{i}" for i in range(80)] for start in "ab"]
    texts = [" ".join(rng.choice(languages[i % 2], 40)) for i in range(400)]
    rows = spark.createDataFrame([(t,) for t in texts + texts[:1] * 1000], "text string")
    kinds = fit_kinds(rows, new_output_dir(spark, "kinds-test"))
    found = [{kinds(tokens_of(t)) for t in texts[i::2]} for i in range(2)]
    assert found[0].isdisjoint(found[1])
    # Words that the first twelve texts may lack are told apart as well.
    assert all(kinds([a.encode()] * 5) != kinds([b.encode()] * 5) for a, b in zip(*languages, strict=True))


def test_the_order_of_words_counts(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(40)]
    # Made-up texts in which each word is followed by one of two others.
    texts = []
    for _ in range(300):
        at, text = int(rng.integers(40)), []
        for _ in range(60):
            text.append(words[at])
            at = (3 * at + int(rng.integers(2))) % 40
        texts.append(text)
    held_out = texts[::10]
    shuffled = [list(rng.permutation(t)) for t in held_out]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts + shuffled)]
    learn = (F.col("doc_id") % 10 != 0) & (F.col("doc_id") < 300)
    scores = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), learn).collect()}
    for i in range(len(held_out)):
        ordered, mixed = scores[10 * i], scores[300 + i]
        assert ordered.base_score == pytest.approx(mixed.base_score)
        assert ordered.score > mixed.score + 10
