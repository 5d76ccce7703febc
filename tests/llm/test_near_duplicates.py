import itertools
import math
import random

import pytest

from deedframe.llm import near_duplicates
from deedframe.llm.near_duplicates import find_near_duplicates


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


def expected(texts, n):
    sets = [shingles(t, n) for t in texts]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        a, b = sets[i], sets[j]
        if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return {(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def varied(seed, families=12, members=14):
    """Families of texts, each member some random edits away from the first, and a passage that all share."""
    rng = random.Random(seed)
    texts = [None, "", " ", "one", "One", "two words", "two words again", "x " * 5000, "x " * 5000]
    common = [f"common{i}" for i in range(12)]
    for family in range(families):
        first = [f"w{rng.randrange(60)}" for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(members):
            words = list(first)
            for _ in range(rng.randrange(0, 1 + len(words) // 10)):
                words[rng.randrange(len(words))] = f"e{rng.randrange(1000)}"
            texts.append(" ".join(words + (common if family % 2 else [])))
    return texts


# Small blocks deal one group to several tasks.
@pytest.mark.parametrize("words,block", [(2, 4096), (5, 4096), (2, 5)])
def test_matches_all_pairs(spark, monkeypatch, words, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts = varied(words)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    rows = find_near_duplicates(docs.repartition(4), words=words).collect()
    assert {tuple(r) for r in rows} == expected(texts, words)


def test_no_step_holds_a_large_group(spark, monkeypatch):
    link_rows = near_duplicates._link_rows

    def limited(alike):
        link = link_rows(alike)

        def checked(rows):
            assert len(rows) <= 100, f"{len(rows)} members at once"
            return link(rows)

        return checked

    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    monkeypatch.setattr(near_duplicates, "_link_rows", limited)
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words, f"e{i}"]) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in find_near_duplicates(docs).collect()} == {0}


def test_the_sketch_filter_loses_less_than_one_link_in_a_million():
    size = near_duplicates.SKETCH
    least = math.ceil((0.8 - near_duplicates.SLACK) * size)
    assert sum(math.comb(size, k) * 0.8**k * 0.2 ** (size - k) for k in range(least)) < 1e-6


def test_no_documents(spark):
    assert find_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_grouped_texts_are_moved(spark, monkeypatch):
    moved = []
    find_links = near_duplicates._find_links

    def find(groups, values, link_rows):
        moved.append(values)
        return find_links(groups, values, link_rows)

    monkeypatch.setattr(near_duplicates, "_find_links", find)
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(30)]
    texts += [texts[3] + " more", texts[7] + " words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id for r in near_duplicates.find_near_duplicates(docs).collect() if r.kept}
    assert kept == set(range(30))
    assert {r.id for r in moved[-1].collect()} == {3, 7, 30, 31}
