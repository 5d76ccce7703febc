import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from deedframe.llm.packing import WordIds, best_fit_decreasing, pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_best_fit_takes_the_tightest_open_window():
    placed, opened = best_fit_decreasing([6, 3, 5, 4, 2], 10)
    assert opened == 2
    assert placed == [(0, 0), (1, 5), (1, 0), (0, 6), (1, 8)]


def test_best_fit_matches_a_plain_search():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 64, 500).tolist()
    placed, opened = best_fit_decreasing(lengths, 64)
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms[rooms.index(min(fits))] -= length
        else:
            rooms.append(64 - length)
    assert opened == len(rooms)
    used = np.zeros((opened, 64), int)
    for (window, at), length in zip(placed, lengths, strict=True):
        used[window, at : at + length] += 1
    assert used.max() == 1


def test_memory_follows_bytes_not_the_partition(spark):
    """Long texts leave in tables of a few megabytes; small limits change no ids."""
    docs = spark.createDataFrame([(i, "word " * 9000) for i in range(40)], "doc_id long, text string").coalesce(1)
    pieces = pack_documents(docs, FILE)
    batches = pieces.mapInArrow(lambda bs: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in bs), "n long")
    assert max(r.n for r in batches.collect()) < 8 << 20
    total = pieces.selectExpr("sum(octet_length(ids) / 4)", "count(distinct doc_id)").first()
    assert tuple(total) == (40 * 9001, 40)


def test_word_ids_equal_whole_text_ids():
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    encode = WordIds(FILE, limit=3)
    for text in ["", " ", "It's THE end, I\u2019m  sure.\n\tOK?", "\u0130stanbul \u00c9t\u00e9, ma\u00f1ana. 1,234", "<|endoftext|> a<b"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("block", [2, 16_384])
def test_every_id_lies_in_one_piece(spark, block):
    texts = ["short text", None, "", "word " * 50, "same", "same", "long, " * 400]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, ids string, start int")
    rows = pack_documents(docs, FILE, capacity=64, block=block).collect()
    encode = WordIds(FILE)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = b"".join(bytes(r.ids) for r in own)
        assert ids == encode(text or "") + (1).to_bytes(4, "little")
        assert [r.start for r in own] == [64 * k for k in range(len(own))]
        assert {r.doc_tokens for r in own} == {len(ids) // 4}
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, len(r.ids) // 4) for r in rows if r.sequence_id == sequence)
        ends = [0, *np.cumsum([n for _, n in own]).tolist()]
        assert [at for at, _ in own] == ends[:-1] and ends[-1] <= 64


def test_empty_table_gives_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
