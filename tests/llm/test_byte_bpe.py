import os
import random

import numpy as np
import tiktoken

from deedframe.llm.byte_bpe import ByteBpe, decode_ids, encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ["'", "s", "re", "ve", "ll", " ", "  ", "\n", "\t", "a", "1", "!", "\u00e9", "\u00a0", "\u3000", "\u65e5", "\U0001f600", "\x1c", "\x85"]


def test_ids_equal_those_of_the_pattern():
    coder = ByteBpe(FILE)
    expected = tiktoken.Encoding("expected", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["", " ", "'s", " 's", "!'s", "''s", "'sam", "a  b \n", "=" * 3000, "x" + " " * 3000]
    texts += ["".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(4000)]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected.encode_ordinary(text), repr(text)
        assert coder.decode(ids) == text.encode()


def test_offsets_point_at_each_tokens_bytes():
    coder = ByteBpe(FILE)
    text = "Offsets, na\u00efve \u65e5\u672c"
    (ids,) = coder.encode([text])
    tokens = [coder.tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]
    for at, token in zip(coder.offsets(ids).tolist(), tokens, strict=True):
        assert text.encode()[at : at + len(token)] == token


def test_tables_round_trip(spark):
    rows = [(1, "a b", 7), (2, None, 8), (3, "", 9), (3, "", 9), (4, "long text " * 20_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    back = decode_ids(encode_texts(docs, FILE), FILE).collect()
    assert sorted((r.doc_id, bytes(r.decoded).decode()) for r in back) == sorted((i, t or "") for i, t, _ in rows)
    assert encode_texts(docs.limit(0), FILE).count() == 0
