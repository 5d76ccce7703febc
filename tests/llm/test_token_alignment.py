import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from deedframe.llm import token_alignment
from deedframe.llm.token_alignment import align_documents, score_links

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

# Made-up texts: scripts, runs of spaces, byte pieces, strings of special tokens, and characters a tokenizer changes.
TEXTS = [
    None, "", " ", "a", "The tokenization of anti-establishment words", "the  two   spaces ", "\n\nlines\t\ttabs \n x",
    "für Österreich, naïve café", "日本語の文章です。 中文", "తెలుగు లిపి", "emoji 👩‍👩‍👧 and \U0001f9ff", "<|endoftext|> <s> </s> <unk> <0x41>",
    "a ▁ b", " nbsp em", "x" * 3000, "word " * 2000, "The tokenization of anti-establishment words", "it's 12345.678 don't",
    "\x00\x01 control", "ﬁ ligature Å",
]


def expected(texts):
    """Alignments by comparing all token pairs, with the tokenizers' own libraries."""
    a_side = Tokenizer.from_file(BYTES)
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    code = {c: b for c, b in token_alignment._bytes_of_characters().items()}
    aligned = []
    for text in texts:
        if not text:
            aligned.append(None)
            continue
        a = a_side.encode(" " + text, add_special_tokens=False)
        sides = [[(i, bytes(code[c] for c in t)) for i, t in zip(a.ids, a.tokens, strict=True)], []]
        for i in b_side.encode(text):
            piece = b_side.id_to_piece(i)
            sides[1].append((i, bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()))
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            aligned.append(None)
            continue
        spans = []
        for side in sides:
            at, found = 0, []
            for i, token in side:
                found.append((at, at + len(token), i))
                at += len(token)
            spans.append(found)
        ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [[",".join(str(i) for _, e, i in side if low < e <= high) for side in spans] for low, high in zip([0, *ends], ends)]
        links, later = [], 0
        for start, end, i in spans[0]:
            while later < len(spans[1]) and spans[1][later][1] <= start:
                later += 1
            links += [(i, j) for low, high, j in spans[1][later : later + end - start] if low < end and start < high]
        aligned.append((len(spans[0]), len(spans[1]), groups, links))
    documents = Counter(pair for found in aligned if found for pair in set(found[3]))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    rows = []
    for i, found in enumerate(aligned):
        if found is None:
            rows.append((i, 0, 0, 0, 0, "", 0, 0))
            continue
        n_a, n_b, groups, links = found
        best = sum(documents[p] == most[p[0]] for p in links)
        text = ";".join("|".join(g) for g in groups)
        rows.append((i, n_a, n_b, len(groups), len(links), text, best, sum(documents[p] for p in links)))
    return rows


# Pair counts are joined by broadcast or by shuffle.
@pytest.mark.parametrize("most", [token_alignment.BROADCAST_PAIRS, 0])
def test_matches_all_pairs(spark, monkeypatch, most):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", most)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string")
    aligned = align_documents(docs.repartition(3), BYTES, PIECES).checkpoint()
    scored = score_links(aligned)
    assert scored.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert sorted(tuple(r) for r in scored.collect()) == expected(TEXTS)


def test_slices_and_forgotten_windows_change_nothing(monkeypatch):
    aligner = token_alignment._tokenizers(BYTES, PIECES)
    whole = [aligner.align(t)[:5] for t in TEXTS]
    monkeypatch.setattr(token_alignment, "SLICE", 3)
    monkeypatch.setattr(token_alignment, "KEPT", 2)
    assert [aligner.align(t)[:5] for t in TEXTS] == whole


def test_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string"
    assert score_links(align_documents(spark.createDataFrame([], schema), BYTES, PIECES)).isEmpty()
    twice = spark.createDataFrame([(1, "some words"), (1, "some words"), (None, "some words")], schema)
    rows = score_links(align_documents(twice, BYTES, PIECES).checkpoint()).collect()
    assert [r.count_sum for r in rows] == [6, 6, 6]
