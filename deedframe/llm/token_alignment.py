"""Which tokens of one tokenizer cover the same text as those of another.

Each document is tokenised whole by a byte-level BPE (A) and by a sentencepiece
model (B). Where tokens of both end at one byte and the next token of both starts
with a space, the document is cut into windows; most windows are single words, so
the alignment of a window is kept under its token ids and found again rather than
computed. Within a window, tokens whose bytes overlap are linked, and ends that
both sides share close a group.

How often an id pair is linked is counted over the corpus by Spark, once per
document, and then read back for every link.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The split pattern of the byte-level vocabulary, as its tokenizer applies it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "a_ids array<int>, b_ids array<int>, times array<int>"
)
#: Characters tokenised at once; neither tokenizer merges across a single space, so longer texts are cut there.
SLICE = 1 << 17
#: Windows that a worker keeps before it starts anew.
KEPT = 100_000
#: Bytes of results that a worker gathers before it hands them on.
FLUSH = 2 << 20
#: Pair counts are broadcast up to this many (about 50 bytes each) and joined by shuffle beyond it.
BROADCAST_PAIRS = 4_000_000

_CUT = re.compile(r"(?<=\S) (?=\S)")


def _bytes_of_characters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write bytes as."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteLevel:
    """A byte-level BPE read from a ``tokenizers`` file."""

    def __init__(self, file: str) -> None:
        import tiktoken

        with open(file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocabulary, merges = model["vocab"], model["merges"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        if any(a > b for a, b in pairwise(merged)):
            raise ValueError(f"{file}: ids don't follow the order of merges")
        code = _bytes_of_characters()
        ranks = {bytes(code[c] for c in token): n for token, n in vocabulary.items() if all(c in code for c in token)}
        self.tokens = {n: token for token, n in ranks.items()}
        self.encode = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy


class Pieces:
    """A sentencepiece model with byte pieces; it puts a space before each text itself."""

    def __init__(self, file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=file)
        self.tokens = {}
        for n in range(model.get_piece_size()):
            piece = model.id_to_piece(n)
            self.tokens[n] = bytes([int(piece[1:-1], 16)]) if model.is_byte(n) else piece.replace("▁", " ").encode()
        self.encode = lambda text: model.encode(text[1:])


@lru_cache(maxsize=1)
def _tokenizers(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(ByteLevel(byte_file), Pieces(piece_file))


def _slices(text: str) -> Iterator[str]:
    """``text`` in parts that start with a space, as it does itself."""
    start = 0
    while len(text) - start > SLICE and (cut := _CUT.search(text, start + SLICE)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class Windows:
    """Alignments of windows, numbered and found again by the token ids of both sides.

    A window is given as its ids on side A, then those on side B with ``OTHER`` added.
    """

    OTHER = 1 << 31

    def __init__(self, tokens: list[dict[int, bytes]], sizes: list[np.ndarray]) -> None:
        self.tokens, self.sizes = tokens, sizes
        # Ids in decimal, padded with zero bytes, the last of which leaves room for a separator.
        self.digits = [np.arange(len(s)).astype("S8").view(np.uint64) for s in sizes]
        self.written = [np.char.str_len(np.arange(len(s)).astype("S8")) + 1 for s in sizes]
        self.clear()

    def clear(self) -> None:
        # A new window gets the next number when it is looked up.
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.texts: list[bytes] = []
        self.unequal: set[int] = set()
        self.groups, self.pairs, self.ends = array("q"), array("q"), array("q", [0])

    def find(self, keys: list[bytes]) -> list[int] | None:
        """The numbers of windows, new ones being aligned together; None if the text of a window differs between the sides."""
        if len(self.texts) > KEPT or len(self.pairs) > 8 * KEPT:
            self.clear()
        found = list(map(self.numbers.__getitem__, keys))
        if new := len(self.numbers) - len(self.texts):
            self._add(list(islice(reversed(self.numbers), new))[::-1])
        return None if self.unequal and not self.unequal.isdisjoint(found) else found

    def _add(self, keys: list[bytes]) -> None:
        """Align windows end to end, as if they were one text."""
        every = np.frombuffer(b"".join(keys), np.uint32)
        other = every >= self.OTHER
        ids = [every[~other], every[other] - np.uint32(self.OTHER)]
        ends = [np.cumsum(sizes[side]) for sizes, side in zip(self.sizes, ids, strict=True)]
        stops = np.cumsum([len(key) // 4 for key in keys])
        closed = ends[1][np.cumsum(other)[stops - 1] - 1]  # where each window ends in the text

        a, b = (b"".join(map(table.__getitem__, side.tolist())) for table, side in zip(self.tokens, ids, strict=True))
        if a != b:
            bounds = pairwise([0, *closed.tolist()])
            self.unequal.update(len(self.texts) + n for n, (i, j) in enumerate(bounds) if a[i:j] != b[i:j])

        # Between two neighbouring ends lies one token of each side: a link.
        end = np.zeros((2, closed[-1] + 1), bool)
        end[0, ends[0]] = end[1, ends[1]] = True
        places, shared = np.flatnonzero(end[0] | end[1]), np.flatnonzero(end[0] & end[1])
        first, second = (side[np.searchsorted(e, places)].astype(np.int64) for side, e in zip(ids, ends, strict=True))
        self.pairs.frombytes((first << 32 | second).tobytes())
        self.ends.frombytes((self.ends[-1] + 1 + np.searchsorted(places, closed)).tobytes())

        self.groups.frombytes(np.diff(np.searchsorted(shared, closed) + 1, prepend=0).tobytes())

        # Written out, the tokens of a group on side A stand before those on side B.
        group = [np.searchsorted(shared, e) for e in ends]
        order = _interleaved(*group)
        written, lengths = np.empty(len(every), np.uint64), np.empty(len(every), np.int64)
        for n, (side, place, mark) in enumerate(zip(ids, order, (b"|", b";"), strict=True)):
            separators = np.array([b"\0" * 7 + b",", b"\0" * 7 + mark], "S8").view(np.uint64)
            written[place] = self.digits[n][side] | separators[(ends[n] == shared[group[n]]).view(np.int8)]
            lengths[place] = self.written[n][side]
        text = written.tobytes().translate(None, b"\0")
        lengths = np.cumsum(lengths)[stops - 1].tolist()
        self.texts += [text[i : j - 1] for i, j in pairwise([0, *lengths])]

    def links(self, numbers: list[int]) -> tuple[np.ndarray, np.ndarray, int]:
        """The id pairs linked in these windows, how often each is, and the number of groups."""
        windows, times = np.unique(np.array(numbers), return_counts=True)
        ends, pairs = np.frombuffer(self.ends, np.int64), np.frombuffer(self.pairs, np.int64)
        start, size = ends[windows], ends[windows + 1] - ends[windows]
        place = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        return pairs[place], np.repeat(times, size), int(np.frombuffer(self.groups, np.int64)[windows] @ times)


def _interleaved(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places for two sides in one list, given their ascending group numbers: group by group, the first side before the second."""
    before = np.append(0, np.cumsum(np.bincount(second)))[first]
    upto = np.cumsum(np.bincount(first))[second]
    return np.arange(len(first)) + before, np.arange(len(second)) + upto


class Aligner:
    """Aligns the tokens of two tokenizers, each with ``encode`` and a table ``tokens`` of their bytes."""

    def __init__(self, a: ByteLevel, b: Pieces) -> None:
        self.sides = (a, b)
        self.sizes = [self._table(side.tokens, len) for side in self.sides]
        self.marked = [self._table(side.tokens, lambda t: t.startswith(b" ")).astype(bool) for side in self.sides]
        self.windows = Windows([a.tokens, b.tokens], self.sizes)

    @staticmethod
    def _table(tokens: dict[int, bytes], value: Callable[[bytes], int]) -> np.ndarray:
        table = np.zeros(max(tokens) + 1, np.int64)
        for n, token in tokens.items():
            table[n] = value(token)
        return table

    def _windows(self, ids: list[np.ndarray], size: int) -> list[bytes] | None:
        """The ids between shared ends that a space follows on both sides; None if a side has another length than the text."""
        ends = [np.cumsum(sizes[side]) for sizes, side in zip(self.sizes, ids, strict=True)]
        if ends[0][-1] != size or ends[1][-1] != size:
            return None
        cut = np.zeros((2, size + 1), bool)
        for side, marked, end, row in zip(ids, self.marked, ends, cut, strict=True):
            row[end[:-1][marked[side[1:]]]] = True
        passed = np.cumsum(cut[0] & cut[1])
        # The end of the token before tells how many cuts a token has behind it.
        window = [np.append(0, passed[end[:-1]]) for end in ends]
        every = np.empty(len(ids[0]) + len(ids[1]), np.uint32)
        places = _interleaved(*window)
        every[places[0]] = ids[0]
        every[places[1]] = ids[1] + np.uint32(Windows.OTHER)
        content = every.tobytes()
        stops = (np.cumsum(np.bincount(window[0]) + np.bincount(window[1])) * 4).tolist()
        return [content[i:j] for i, j in pairwise([0, *stops])]

    def align(self, text: str | None) -> tuple:
        """Token, group and link counts of a text, its groups, and how often each id pair is linked."""
        nothing = (0, 0, 0, 0, b"", [], [], [])
        if not text:
            return nothing
        n_a = n_b = n_groups = 0
        groups, pairs, times = [], [], []
        for part in _slices(" " + text):
            ids = [np.asarray(side.encode(part), np.uint32) for side in self.sides]
            keys = self._windows(ids, len(part.encode()))
            numbers = keys and self.windows.find(keys)
            if not numbers:
                return nothing
            linked, often, closed = self.windows.links(numbers)
            n_a, n_b, n_groups = n_a + len(ids[0]), n_b + len(ids[1]), n_groups + closed
            groups += map(self.windows.texts.__getitem__, numbers)
            pairs.append(linked)
            times.append(often)
        found, place = np.unique(np.concatenate(pairs), return_inverse=True)
        often = np.bincount(place, np.concatenate(times)).astype(np.int64)
        return n_a, n_b, n_groups, int(often.sum()), b";".join(groups), found >> 32, found & 0xFFFFFFFF, often


def align_documents(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of every text in ``docs`` (``doc_id, text``).

    ``byte_file`` is a byte-level BPE of the ``tokenizers`` library, ``piece_file`` a
    sentencepiece model. Special tokens are read as plain text. Columns: ``doc_id``,
    the numbers of tokens, groups and links, ``groups`` (ids as
    ``a1,a2|b1;a3|b2,b3``), and ``a_ids, b_ids, times``: how often each id pair is
    linked. Null and empty texts have no tokens, nor have texts that a tokenizer
    doesn't give back byte for byte. Repeated rows and ids are kept apart; other
    columns are ignored.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _tokenizers(byte_file, piece_file)
        kinds = [pa.int64()] * 5 + [pa.string()] + [pa.list_(pa.int32())] * 3
        names = [f.split()[0] for f in ALIGNED.split(", ")]
        rows, held = [], 0

        def table() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                rows.append((doc.as_py(), *aligner.align(text.as_py())))
                held += len(rows[-1][5])
                if held > FLUSH:
                    yield table()
                    rows, held = [], 0
        yield table()

    return docs.select("doc_id", "text").mapInArrow(apply, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a_id, b_id, documents, best`` for every linked id pair.

    ``best`` marks the pairs that no other pair of the same A id exceeds. A window
    holds the partners of one id, at most the other vocabulary.
    """
    pairs = aligned.select(F.explode(F.arrays_zip("a_ids", "b_ids")).alias("p")).select(F.col("p.a_ids").alias("a_id"), F.col("p.b_ids").alias("b_id"))
    counts = pairs.groupBy("a_id", "b_id").agg(F.count(F.lit(1)).alias("documents"))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its id pairs, with ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is ``best`` in :func:`link_counts`,
    ``count_sum`` adds up the documents of every link's pair. ``aligned`` is read
    twice, so it should be a stored table. The counts are broadcast if they are few,
    else the pairs are shuffled to them.
    """
    counts = link_counts(aligned).checkpoint()
    counts = F.broadcast(counts) if counts.count() <= BROADCAST_PAIRS else counts
    rows = aligned.withColumn("row", F.monotonically_increasing_id())
    links = rows.select("row", F.explode(F.arrays_zip("a_ids", "b_ids", "times")).alias("p"))
    links = links.select("row", F.col("p.a_ids").alias("a_id"), F.col("p.b_ids").alias("b_id"), F.col("p.times").cast("long").alias("times"))
    sums = (
        links.join(counts, ["a_id", "b_id"])
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    )
    found = rows.drop("a_ids", "b_ids", "times").join(sums, "row", "left").drop("row")
    return found.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_best", "count_sum")})
