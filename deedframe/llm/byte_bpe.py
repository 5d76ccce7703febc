"""Byte-level BPE over whole texts, without a regular expression.

Where one pre-token ends and the next begins depends on a few kinds of
character and on what came before. Each character is mapped to its kind by an
array lookup over the whole text, and each kind stands for a function on the
scanner's states. Composing functions is associative, and the few functions
that arise by composition form a closed table, so the state before every
character comes from a scan: blocks of the text are composed side by side, then
joined. A boundary is a property of state and kind.

The slices between boundaries feed a cache of merged pairs. Token byte lengths
are kept as offsets, so ids decode back to exactly the bytes they came from.
"""

from __future__ import annotations

import base64
import struct
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

# Kinds of character.
LETTER, NUMBER, OTHER, SPACE_RUN, SPACE_END, GLUE, QUOTE, SUFFIX, SUFFIX_END, TEXT_END = range(10)
# States: what the previous character left open.
NOTHING, WORD, DIGITS, SIGNS, SPACES, GLUED, SHORT, CLOSED = range(8)

# The endings that split off with their apostrophe: 's 't 'm 'd 're 've 'll.
SUFFIXES = ("s", "t", "m", "d", "re", "ve", "ll")


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a pre-token starts at this character."""
    if kind == QUOTE:
        # An apostrophe that continues signs or follows a glued space is an ordinary sign.
        return (SIGNS, state == NOTHING) if state in (SIGNS, GLUED) else (SHORT, True)
    if kind in (SUFFIX, SUFFIX_END) and state == SHORT:
        return (CLOSED if kind == SUFFIX_END else SHORT), False
    if kind in (LETTER, SUFFIX, SUFFIX_END):
        return WORD, state not in (WORD, GLUED)
    if kind == NUMBER:
        return DIGITS, state not in (DIGITS, GLUED)
    if kind == OTHER:
        return SIGNS, state not in (SIGNS, GLUED)
    if kind == SPACE_RUN:
        return SPACES, state != SPACES
    if kind == TEXT_END:
        return NOTHING, True
    return (GLUED if kind == GLUE else NOTHING), True


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The closure of the kinds' functions: composition, values, boundaries.

    The first functions are the kinds' own, the others arise by composing them.
    """
    states = range(8)
    known = [tuple(_step(s, k)[0] for s in states) for k in range(10)]
    index = {f: k for k, f in reversed(list(enumerate(known)))}
    at = 0
    while at < len(known):
        for g in range(10):
            f = tuple(known[g][s] for s in known[at])
            if f not in index:
                index[f] = len(known)
                known.append(f)
        at += 1
    compose = np.array([[index[tuple(g[s] for s in f)] for g in known] for f in known], np.uint8)
    starts = np.array([[_step(s, k)[1] for k in range(10)] for s in states])
    return compose, np.array(known, np.uint8), starts


@lru_cache(maxsize=1)
def _kind_of_codepoint() -> np.ndarray:
    """LETTER, NUMBER, SPACE_RUN or OTHER for every code point."""
    import regex

    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE_RUN)):
        for m in regex.finditer(pattern, every):
            low, high = ord(m[0][0]), ord(m[0][-1])
            kinds[low : high + 1] = kind
    kinds[0xD800:0xE000] = OTHER
    return kinds


def _kinds(points: np.ndarray) -> np.ndarray:
    kinds = _kind_of_codepoint()[points]
    space = kinds == SPACE_RUN
    # The last white space before something else stands alone, or opens the next pre-token if it is a blank.
    last = np.flatnonzero(space[:-1] & ~space[1:])
    kinds[last] = np.where(points[last] == 32, GLUE, SPACE_END)
    quotes = np.flatnonzero(points == 39)
    if len(quotes):
        padded = np.append(points, [0, 0])
        one, two = padded[quotes + 1], padded[np.minimum(quotes + 2, len(padded) - 1)]
        for suffix in SUFFIXES:
            hit = quotes[(one == ord(suffix[0])) & ((len(suffix) == 1) | (two == ord(suffix[-1])))]
            kinds[hit] = QUOTE
            kinds[hit + 1] = SUFFIX if len(suffix) == 2 else SUFFIX_END
            if len(suffix) == 2:
                kinds[hit + 2] = SUFFIX_END
    return kinds


def boundaries(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Indexes of the code points at which a pre-token starts.

    ``points`` holds texts in a row, each followed by one line feed at an index
    in ``ends``; that line feed starts a pre-token of its own.
    """
    compose, values, starts = _functions()
    kinds = _kinds(points)
    kinds[ends] = TEXT_END
    n = len(points)
    width = max(16, int(n**0.5))
    rows = -(-n // width)
    block = np.full(rows * width, TEXT_END, np.uint8)
    block[:n] = kinds
    block = np.ascontiguousarray(block.reshape(rows, width).T)
    for i in range(1, width):  # composes every block's prefixes, all blocks at once
        block[i] = compose[block[i - 1], block[i]]
    state, entry = NOTHING, np.empty(rows, np.uint8)
    for r, f in enumerate(block[-1].tolist()):
        entry[r] = state
        state = values[f, state]
    after = values[block, entry].T.reshape(-1)
    before = np.empty(n, np.uint8)
    before[0], before[1:] = NOTHING, after[: n - 1]
    return np.flatnonzero(starts[before, kinds])


def load_ranks(rank_file: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: str, limit: int = 400_000):
        import tiktoken

        self.ranks = load_ranks(rank_file)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        # One match is one whole pre-token: the library is left the merging of pairs.
        self.merge = tiktoken.Encoding("pairs", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary
        self.limit, self.known = limit, {}

    def _encode_piece(self, piece: str) -> bytes:
        merged = self.merge(piece)
        ids = struct.pack(f"<{len(merged)}I", *merged)
        if len(self.known) < self.limit and len(piece) < 100:
            self.known[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        joined = "".join([text + "\n" for text in texts])
        ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64) - 1
        cuts = boundaries(np.frombuffer(joined.encode("utf-32-le"), np.uint32), ends) if texts else ends
        known, first = self.known.get, 0
        for last in np.searchsorted(cuts, ends).tolist():
            own = cuts[first : last + 1].tolist()  # up to the line feed that ends the text
            pieces = [joined[a:b] for a, b in zip(own, own[1:], strict=False)]
            yield b"".join([known(p) or self._encode_piece(p) for p in pieces])
            first = last + 1

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, ids: bytes) -> np.ndarray:
        """Byte offset of each id in the decoded bytes."""
        lengths = [len(self.tokens[i]) for i in np.frombuffer(ids, "<u4").tolist()]
        return np.concatenate([[0], np.cumsum(lengths)])[: len(lengths)].astype(np.int64)


_CODERS: dict[str, ByteBpe] = {}


def _coder(rank_file: str) -> ByteBpe:
    """One coder per worker process, kept with its cache between tasks."""
    if rank_file not in _CODERS:
        _CODERS[rank_file] = ByteBpe(rank_file)
    return _CODERS[rank_file]


def _chunks(texts: pa.Array, most: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in lists of about ``most`` characters; null counts as empty."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py() or "")
        size += len(chunk[-1])
        if size >= most:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _append(df: DataFrame, source: str, target: str, convert: Callable[[pa.Array], Iterator[bytes]]) -> DataFrame:
    """Append the binary column ``target``, converted from ``source`` in Arrow batches."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(convert(batch.column(source)), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, target])

    return df.mapInArrow(apply, StructType([*df.schema.fields, StructField(target, BinaryType())]))


def encode_texts(df: DataFrame, rank_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Append the ids of each text, as little-endian unsigned 32-bit integers.

    A null or empty text has no ids (an empty value). Other columns pass
    through; a column already named ``ids_col`` is replaced. ``rank_file`` must
    be readable at that path on every worker.
    """

    def convert(texts: pa.Array) -> Iterator[bytes]:
        for chunk in _chunks(texts):
            yield from _coder(rank_file).encode(chunk)

    return _append(df.drop(ids_col), text_col, ids_col, convert)


def decode_ids(df: DataFrame, rank_file: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Append the bytes each row's ids stand for; null ids give empty bytes."""

    def convert(ids: pa.Array) -> Iterator[bytes]:
        decode = _coder(rank_file).decode
        return (decode(value.as_py() or b"") for value in ids)

    return _append(df.drop(bytes_col), ids_col, bytes_col, convert)
