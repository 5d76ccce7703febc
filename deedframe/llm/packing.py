"""Pack tokenised documents into fixed-size training sequences.

Each document is tokenised, closed with an end id, and cut into full windows;
only its last, shorter piece has to share a sequence with other documents.
Those pieces are placed best-fit decreasing: longest first, each into the open
window with the least room that still holds it. A segment tree over the
possible amounts of room finds that window in ``log2(capacity)`` steps.

Every task packs its own documents, so nothing is shuffled. Full windows leave
the task every few megabytes and the short pieces are packed in blocks, bounded in
number and in bytes, which bounds memory whatever the partition holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Bytes of ids that a task holds as full windows, and as short pieces waiting to be packed.
FULL_BYTES, SHORT_BYTES = 4 << 20, 24 << 20
_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
     ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


class RoomTree:
    """Open windows by the room they have left; finds the tightest fit."""

    def __init__(self, capacity: int):
        self.base = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.base)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        node = room + self.base
        while node:
            self.count[node] += 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return ``(room, window)`` with the least room >= need."""
        node = need + self.base
        if not self.count[node]:
            # Climb until a right-hand sibling holds a window, then go down its left edge.
            while node & 1 or not self.count[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.base:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.base
        while node:
            self.count[node] -= 1
            node >>= 1
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[tuple[int, int]], int]:
    """``(window, offset)`` of each piece, and the number of windows opened."""
    tree, placed, opened = RoomTree(capacity), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fit = tree.take(lengths[i])
        if fit is None:
            fit, opened = (capacity, opened), opened + 1
        room, window = fit
        placed[i] = (window, capacity - room)
        tree.add(room - lengths[i], window)
    return placed, opened


def _byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds:
    """Token ids of a text, from a tokenizer that drops white space.

    Such a tokenizer never joins characters across a space or line feed, so
    the ids of a text are those of its words in turn. Words recur, hence the
    cache of at most ``limit`` words, which then starts anew. Plain Latin words go
    straight to the vocabulary's merges, past the slower normalising and
    splitting steps, if that gives the same ids for ``PROBES``.
    """

    PROBES = ("Word", "the", "\u00c9t\u00e9", "\u00fcber", "unbelievably", "\u00f1", "ZZxQ")

    def __init__(self, tokenizer_file: str, limit: int = 150_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.limit, self.known, self.characters = limit, {"": b""}, _byte_characters()
        self.marks = {mark: self._whole(mark) for mark in ",."}
        self.direct = all(
            self._merged(word) + self.marks[mark] == self._whole(word + mark) for word in self.PROBES for mark in ",."
        )

    @staticmethod
    def _packed(ids: Iterable[int]) -> bytes:
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def _whole(self, text: str) -> bytes:
        return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _merged(self, word: str) -> bytes:
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.characters)
        return self._packed([token.id for token in self.tokenizer.model.tokenize(word)])

    def _encode(self, word: str) -> bytes:
        letters, mark = (word[:-1], self.marks[word[-1]]) if word[-1] in ",." else (word, b"")
        # U+0130 is the one letter here whose lower case is not a single letter.
        if self.direct and letters.isalpha() and max(letters) < "\u0250" and "\u0130" not in letters:
            ids = self._merged(letters) + mark
        else:
            ids = self._whole(word)
        if len(word) < 100:
            if len(self.known) > self.limit:
                self.known = {"": b""}
            self.known[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        return b"".join([self._encode(w) if (ids := self.known.get(w)) is None else ids for w in words])


_ENCODERS: dict[str, WordIds] = {}


def _word_ids(tokenizer_file: str) -> WordIds:
    """One encoder per worker process, kept with its cache between tasks."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = WordIds(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    block: int = 16_384,
) -> DataFrame:
    """One row per piece of a document, with its ids and its place.

    ``start`` counts the document's ids before the piece, ``ids`` holds the
    piece as little-endian unsigned 32-bit integers, ``offset`` is its place in
    sequence ``sequence_id``, where pieces follow each other without a gap. A
    null or empty text is packed as its end id alone; repeated rows are packed
    as often as they occur; other columns are ignored; an empty table gives no
    rows. ``tokenizer_file`` must be readable at that path on every worker and
    name a tokenizer that drops white space.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _word_ids(tokenizer_file), end_id.to_bytes(4, "little")
        next_sequence = TaskContext.get().partitionId() << 33
        size, full, short = 4 * capacity, [], []

        waiting = 0

        def table(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ARROW, strict=True)], schema=_ARROW
                )
            rows.clear()

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, waiting
            placed, opened = best_fit_decreasing([len(p[2]) // 4 for p in short], capacity)
            rows = [(*p, next_sequence + w, at) for p, (w, at) in zip(short, placed, strict=True)]
            next_sequence += opened
            short.clear()
            waiting = 0
            yield from table(rows)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                tokens = len(ids) // 4
                for at in range(0, len(ids), size):
                    piece = (doc_id, at // 4, ids[at : at + size], tokens)
                    if len(piece[2]) == size:
                        full.append((*piece, next_sequence, 0))
                        next_sequence += 1
                        if len(full) * size >= FULL_BYTES:
                            yield from table(full)
                    else:
                        short.append(piece)
                        waiting += len(piece[2])
                if len(short) >= block or waiting >= SHORT_BYTES:
                    yield from flush()
        yield from table(full)
        yield from flush()

    return docs.select(id_col, text_col).mapInArrow(pack, PIECES)
