"""Score texts by context mixing, with a model learned from the corpus itself.

A text is read token by token. Every frequent token (at most ``HEAD``) has a binary
code, short for the most frequent ones, and each bit of the code is predicted from
what stands before it: the kind of text (in practice a language or a genre) that the
text has looked like so far, and the token before. Each such context knows how
often the bit was set after it, hashed to a table of fixed size. Where nothing
is known after a token, the kind of text speaks for it. The predictions are combined in
the logistic domain, with weights learned over all texts. So the order of words counts.

All other tokens share one code, and a speller tells them apart byte by byte and bit
by bit. It mixes predictors of the same sort, which know the last one, two, three, four or
six bytes. The weights are chosen by a gate, learned online by gradient steps, and
the result is refined by an adaptive table of how often such a prediction came
true. As a rare token is spelled alike wherever it stands, it is spelled once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heapreplace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedframe.session import new_output_dir

HEAD = 200_000
ORDERS = (1, 2, 3, 4, 6)
SLOTS = 1 << 20
#: Gates: the number of predictors that lean to either side, by bit of the byte.
GATES = 8 * (len(ORDERS) + 1)
LEVELS = 24
CHUNK_BYTES = 1 << 20
#: Number of kinds of text.
EXPERTS = 6
#: Texts and frequent tokens from which the search for kinds of text starts; it goes on over all texts.
START_TEXTS, START_TOKENS = 4_000, 2_000
#: Tokens are hashed to this many slots to tell kinds apart.
KIND_SLOTS = 1 << 16
KIND_ROUNDS = 10
#: What the bits of a token's code are predicted from: the kind of text so far, and the last token.
READ = 2
#: Longest code, and tokens read at once; in a longer text contexts start anew after that many.
LONGEST, READ_TOKENS = 31, 1 << 16
#: Predictions are kept in this many steps for each unit, so that a table takes a byte a slot.
STEPS = np.float32(9)
#: Bytes of texts that are cut into tokens at once.
PART_BYTES = 8 << 20


def tokens_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space, then the end, an empty token."""
    return [*(text or "").encode().lower().split(), b""]


def _tokens_of_all(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The tokens of many texts, some texts at a time: the distinct tokens, the place of each token among them, and where texts start."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PART_BYTES)))
        trimmed = pc.ascii_lower(pc.ascii_trim_whitespace(texts[first:last]))
        # Split at white space, a text that ends with a blank has an empty last token: its end.
        closed = pc.if_else(pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " "))
        lists = pc.ascii_split_whitespace(closed)
        words = lists.flatten().dictionary_encode()
        starts = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        yield words.dictionary.cast(pa.binary()), words.indices.to_numpy(), starts
        first = last


def _pieces(content: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of ``content``, cut before each of ``starts``."""
    offsets = (np.append(starts, len(content)) * content.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(content))])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _slots(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens)).astype(np.uint16)


class Kinds:
    """Tells kinds of text apart by how much more often each has a token than all texts have.

    ``counts`` has a row of token counts by slot for each kind. Rare tokens say little.
    """

    def __init__(self, counts: np.ndarray):
        share = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + EXPERTS)
        lift = (counts + 100 * share) / (counts.sum(axis=0) + 100) / share
        self.logs = np.ascontiguousarray(np.log(lift).T, np.float32)

    def of(self, slots: np.ndarray) -> int:
        return int(self.logs[slots].sum(axis=0).argmax())

    def __call__(self, tokens: list[bytes]) -> int:
        return self.of(_slots(tokens))


def _first_kinds(texts: list[np.ndarray]) -> np.ndarray:
    """Counts by kind and slot over some texts, given as slots.

    A mixture of token distributions is fitted by expectation maximisation; of
    several starts the most probable one is kept.
    """

    def logs_of(counts: np.ndarray) -> np.ndarray:
        smoothed = counts + 0.01
        return np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T.astype(np.float32)

    met = np.zeros(KIND_SLOTS, np.int64)
    for text in texts:
        met[np.unique(text)] += 1
    frequent = np.argsort(-met, kind="stable")[:START_TOKENS]
    table = np.zeros((len(texts), len(frequent)), np.float32)
    for row, text in zip(table, texts, strict=True):
        row[:] = np.bincount(text, minlength=KIND_SLOTS)[frequent]
    best, kinds = -np.inf, np.zeros(len(texts), np.int64)
    rng = np.random.default_rng(0)
    for _ in range(8 if len(texts) >= EXPERTS else 0):
        logs = logs_of(table[rng.choice(len(texts), EXPERTS, replace=False)] + table.mean(axis=0))
        for _ in range(20):
            fit = table @ logs
            top = fit.max(axis=1, keepdims=True)
            weight = np.exp(fit - top)
            total = weight.sum(axis=1, keepdims=True)
            logs = logs_of((weight / total).T @ table)
        if (fitness := float((top + np.log(total)).sum())) > best:
            best, kinds = fitness, fit.argmax(axis=1)
    counts = np.zeros((EXPERTS, KIND_SLOTS))
    for kind, text in zip(kinds, texts, strict=True):
        counts[kind] += np.bincount(text, minlength=KIND_SLOTS)
    return counts


def fit_kinds(texts: DataFrame, folder: str) -> Kinds:
    """Kinds of text, fitted on all of ``texts`` (one column), of which equal ones count once.

    Every round deals all texts to the kinds that suit them best and counts the
    kinds' tokens anew, until hardly any text moves.
    """
    schema = pa.schema([("kind", pa.int64()), ("counts", pa.binary())])

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [_slots(tokens_of(text.as_py())).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["slots"])

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for kind, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                sums[kind] = sums.get(kind, 0) + np.frombuffer(zlib.decompress(counts.as_py()), np.int64)
        yield _batch([(kind, zlib.compress(counts.tobytes(), 1)) for kind, counts in sums.items()], schema)

    texts.mapInArrow(hashed, "slots binary").distinct().write.parquet(f"{folder}/slots")
    saved = texts.sparkSession.read.parquet(f"{folder}/slots")
    start = saved.orderBy(F.xxhash64("slots"), "slots").limit(START_TEXTS).collect()
    counts = _first_kinds([np.frombuffer(r.slots, np.uint16) for r in start])
    for _ in range(KIND_ROUNDS):
        kinds = Kinds(counts)

        def deal(batches: Iterable[pa.RecordBatch], kinds: Kinds = kinds) -> Iterator[pa.RecordBatch]:
            dealt = np.zeros((EXPERTS, KIND_SLOTS), np.int64)
            for batch in batches:
                groups: list[list[np.ndarray]] = [[] for _ in range(EXPERTS)]
                for text in batch.column(0):
                    slots = np.frombuffer(text.as_buffer(), np.uint16)
                    groups[kinds.of(slots)].append(slots)
                for kind, group in enumerate(groups):
                    if group:
                        dealt[kind] += np.bincount(np.concatenate(group), minlength=KIND_SLOTS)
            yield _batch([(kind, zlib.compress(row.tobytes(), 1)) for kind, row in enumerate(dealt) if row.any()], schema)

        parts = saved.mapInArrow(deal, "kind long, counts binary").repartition(EXPERTS, "kind")
        before, counts = counts, np.zeros((EXPERTS, KIND_SLOTS))
        for r in parts.mapInArrow(total, "kind long, counts binary").collect():
            counts[r.kind] = np.frombuffer(zlib.decompress(r.counts), np.int64)
        if np.abs(counts - before).sum() <= 0.005 * counts.sum():
            break
    return Kinds(counts)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of training tokens; tokens of other texts count zero."""
    for batch in batches:
        for learn in (True, False):
            for tokens, places, _ in _tokens_of_all(batch.column(0).filter(pc.equal(batch.column(1), learn))):
                yield pa.RecordBatch.from_arrays([tokens, pa.array(np.bincount(places) * learn)], names=["token", "n"])


class Spelling:
    """The bytes of many tokens, each closed by a blank, and their contexts."""

    def __init__(self, tokens: list[bytes]):
        self.text = np.frombuffer(b" ".join(tokens) + b" ", np.uint8)
        lengths = np.array([len(t) + 1 for t in tokens])
        self.starts = np.cumsum(lengths) - lengths
        place = np.arange(len(self.text)) - np.repeat(self.starts, lengths)
        context, self.contexts = np.zeros(len(self.text), np.uint32), []
        for back in range(1, max(ORDERS) + 1):
            before = np.zeros(len(self.text), np.uint32)
            before[back:] = self.text[:-back]
            context = (context + np.where(place >= back, before, 0).astype(np.uint32) + 1) * np.uint32(0x9E3779B1)
            context ^= context >> np.uint32(15)
            if back in ORDERS:
                self.contexts.append(context)

    def bits(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For each bit of a byte: its number, value, the bits before it, and its slot in each table."""
        for i in range(8):
            node = (self.text >> (8 - i)) | (1 << i)
            mixed = node.astype(np.uint32) * np.uint32(0x85EBCA6B)
            yield i, (self.text >> (7 - i)) & 1, node, [((c ^ mixed) * np.uint32(0xC2B2AE35)) >> np.uint32(12) for c in self.contexts]


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for batch in batches:
        for token in batch.column("token").to_pylist():
            chunk.append(token)
            size += len(token) + 1
            if size >= CHUNK_BYTES:
                yield chunk
                chunk, size = [], 0
    if chunk:
        yield chunk


TABLE = pa.schema([("part", pa.int64()), ("counts", pa.binary())])


def _count_bits(streams: Iterable[Spelling | Reading], contexts: int) -> Iterator[pa.RecordBatch]:
    """How often each slot was met with a clear and with a set bit, over all that a task reads."""
    counts = np.zeros((contexts, 2, SLOTS), np.uint32)
    for stream in streams:
        for _, bit, _, slots in stream.bits():
            for table, slot in zip(counts, slots, strict=True):
                np.add.at(table.reshape(-1), (slot + bit * np.uint32(SLOTS)).astype(np.intp), np.uint32(1))
    if counts.any():
        yield _batch([(i, zlib.compress(table.tobytes(), 1)) for i, table in enumerate(counts)], TABLE)


def _add_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the tables of each part, one at a time, capped to 16 bits in proportion."""
    part, total = None, None

    def result() -> pa.RecordBatch:
        scale = np.maximum(total.sum(axis=0) / 60_000, 1)
        return _batch([(part, zlib.compress((total / scale).astype(np.uint16).tobytes(), 1))], TABLE)

    for batch in batches:
        for key, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
            if key != part:
                if part is not None:
                    yield result()
                part, total = key, np.zeros((2, SLOTS), np.uint64)
            total += np.frombuffer(zlib.decompress(counts.as_py()), np.uint32).reshape(2, SLOTS)
    if part is not None:
        yield result()


def _sum_tables(partial: DataFrame, contexts: int) -> dict[int, bytes]:
    """The tables of :func:`_count_bits`, added up."""
    summed = partial.repartition(contexts, "part").sortWithinPartitions("part").mapInArrow(_add_counts, "part long, counts binary")
    return {r.part: bytes(r.counts) for r in summed.collect()}


def _stretched(tables: dict[int, bytes], contexts: int, without_own: bool) -> list[np.ndarray]:
    """The prediction in each slot of each table, in the logistic domain; 0 if the slot was never met."""
    stretched = []
    for i in range(contexts):
        zeros, ones = np.zeros((2, SLOTS), np.float32)
        if i in tables:
            zeros, ones = np.frombuffer(zlib.decompress(tables[i]), np.uint16).reshape(2, SLOTS).astype(np.float32)
        if without_own:  # first for tokens whose own bit is clear, then for those where it is set
            pairs = (np.maximum(zeros - 1, 0), ones), (zeros, np.maximum(ones - 1, 0))
        else:
            pairs = ((zeros, ones),)
        stretched.append(np.concatenate([np.log((k + np.float32(0.1)) / (z + np.float32(0.1))) for z, k in pairs]))
    return stretched


class Mixer:
    """Predictors' counts, gated weights and the refining table."""

    def __init__(self, tables: dict[int, bytes], weights: np.ndarray | None = None, refined: np.ndarray | None = None, without_own: bool = False):
        self.stretched = _stretched(tables, len(ORDERS), without_own)
        self.weights = np.full((GATES, len(ORDERS) + 1), 0.3, np.float32) if weights is None else weights.astype(np.float32)
        self.refined = refined

    def inputs(self, number: int, slots: list[np.ndarray], own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Stretched predictions and gates; ``own`` bits are those left out of the counts."""
        x = np.full((len(ORDERS) + 1, len(slots[0])), 0.3, np.float32)
        for row, table, slot in zip(x, self.stretched, slots, strict=False):
            row[:] = table[slot if own is None else slot + own * np.uint32(SLOTS)]
        return x, np.count_nonzero(x[:-1], axis=0) * 8 + number

    def mixed(self, x: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(np.einsum("ij,ji->i", self.weights[gate], x), -11.9, 11.9)

    @staticmethod
    def level(node: np.ndarray, z: np.ndarray) -> np.ndarray:
        """Cell of the refining table: the bits before, and the prediction."""
        return node.astype(np.int64) * LEVELS + (z + 12).astype(np.int64) * LEVELS // 24

    def log10_probability(self, tokens: list[bytes]) -> np.ndarray:
        """Of each token's bytes and its end."""
        spelling = Spelling(tokens)
        total = np.ones(len(spelling.text))
        for number, bit, node, slots in spelling.bits():
            x, gate = self.inputs(number, slots)
            z = self.mixed(x, gate)
            p = 1 / (1 + np.exp(-z))
            if self.refined is not None:
                p = (p + self.refined[self.level(node, z)]) / 2
            total *= np.where(bit == 1, p, 1 - p)
        return np.add.reduceat(np.log10(total), spelling.starts)


LEARNED = pa.schema([("cell", pa.int64()), ("value", pa.float64()), ("n", pa.float64())])


def _learn_weights(batches: Iterable[pa.RecordBatch], tables: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    """Online gradient steps over a task's tokens; each token's own bits are left out of the counts."""
    mixer = Mixer(tables, without_own=True)
    used, hits = np.zeros(GATES), np.zeros((2, 256 * LEVELS))
    for chunk in _chunks(batches):
        for number, bit, node, slots in Spelling(chunk).bits():
            for at in range(0, len(bit), 1 << 15):
                part = slice(at, at + (1 << 15))
                own = bit[part]
                x, gate = mixer.inputs(number, [s[part] for s in slots], own)
                z = mixer.mixed(x, gate)
                error = own - 1 / (1 + np.exp(-z))
                met = np.bincount(gate, minlength=GATES)
                step = np.stack([np.bincount(gate, error * row, GATES) for row in x], axis=1)
                mixer.weights += 0.02 * step / np.maximum(met, 64)[:, None]
                used += met
                cell = mixer.level(node[part], z)
                hits += [np.bincount(cell, own, 256 * LEVELS), np.bincount(cell, minlength=256 * LEVELS)]
    weights = [(g * (len(ORDERS) + 1) + i, w * used[g], used[g]) for g in range(GATES) for i, w in enumerate(mixer.weights[g])]
    yield _batch([row for row in weights if row[2]], LEARNED)
    yield _batch([(-1 - c, hits[0, c], hits[1, c]) for c in np.flatnonzero(hits[1]).tolist()], LEARNED)


def fit_speller(vocabulary: DataFrame) -> tuple[dict[int, bytes], np.ndarray, np.ndarray]:
    """Tables, weights and refining table, learned from all distinct tokens of ``vocabulary``."""
    tokens = vocabulary.select("token")
    partial = tokens.mapInArrow(lambda batches: _count_bits(map(Spelling, _chunks(batches)), len(ORDERS)), "part long, counts binary")
    tables = _sum_tables(partial, len(ORDERS))
    steps = tokens.mapInArrow(lambda batches: _learn_weights(batches, tables), "cell long, value double, n double")
    weights, refined = np.full((GATES, len(ORDERS) + 1), 0.3), np.full(256 * LEVELS, 0.5)
    middle = (np.arange(LEVELS) + 0.5) * 24 / LEVELS - 12
    refined = np.tile(1 / (1 + np.exp(-middle)), 256)
    for r in steps.groupBy("cell").agg(F.sum("value").alias("value"), F.sum("n").alias("n")).collect():
        if r.cell >= 0:
            weights.flat[r.cell] = r.value / r.n
        else:
            refined[-1 - r.cell] = (r.value + 20 * refined[-1 - r.cell]) / (r.n + 20)
    return tables, weights, refined


def _codes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A Huffman code of the tokens with these counts: its bits, from the highest of 32 on, and its length."""
    least = max(int(counts.sum()) >> 20, 1)  # keeps codes within LONGEST
    heap = [(max(n, least), i) for i, n in enumerate(counts.tolist())]
    heapify(heap)
    above = [0] * (2 * len(heap) - 1)
    for node in range(len(heap), len(above)):
        (n, i), (m, j) = heappop(heap), heap[0]
        above[i] = above[j] = node
        heapreplace(heap, (n + m, node))
    depth = [0] * len(above)
    for node in range(len(above) - 2, -1, -1):
        depth[node] = depth[above[node]] + 1
    lengths = np.array(depth[: len(counts)])
    order = np.argsort(lengths, kind="stable")
    room = np.uint64(1) << (32 - lengths[order]).astype(np.uint64)
    bits = np.empty(len(counts), np.uint32)
    bits[order] = (np.cumsum(room) - room).astype(np.uint32)
    return bits, lengths.astype(np.uint8)


class Vocabulary:
    """Codes of the frequent tokens, and what each says about the kind of text; number 0 stands for all other tokens."""

    def __init__(self, tokens: list[bytes], counts: list[int], others: int, kinds: Kinds):
        self.codes, self.lengths = _codes(np.array([others, *counts], np.int64))
        # Whole numbers, so that sums don't depend on what else is read.
        self.kinds = np.zeros((EXPERTS, len(tokens) + 1), np.int64)
        self.kinds[:, 1:] = np.rint(1000 * kinds.logs[_slots(tokens)].T)


class Reading:
    """The codes of running texts, given as token numbers, and the contexts of each token.

    Tokens are ordered by the length of their codes, longest first, so that those with a further bit come first.
    """

    def __init__(self, texts: list[np.ndarray], vocabulary: Vocabulary):
        numbers, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
        self.starts = np.cumsum(sizes) - sizes
        lengths = vocabulary.lengths[numbers]
        self.order = np.argsort(LONGEST - lengths, kind="stable")
        self.codes = vocabulary.codes[numbers[self.order]]
        self.longer = len(numbers) - np.cumsum(np.bincount(lengths, minlength=LONGEST + 1))

        best, kind = np.full(len(numbers), np.iinfo(np.int64).min), np.zeros(len(numbers), np.uint32)
        for k, signs in enumerate(vocabulary.kinds):
            own = signs[numbers]
            before = np.cumsum(own) - own
            before -= np.repeat(before[self.starts], sizes)
            better = before > best
            np.copyto(best, before, where=better)
            kind[better] = k
        last = np.append(0, numbers[:-1]).astype(np.uint32) + np.uint32(1)
        last[self.starts] = 0
        mixed = [(c[self.order] + np.uint32(1)) * np.uint32(0x9E3779B1) for c in (kind, last)]
        self.contexts = [c ^ (c >> np.uint32(15)) for c in mixed]

    def bits(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For each place in the codes: its number, the bits there, those before, and their slots in each table."""
        for i, n in enumerate(self.longer.tolist()):
            if not n:
                return
            upto = self.codes[:n] >> np.uint32(31 - i)
            node = (upto >> np.uint32(1)) | np.uint32(1 << i)
            within = i % 4
            if not within:  # four bits in a row have neighbouring slots, which are fast to reach
                mixed = node * np.uint32(0x85EBCA6B)
                near = [((c[:n] ^ mixed) * np.uint32(0xC2B2AE35)) >> np.uint32(16) << np.uint32(4) for c in self.contexts]
            place = node & np.uint32((1 << within) - 1) | np.uint32(1 << within)
            yield i, upto & np.uint32(1), node, [slot[:n] | place for slot in near]


def _readings(batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[Reading]:
    """Texts (the last column), several at a time."""
    texts, size = [], 0
    for batch in batches:
        for text in batch.column(batch.num_columns - 1):
            numbers = np.frombuffer(text.as_buffer(), np.int32)
            for at in range(0, len(numbers), READ_TOKENS):
                texts.append(numbers[at : at + READ_TOKENS])
                size += len(texts[-1])
                if size >= READ_TOKENS:
                    yield Reading(texts, vocabulary)
                    texts, size = [], 0
    if texts:
        yield Reading(texts, vocabulary)


class Reader:
    """Mixes the predictions of a :class:`Reading`'s contexts, with weights for each place in the codes."""

    def __init__(self, tables: dict[int, bytes], weights: np.ndarray | None = None, without_own: bool = False):
        self.stretched = [np.rint(STEPS * table).astype(np.int8) for table in _stretched(tables, READ, without_own)]
        self.weights = np.tile([0.7, 0.3, 0.0], (LONGEST, 1)) if weights is None else weights

    def inputs(self, slots: list[np.ndarray], own: np.ndarray | None = None) -> np.ndarray:
        x = np.ones((READ + 1, len(slots[0])), np.float32)
        for i, (table, slot) in enumerate(zip(self.stretched, slots, strict=True)):
            at = slot if own is None else slot + own * np.uint32(SLOTS)
            np.divide(table.take(at.astype(np.intp), mode="clip"), STEPS, out=x[i])
            if i:
                np.copyto(x[i], x[i - 1], where=x[i] == 0)
        return x

    def mixed(self, number: int, x: np.ndarray) -> np.ndarray:
        return np.clip(self.weights[number].astype(np.float32) @ x, -11.9, 11.9)

    def log10_probability(self, reading: Reading) -> np.ndarray:
        """Of each text."""
        total = np.ones(len(reading.codes))
        for number, bit, _, slots in reading.bits():
            z = self.mixed(number, self.inputs(slots))
            z *= np.float32(1) - np.float32(2) * bit.astype(np.float32)
            total[: len(z)] /= np.float32(1) + np.exp(z)
        ordered = np.empty(len(total))
        ordered[reading.order] = np.log10(total)
        return np.add.reduceat(ordered, reading.starts)


def _learn_to_read(readings: Iterable[Reading], tables: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    """Newton steps over a task's texts; each token's own bits are left out of the counts.

    Returned are the curvatures at each place in the codes and their products with
    the weights, whose sums over tasks give the weights of all texts.
    """
    reader = Reader(tables, without_own=True)
    curves = np.tile(np.eye(READ + 1), (LONGEST, 1, 1))
    for reading in readings:
        for number, bit, _, slots in reading.bits():
            x = reader.inputs(slots, bit)
            p = np.float32(1) / (np.float32(1) + np.exp(-reader.mixed(number, x)))
            curves[number] += (x * (p * (np.float32(1) - p))) @ x.T
            reader.weights[number] += np.linalg.solve(curves[number], x @ (bit.astype(np.float32) - p))
    found = np.concatenate([curves, (curves @ reader.weights[:, :, None])], axis=2).ravel()
    yield _batch([(i, v, 1.0) for i, v in enumerate(found.tolist())], LEARNED)


def fit_reader(texts: DataFrame, vocabulary: Vocabulary) -> tuple[dict[int, bytes], np.ndarray]:
    """Tables and weights, learned from all ``texts`` (token numbers in one column)."""
    partial = texts.mapInArrow(lambda batches: _count_bits(_readings(batches, vocabulary), READ), "part long, counts binary")
    tables = _sum_tables(partial, READ)
    steps = texts.mapInArrow(lambda batches: _learn_to_read(_readings(batches, vocabulary), tables), "cell long, value double, n double")
    found = np.tile(np.eye(READ + 1, READ + 2), (LONGEST, 1, 1))
    for r in steps.groupBy("cell").agg(F.sum("value").alias("value")).collect():
        found.flat[r.cell] = r.value
    return tables, np.linalg.solve(found[:, :, :-1], found[:, :, -1:])[:, :, 0]


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model learned from the rows where ``learn`` is true.

    One row per document: ``doc_id``; ``n_tokens`` and ``n_known`` (tokens that
    occur in the learned texts), both with the end that closes each text;
    ``train_tokens``; ``base_score``, the log10 probability under plain counts
    with 0.1 added; ``score``, the model's; ``bits_per_byte`` of the model. A null
    text is empty: just its end. Equal texts get equal scores. Ids must be unique
    and not null; other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "language-model")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    learn = F.coalesce(learn, F.lit(False)).alias("learn")
    rows = docs.select(F.coalesce(text_col, F.lit("")).alias("text"), learn)
    kinds = fit_kinds(rows.where("learn").select("text"), folder)
    counts = saved(rows.mapInArrow(_count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n")), "counts")
    known = counts.where("n > 0")
    total, distinct = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Tokens met once stand for those not met yet.
    head = known.where("n > 1").orderBy(F.desc("n"), "token").limit(HEAD).toArrow()
    tokens, often = head["token"].to_pylist(), head["n"].to_pylist()
    others = total - sum(often)
    vocabulary = Vocabulary(tokens, often, others, kinds)
    base = np.log10((np.array([0, *often]) + 0.1) / (total + 0.1 * (distinct + 1)))
    base[0] = 0
    shared = spark.sparkContext.broadcast(pa.array(tokens, pa.binary()))

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for batch in batches:
            first = 0
            for tokens, places, starts in _tokens_of_all(batch.column(1)):
                numbers = pc.fill_null(pc.index_in(tokens, value_set=frequent), -1).to_numpy() + np.int32(1)
                sizes = pc.binary_length(tokens).to_numpy().astype(np.int64) + 1
                own = numbers[places]
                at = np.flatnonzero(own == 0)
                n_tokens = np.diff(starts, append=len(places))
                rare = tokens.take(pa.array(places[at]))
                before = np.searchsorted(at, np.append(starts, len(places))).astype(np.int32)
                columns = [
                    *(column.slice(first, len(starts)) for column in (batch.column(0), batch.column(2))),
                    np.add.reduceat(sizes[places], starts),
                    n_tokens.astype(np.int64),
                    n_tokens - np.diff(before),
                    np.add.reduceat(base[own], starts),
                    pa.ListArray.from_arrays(pa.array(before), rare),
                    _pieces(own, starts),
                ]
                names = ["doc_id", "learn", "n_bytes", "n_tokens", "n_known", "base", "rare", "numbers"]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)
                first += len(starts)

    columns = "doc_id long, learn boolean, n_bytes long, n_tokens long, n_known long, base double, rare array<binary>, numbers binary"
    texts = saved(docs.select(F.col(id_col).cast("long"), text_col, learn).mapInArrow(number, columns), "texts")
    reader = fit_reader(texts.where("learn").select("numbers"), vocabulary)
    speller = fit_speller(known)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Reader(*reader)
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            sizes = [-(-len(text.as_buffer()) // (4 * READ_TOKENS)) for text in batch["numbers"]]
            parts = [mixer.log10_probability(reading) for reading in _readings([batch], vocabulary)]
            if parts:
                np.add.at(scores, np.repeat(np.arange(len(sizes)), sizes), np.concatenate(parts))
            yield batch.drop_columns(["numbers"]).append_column("score", pa.array(scores))

    def spell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer(*speller)
        for batch in batches:
            if batch.num_rows:
                n = np.array(batch["n"].to_pylist(), np.float64)
                spelt = 10.0 ** np.maximum(mixer.log10_probability(batch["token"].to_pylist()), -290)
                score = np.log10((spelt + n / others) / 2 if others else spelt)
                plain = np.log10((n + 0.1) / (total + 0.1 * (distinct + 1)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(plain), pa.array(score)], names=["token", "n", "base", "score"])

    sums = ["n_bytes", "n_tokens", "n_known", "base", "score"]
    columns = "doc_id long, n_bytes long, n_tokens long, n_known long, base double, rare array<binary>, score double"
    parts = saved(texts.drop("learn").mapInArrow(read, columns), "read")
    spelt = saved(counts.select("token", "n").mapInArrow(spell, "token binary, n long, base double, score double"), "spelt")
    rare = (
        parts.select("doc_id", F.explode("rare").alias("token"))
        .join(spelt, "token")
        .select("doc_id", F.lit(0).alias("n_bytes"), F.lit(0).alias("n_tokens"), (F.col("n") > 0).cast("long").alias("n_known"), "base", "score")
    )
    whole = parts.select("doc_id", *sums).unionByName(rare).groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in sums))
    return whole.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
        (-F.col("score") / np.log10(2).item() / F.col("n_bytes")).alias("bits_per_byte"),
    )
