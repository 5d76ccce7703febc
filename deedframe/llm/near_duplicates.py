"""Near-duplicate documents by bottom-k sketches.

A document is the set of its word shingles. One hash function orders all
shingles, and the ``SKETCH`` smallest hashes of a set are its sketch. The steps:

1. Documents with equal sets form a class; only its first document goes on.
2. Two similar sets share many sketch values, at least ``_least_shared`` of
   them up to a probability of about one in a million. So each class is listed only
   under its rarest values, just as many as it takes for any such pair to meet
   in one list. Values that occur in very many documents are passed over
   because every document also has rarer ones.
3. Within a list, unions of sketches estimate the similarity, and classes that
   are roughly alike are linked. These links form groups that no true link leaves.
4. Each group's texts come together once and links are confirmed on full sets.

Groups are never expanded into all pairs. A search starts at one document,
compares it with all others not yet reached, and goes on from those it reaches:
it finds every connection and emits one link per document. A list or group of
more than ``BLOCK`` members is dealt over several tasks. Some members of each part
found there link the parts, and only what is still apart is compared with every
block. No step holds more than two blocks at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedframe.operators.network import connected_components
from deedframe.session import ensure_checkpoint_dir, new_output_dir

SKETCH = 32
BLOCK = 4096
#: Members, at most, through which a part of a large group meets the other parts.
ENVOYS = 16
#: Sketches estimate similarity to about 0.07. This far below a threshold of 0.8, less than one link in a million is lost.
SLACK = 0.4
#: Ids of grouped documents are sent to where the texts are read up to this many (about 20 bytes each).
BROADCAST_IDS = 4_000_000

SETS = "id long, n long, low long, high long, sketch array<long>"
_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])


class Shingles:
    """Hashes of a text's distinct word shingles; word hashes are cached."""

    def __init__(self, words: int, limit: int = 500_000):
        from xxhash import xxh3_64_intdigest

        self.words, self.limit, self.digest = words, limit, xxh3_64_intdigest
        self.known: dict[bytes, int] = {}

    def _hash(self, word: bytes) -> int:
        value = self.digest(word)
        if len(self.known) < self.limit:
            self.known[word] = value
        return value

    def __call__(self, text: str) -> np.ndarray:
        """Sorted 64-bit hashes, none for a text without words.

        A text with fewer words than a shingle is one shingle.
        """
        tokens = text.encode().lower().split()
        known = self.known.get
        hashes = np.array([known(w) or self._hash(w) for w in tokens], np.uint64)
        if not len(hashes):
            return hashes
        width = min(self.words, len(hashes))
        mixed = np.full(len(hashes) - width + 1, width, np.uint64)
        for i in range(width):
            mixed = (mixed ^ hashes[i : len(hashes) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _describe(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size, digest and sketch of each text's set."""
    shingles = Shingles(words)
    for batch in batches:
        rows = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            values = shingles(text.as_py() or "")
            # Two sums over differently mixed hashes tell sets apart with 128 bits.
            mixed = (values ^ (values >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            sums = np.array([values.sum(dtype=np.uint64), mixed.sum(dtype=np.uint64)]).view(np.int64).tolist()
            rows.append((key, len(values), *sums, values[:SKETCH].view(np.int64)))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
        made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(made, names=["id", "n", "low", "high", "sketch"])


def spanning_links(size: int, alike: Callable[[int, np.ndarray], np.ndarray], fresh: int = 0) -> Iterator[tuple[int, int]]:
    """Links that connect whatever ``alike`` connects, at most one per member.

    ``alike(i, others)`` tells which of ``others`` are linked with member ``i``.
    If ``fresh`` is given, only links with one of the first ``fresh`` members count.
    """
    rest = np.arange(size)
    while len(rest) > 1 and not (fresh and rest[0] >= fresh):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            others = rest if not fresh or i < fresh else rest[rest < fresh]
            if not len(others):
                continue
            found = others[alike(i, others)]
            if len(found):
                yield from ((i, int(j)) for j in found)
                reached.extend(found.tolist())
                rest = rest[~np.isin(rest, found, assume_unique=True)]


def _sketches_alike(members: list[list[int]], least: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """Similarity estimated from the bottom-k sketch of each union."""
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    table = np.full((len(members), SKETCH), top)
    for row, sketch in zip(table, members, strict=True):
        row[: len(sketch)] = np.array(sketch, np.int64).view(np.uint64)

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        own, rows = table[i], table[others]
        own = own[own != top]
        at = np.minimum(np.searchsorted(own, rows), len(own) - 1)
        shared = (own[at] == rows) & (rows != top)
        union = np.sort(np.hstack([np.where(shared, top, rows), np.broadcast_to(own, (len(others), len(own)))]), axis=1)
        # The union's sketch is its SKETCH smallest values; those in both sets count.
        limit = union[:, min(SKETCH, union.shape[1]) - 1]
        in_union = np.minimum((union != top).sum(axis=1), SKETCH)
        both = (shared & (rows <= limit[:, None])).sum(axis=1)
        return both >= least * in_union

    return alike


def _sets_alike(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Similarity of full sets: 100 * shared >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    values, where = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, where = values[order], where[order]

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        own = sets[i]
        first, last = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        lengths = last - first
        at = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        shared = np.bincount(where[at], minlength=len(sets))[others]
        return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)

    return alike


def _link_groups(batches: Iterable[pa.RecordBatch], link) -> Iterator[pa.RecordBatch]:
    """Apply ``link`` to each run of rows with equal first columns (``key, block``)."""
    key, rows = None, []

    def made(links: list[tuple[int, int]]) -> pa.RecordBatch:
        columns = list(zip(*links, strict=True)) or [[], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_LINK)

    for batch in batches:
        links: list[tuple[int, int]] = []
        for k, block, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (k, block) != key:
                links.extend(link(rows))
                key, rows = (k, block), []
            rows.append(row)
        yield made(links)
    yield made(link(rows))


def _find_links(groups: DataFrame, values: DataFrame, link_rows) -> DataFrame:
    """Links within each group of ``groups`` (``key, id``), as a saved table.

    ``values`` has by ``id`` what is compared. Groups of more than ``BLOCK`` rows
    are dealt to blocks. The parts found in the blocks then meet through some
    members of each, named by their part. Whatever is still apart from a group's
    largest part is compared with all others, two blocks at a time.
    """
    spark = groups.sparkSession
    folder = new_output_dir(spark, "near-duplicate-links")

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def run(rows: DataFrame, name: str) -> DataFrame:
        members = values.join(rows, "id").select("key", "block", "fresh", "part", *(c for c in values.columns if c != "id"))
        ordered = members.repartition("key", "block").sortWithinPartitions("key", "block", F.desc("fresh"), "part")
        return saved(ordered.mapInArrow(lambda batches: _link_groups(batches, link_rows), "a long, b long"), name)

    def place(blocks: Column, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), blocks)

    sizes = groups.groupBy("key").agg(F.count("*").alias("_size")).where("_size > 1")
    sized = groups.join(sizes, "key")
    blocks, old = F.ceil(F.col("_size") / BLOCK), F.lit(False).alias("fresh")
    links = run(sized.select("key", "id", place(blocks, 0).alias("block"), old, F.col("id").alias("part")), "within-blocks")
    if sizes.where(F.col("_size") > BLOCK).isEmpty():
        return links

    parts = _components(links).withColumnRenamed("component", "part")
    large = sized.where(F.col("_size") > BLOCK).select("key", "id").join(parts, "id", "left")
    split = saved(large.select("key", "id", F.coalesce("part", "id").alias("part")), "parts")
    some = split.groupBy("key", "part", place(F.lit(ENVOYS), 1)).agg(F.min("id").alias("id"))
    met = F.broadcast(some.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("_blocks")))
    envoys = saved(some.join(met, "key").select("key", "id", place(F.col("_blocks"), 2).alias("block"), old, "part"), "envoys")
    between = run(envoys, "between-parts")

    joined = _components(between).withColumnRenamed("id", "part")
    split = split.join(joined, "part", "left").select("key", "id", F.coalesce("component", "part").alias("part"))
    largest = split.groupBy("key", "part").count().groupBy("key").agg(
        F.max_by("part", "count").alias("_largest"),
        F.ceil(F.max("count") / BLOCK).alias("_old"),
        F.ceil((F.sum("count") - F.max("count")) / BLOCK).alias("_new"),
    )
    apart = split.join(F.broadcast(largest.where("_new > 0")), "key").withColumn("fresh", F.col("part") != F.col("_largest"))
    # Blocks of what is apart come first; each of them meets every other block.
    own, count = F.col("_own"), F.col("_new") + F.col("_old")
    others = F.filter(F.sequence(F.lit(0).cast("long"), count - 1), lambda o: (o != own) & (F.least(o, own) < F.col("_new")))
    pairs = (
        apart.withColumn("_own", F.when(F.col("fresh"), place(F.col("_new"), 3)).otherwise(F.col("_new") + place(F.col("_old"), 3)))
        .withColumn("_other", F.explode(others))
        .select("key", "id", (F.least("_own", "_other") * count + F.greatest("_own", "_other")).alias("block"), "fresh", "part")
    )
    return links.unionByName(between).unionByName(run(saved(pairs, "pairs"), "between-blocks"))


def _link_rows(alike) -> Callable[[list[list]], Iterator[tuple[int, int]]]:
    """Links of one group's rows (``fresh, id, ...``); ``alike`` is made from the rows."""

    def link(rows: list[list]) -> Iterator[tuple[int, int]]:
        if len(rows) < 2:
            return
        fresh = sum(row[0] for row in rows)
        for i, j in spanning_links(len(rows), alike(rows), fresh):
            if rows[i][1] != rows[j][1]:
                yield rows[i][1], rows[j][1]

    return link


def _components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id connected with each linked id."""
    ends = links.select(F.struct("a", "b").alias("link"), F.explode(F.array("a", "b")).alias("id"))
    return connected_components(ends.select(F.xxhash64("link").alias("link"), "id"), "link", "id")


def _least_shared(n, percent: int):
    """Sketch values that a set of ``n`` shares at least with any set it is linked with.

    With ``SKETCH`` values and similarity 0.8, 25.6 are shared on average and
    fewer than 15 about once in 300,000 links.
    """
    expected = percent / 100 * F.least(n, F.lit(SKETCH))
    return F.greatest(F.lit(1), F.floor(0.6 * expected)).cast("int")


def find_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Texts are lower-cased (A-Z) and split at ASCII white space. Two documents
    are linked if their sets of ``words``-word shingles have at least
    ``percent`` hundredths in common; ``component_id`` is the smallest id
    reachable over links and ``kept`` marks that document. Null, empty and
    blank texts have no shingles and are linked with nothing. Ids must be unique
    and not null; other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_output_dir(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts.mapInArrow(lambda batches: _describe(batches, words), SETS).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    same = ["n", "low", "high"]
    classes = sets.where("n > 0").groupBy(*same).agg(F.min("id").alias("first"))
    firsts = sets.join(classes.select(F.col("first").alias("id")), "id", "left_semi").select("id", "n", "sketch")
    lists = _lists(firsts, percent)
    least = percent / 100 - SLACK
    rough = _find_links(lists, firsts.select("id", "sketch"), _link_rows(lambda rows: _sketches_alike([r[2] for r in rows], least)))

    groups = _components(rough).select("id", F.col("component").alias("key"))
    # Most texts are in no group; they are left out before any text is shuffled.
    grouped = F.broadcast(groups.select("id")) if groups.count() <= BROADCAST_IDS else groups.select("id")
    exact = _find_links(
        groups,
        texts.join(grouped, "id", "left_semi"),
        _link_rows(lambda rows: _sets_alike(list(map(Shingles(words), (r[2] for r in rows))), percent)),
    )
    joined = _components(exact).withColumnRenamed("id", "first")
    by_class = classes.join(joined, "first", "left").select(*same, F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "id")
    return sets.join(by_class, same, "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def _lists(firsts: DataFrame, percent: int) -> DataFrame:
    """``key, id``: each class under its rarest sketch values, where it can meet another."""
    values = firsts.select("id", "n", F.explode("sketch").alias("key"))
    shared = values.groupBy("key").agg(F.count("*").alias("often")).where("often > 1")
    met = values.join(shared, "key").groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("often", "key"))).alias("keys"))
    size, least = F.least("n", F.lit(SKETCH)), _least_shared(F.col("n"), percent)
    # Values of one document come first in this order, so they use up places without making lists.
    places = (size - least + 1 - (size - F.size("keys"))).cast("int")
    return met.where(places > 0).select("id", F.explode(F.slice("keys", F.lit(1), places)).alias("met")).select("met.key", "id")
