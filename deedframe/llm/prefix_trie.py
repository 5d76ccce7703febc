"""A trie of conversation beginnings, with totals over every subtree.

Conversations that start with the same turns share work when a model reads them,
and the trie says how much. A node is a distinct beginning; it is named by a
digest that running sums give for every turn, so finding the nodes is one
grouping, whatever the number of conversations in a node.

Totals over subtrees are found by time-forward processing. Nodes are sorted
deepest level first, and each one sends its totals to its parent through a
priority queue, from which the parent takes them when its turn comes. The trie is
cut into shards for this: a shard is a subtree that at most ``shard_size``
conversations pass through, so one very common first turn is spread over many
shards. The few nodes above the shards receive the sums of the shard roots and
are passed through a queue of their own.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedframe.session import ensure_checkpoint_dir

#: Names the root, the beginning without turns.
ROOT = hashlib.md5(b"0 0 0 0 0").digest()
#: Conversation ids are hashed in groups of this many neighbouring numbers.
IDS = 4096
TOTALS = "key binary, parent binary, shard binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
ARROW = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}


class SpillingQueue:
    """A priority queue that holds at most ``limit`` items in memory.

    Further items go to sorted runs in the task's own scratch files, as Spark's
    sorts do; no other task reads them, and a task that is run again makes its own.
    """

    def __init__(self, limit: int = 200_000) -> None:
        self.limit = limit
        self.held: list[tuple] = []
        self.runs: list[tuple] = []
        self.spilled = 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.held, item)
        if len(self.held) > self.limit:
            self._spill()

    def _spill(self) -> None:
        run = tempfile.TemporaryFile()
        for item in sorted(self.held):
            pickle.dump(item, run)
        run.seek(0)
        self.held = []
        self.spilled += 1
        heapq.heappush(self.runs, (pickle.load(run), self.spilled, run))

    def take(self, address: tuple) -> Iterator[tuple]:
        """Remove and return all items that begin with ``address``, which must come first in the queue."""
        size = len(address)
        while self.held and self.held[0][:size] == address:
            yield heapq.heappop(self.held)
        while self.runs and self.runs[0][0][:size] == address:
            item, number, run = self.runs[0]
            try:
                heapq.heapreplace(self.runs, (pickle.load(run), number, run))
            except EOFError:
                heapq.heappop(self.runs)
                run.close()
            yield item


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, ARROW[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[n for n, _ in fields]
    )


def _pass_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of nodes that arrive shard by shard, deepest level first."""
    queue = SpillingQueue()
    for batch in batches:
        rows = []
        for key, parent, shard, conv, depth, convs, children, leaves, saved in zip(
            *(c.to_pylist() for c in batch.columns), strict=True
        ):
            for *_, more_leaves, more_saved in queue.take((-depth, key)):
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves if children else 1
            rows.append((key, parent, shard, conv, depth, convs, children, leaves, saved))
            if key != shard:
                # The conversation tells messages apart that are otherwise equal.
                queue.push((1 - depth, parent, conv, leaves, saved))
        yield _table(rows, TOTALS)


def _id_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of its comma-separated ids, which arrive in order and in parts."""
    current, digest = None, None
    for batch in batches:
        rows = []
        for key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if key != current:
                if digest:
                    rows.append((current, digest.hexdigest()))
                current, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield _table(rows, "key binary, ends_sha256 string")
    if digest:
        yield _table([(current, digest.hexdigest())], "key binary, ends_sha256 string")


def _name(depth: Column, sums: list[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(" ", depth.cast("string"), *(s.cast("string") for s in sums)).cast("binary")))


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: turns numbered from 1, by ``turn`` (null first), then role and text."""
    filled = turns.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return filled.withColumn("position", F.row_number().over(order).cast("long")).select("conv_id", "position", "role", "text")


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row per turn, naming the beginning that ends with it and the one before."""
    parts = []
    for seed in (1, 2):
        mixed = F.xxhash64(F.lit(seed), "position", "role", "text")
        parts += [mixed.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(mixed, 32)]
    hashed = number_turns(turns).select(
        "conv_id", "position", F.char_length("text").alias("chars"), *(p.alias(f"h{i}") for i, p in enumerate(parts))
    )
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    summed = hashed.withColumns({f"s{i}": F.sum(f"h{i}").over(so_far) for i in range(len(parts))})
    sums = [F.col(f"s{i}") for i in range(len(parts))]
    before = [F.col(f"s{i}") - F.col(f"h{i}") for i in range(len(parts))]
    return summed.select(
        "conv_id",
        F.col("position").alias("depth"),
        _name(F.col("position"), sums).alias("key"),
        _name(F.col("position") - 1, before).alias("parent"),
        F.col("chars").cast("long").alias("chars"),
    )


def _ends(steps: DataFrame, everyone: DataFrame) -> DataFrame:
    """``key, ends_sha256`` for every beginning that is a whole conversation."""
    last = steps.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    whole = everyone.join(last, "conv_id", "left").select("conv_id", F.coalesce("key", F.lit(ROOT)).alias("key"))
    parts = whole.groupBy("key", F.floor(F.col("conv_id") / IDS).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ordered = parts.repartition("key").sortWithinPartitions("key", "part").select("key", "ids")
    return ordered.mapInArrow(_id_digests, "key binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_size: int = 4096) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns
    are ordered by ``turn`` (null first), ties by role and text; null roles and
    texts count as empty, and rows without ``conv_id`` are left out.
    ``conversations`` may list further ids, of conversations without turns. The
    root is the beginning without turns; without any conversation the result is
    empty.

    Columns: ``conv_id`` (the smallest id in the node), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens`` (both over the subtree; a node saves the
    length of its last text once for every conversation but the first),
    ``ends_sha256`` (of the ids of the conversations that end here, ascending,
    joined by commas).
    """
    ensure_checkpoint_dir(turns.sparkSession)
    steps = _beginnings(turns).checkpoint()
    everyone = steps.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.where("conv_id is not null").select("conv_id"))
    everyone = everyone.distinct()
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    nodes = steps.groupBy("key", "parent", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")
    )
    root = root.select(
        F.lit(ROOT).alias("key"), F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("depth"), F.lit(0).alias("chars"), "conv_id", "n_convs"
    )
    nodes = nodes.unionByName(root).checkpoint()
    above = (F.col("n_convs") > shard_size) | (F.col("depth") == 0)
    saved = (F.col("n_convs") - 1) * F.col("chars")

    # A conversation enters its shard one turn below the last beginning that is too common for a shard.
    common = nodes.where(above).select("key")
    cuts = steps.join(common, "key").groupBy("conv_id").agg(F.max("depth").alias("cut"))
    entries = steps.join(cuts, "conv_id", "left").where(F.col("depth") == F.coalesce("cut", F.lit(0)) + 1)
    zero = F.lit(0).cast("long")
    sharded = (
        nodes.where(~above)
        .join(entries.select("conv_id", F.col("key").alias("shard")), "conv_id")
        .select("key", "parent", "shard", "conv_id", F.col("depth").cast("long"), "n_convs", zero.alias("children"), zero.alias("leaves"), saved.alias("saved"))
        .repartition("shard")
        .sortWithinPartitions("shard", F.desc("depth"), "key")
    )
    inside = sharded.mapInArrow(_pass_up, TOTALS).checkpoint()
    received = (
        inside.where("key = shard")
        .groupBy(F.col("parent").alias("key"))
        .agg(F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    )
    top = (
        nodes.where(above)
        .join(received, "key", "left")
        .select(
            "key",
            "parent",
            F.lit(ROOT).alias("shard"),
            "conv_id",
            F.col("depth").cast("long"),
            "n_convs",
            F.coalesce("children", zero),
            F.coalesce("leaves", zero),
            saved + F.coalesce("saved", zero),
        )
        .repartition("shard")
        .sortWithinPartitions(F.desc("depth"), "key")
    )
    totals = inside.unionByName(top.mapInArrow(_pass_up, TOTALS))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        totals.join(parents, "parent", "left")
        .join(_ends(steps, everyone), "key", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
