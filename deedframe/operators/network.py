"""Connected components of a two-sided graph, by randomised contraction.

The graph is a table of edges between items (such as deeds) and members
(such as parties). Members are numbered, and every item becomes a star: pairs of
its smallest member with each other one. In every round each member is replaced
by the neighbour that comes first in a random order, itself included, and pairs
that became equal are dropped. A round removes a constant share of the members
that still have neighbours, whatever the shape of the graph, so all rounds
together cost about as much as the first few. When no pair is left, the
replacements are followed from the last round back to the first.

The random order is that of ``xxhash64``. For a single number this hash is
one-to-one, so the hashes themselves serve as the next round's numbers. Each
round's tables are written and read again, so that joins are planned by their true
sizes, which shrink from round to round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedframe.session import new_output_dir


def connected_components(edges: DataFrame, item: str, member: str) -> DataFrame:
    """``member, component`` for every member of ``edges``.

    ``component`` is the smallest member key reachable through shared items.
    Edges without an item or a member are left out.
    """
    folder = new_output_dir(edges.sparkSession, "components")
    links = _stored(edges.select(F.col(item).alias("_i"), F.col(member).alias("_m")).dropna().distinct(), f"{folder}/links")
    members = _stored(links.select("_m").distinct().withColumn("_v", F.monotonically_increasing_id()), f"{folder}/members")
    centre = F.min("_v").over(Window.partitionBy("_i"))
    stars = links.join(members, "_m").select("_v", centre.alias("_c"))
    pairs = stars.where("_v <> _c").select(F.col("_c").alias("_a"), F.col("_v").alias("_b")).distinct()
    roots = _follow(_contract(pairs, folder))
    if roots is None:
        return members.select(F.col("_m").alias(member), F.col("_m").alias("component"))
    # Numbers of different rounds may meet by chance, so a root is known by its round as well.
    grouped = members.join(roots, members["_v"] == roots["_a"], "left").select(
        "_m", F.coalesce("_round", F.lit(-1)).alias("_round"), F.coalesce("_root", "_v").alias("_root")
    )
    grouped = _stored(grouped, f"{folder}/grouped")
    smallest = grouped.groupBy("_round", "_root").agg(F.min("_m").alias("component"))
    return _stored(grouped.join(smallest, ["_round", "_root"]).select(F.col("_m").alias(member), "component"), f"{folder}/components")


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _contract(pairs: DataFrame, folder: str) -> list[DataFrame]:
    """Each round's replacements ``_a, _root``, until no pair is left."""
    rounds = []
    while not (pairs := _stored(pairs, f"{folder}/pairs-{len(rounds)}")).isEmpty():
        both = pairs.unionByName(pairs.select(F.col("_b").alias("_a"), F.col("_a").alias("_b")))
        first = both.groupBy("_a").agg(F.min(F.xxhash64("_b")).alias("_n"))
        chosen = first.select("_a", F.least("_n", F.xxhash64("_a")).alias("_root"))
        chosen = _stored(chosen, f"{folder}/chosen-{len(rounds)}")
        rounds.append(chosen)
        left = chosen.withColumnRenamed("_root", "_x")
        right = chosen.select(F.col("_a").alias("_b"), F.col("_root").alias("_y"))
        moved = pairs.join(left, "_a").join(right, "_b").where("_x <> _y")
        pairs = moved.select(F.least("_x", "_y").alias("_a"), F.greatest("_x", "_y").alias("_b")).distinct()
    return rounds


def _follow(rounds: list[DataFrame]) -> DataFrame | None:
    """``_a, _root, _round``: where the first round's members end, and in which round."""
    ends = None
    for number, chosen in reversed(list(enumerate(rounds))):
        own = chosen.withColumn("_round", F.lit(number))
        if ends is not None:
            later = ends.select(F.col("_a").alias("_root"), F.col("_root").alias("_last"), F.col("_round").alias("_later"))
            own = own.join(later, "_root", "left").select(
                "_a", F.coalesce("_last", "_root").alias("_root"), F.coalesce("_later", "_round").alias("_round")
            )
        ends = own
    return ends
