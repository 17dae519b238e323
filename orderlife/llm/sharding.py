"""Shards of nearly equal size that hold similar documents: a k-d tree over their metadata.

All documents start in one node. A node that must fill several shards is split along the metadata dimension in which it is
widest, at the point that divides its bytes in the proportion of the shards on either side. That weighted median
comes from histograms: each pass sums the bytes in equal slices, and the next looks only inside the slice that holds the
median. The driver sees one row for each node, never slices or documents.

Documents of equal metadata are told apart by a hash of their id, so a value that a large share of all documents has in common
can be split as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from math import ceil, inf, nextafter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlife.llm.shared import stored, text_of

DIMENSIONS = ("n_chars", "source", "lang")
SLICES = 1_024
TOLERANCE = 1e-4
"""A median is good enough if the slice that holds it has at most this share of a shard's bytes."""
MOST_PASSES = 6
PIECE_ROWS = 10_000


def _table(values: Sequence[float], kind: str) -> Column:
    """A constant array, in one expression however long it is."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")


@dataclass
class Tree:
    """A k-d tree as one list per attribute; node 0 is the root."""

    shards: list[int]
    """Shards that each node must fill."""
    first: list[int] = field(default_factory=lambda: [0])
    """Number of each node's first shard."""
    below: list[int] = field(default_factory=lambda: [0])
    """Child for positions below the cut, 0 for a leaf; the other child comes next."""
    dimension: list[int] = field(default_factory=lambda: [0])
    cut: list[float] = field(default_factory=lambda: [0.0])
    depth: int = 0

    def leaf_of(self, at: Column) -> Column:
        """Leaf into which a row with the positions ``at`` falls."""
        below, dimension, cut = _table(self.below, "int"), _table(self.dimension, "int"), _table(self.cut, "double")

        def descend(node: Column, _: Column) -> Column:
            child = F.get(below, node)
            above = (F.get(at, F.get(dimension, node)) >= F.get(cut, node)).cast("int")
            return F.when(child > 0, child + above).otherwise(node)

        return F.aggregate(F.array_repeat(F.lit(0), self.depth), F.lit(0), descend)

    def shard_of(self, at: Column) -> Column:
        """Shard of a row, once every leaf is one shard."""
        return F.get(_table(self.first, "int"), self.leaf_of(at))

    def open_leaves(self) -> list[int]:
        """Leaves that still stand for several shards."""
        return [i for i, child in enumerate(self.below) if not child and self.shards[i] > 1]

    def split(self, cuts: dict[int, tuple[int, float]]) -> None:
        """Split leaves in two, each at its (dimension, cut)."""
        for node, (dimension, cut) in cuts.items():
            left = self.shards[node] // 2
            self.below[node], self.dimension[node], self.cut[node] = len(self.below), dimension, cut
            self.shards += [left, self.shards[node] - left]
            self.first += [self.first[node], self.first[node] + left]
            self.below += [0, 0]
            self.dimension += [0, 0]
            self.cut += [0.0, 0.0]
        self.depth += 1


class Search(NamedTuple):
    """Where a node's median lies: from ``low`` to ``high``, both positions of documents, with ``below`` bytes before ``low``."""

    dimension: int
    low: float
    high: float
    below: int
    wanted: float


def _position(docs: DataFrame, column: str, tie: Column) -> Column:
    """A column as a number, plus a fraction that tells equal values apart; nulls come first."""
    if isinstance(docs.schema[column].dataType, T.NumericType):
        number = F.nanvl(docs[column].cast("double"), F.lit(-1.0))
        number = F.greatest(F.lit(-1e12), F.least(F.lit(1e12), number))
    else:
        number = (F.crc32(docs[column].cast("string").cast("binary")) % 65_536).cast("double")
    return F.coalesce(number, F.lit(-1.0)) + tie


def _median_slices(points: DataFrame, tree: Tree, searches: dict[int, Search]) -> DataFrame:
    """The slice that holds each node's median: (node, size, low, high, before), with the bytes between the search's start and the slice."""
    each = [searches.get(node, Search(-1, 0.0, 0.0, 0, 0.0)) for node in range(len(tree.below))]

    def of_node(values: list[float], kind: str = "double") -> Column:
        return F.get(_table(values, kind), F.col("node"))

    low, high = of_node([s.low for s in each]), of_node([s.high for s in each])
    missing = of_node([float(s.wanted - s.below) for s in each])
    place = F.floor((F.col("position") - low) / F.nullif(high - low, F.lit(0.0)) * SLICES)
    so_far = Window.partitionBy("node").orderBy("slice")
    return (
        points.select("size", "at", tree.leaf_of(F.col("at")).alias("node"))
        .select("size", "node", F.get("at", of_node([s.dimension for s in each], "int")).alias("position"))
        .where(F.col("position").between(low, high))
        .groupBy("node", F.coalesce(F.least(place, F.lit(SLICES - 1)), F.lit(0)).alias("slice"))
        .agg(F.sum("size").alias("size"), F.min("position").alias("low"), F.max("position").alias("high"))
        .withColumn("before", F.sum("size").over(so_far) - F.col("size"))
        .where((F.col("before") < missing) & (F.col("before") + F.col("size") >= missing) | (missing <= 0) & (F.col("before") == 0))
    )


def _medians(points: DataFrame, tree: Tree, searches: dict[int, Search], enough: float) -> dict[int, tuple[int, float]]:
    """Narrow all searches together, one histogram a pass."""
    done: dict[int, tuple[int, float]] = {}
    for last in [False] * (MOST_PASSES - 1) + [True]:
        for row in _median_slices(points, tree, searches).collect():
            s = searches.pop(row["node"])
            below = s.below + row["before"]
            if last or row["size"] <= enough or row["low"] == row["high"]:
                nearer = s.wanted - below > row["size"] / 2
                done[row["node"]] = (s.dimension, nextafter(row["high"], inf) if nearer else row["low"])
            else:
                searches[row["node"]] = Search(s.dimension, row["low"], row["high"], below, s.wanted)
        if not searches:
            break
    return done


def grow_tree(points: DataFrame, dimensions: int, shards: int) -> Tree:
    """Split ``points`` (size and ``at``, an array with a position in each dimension) until every leaf is one shard."""
    tree, ranges = Tree([shards]), None
    bounds = [f(F.get("at", F.lit(d))).alias(f"{name}_{d}") for d in range(dimensions) for name, f in (("min", F.min), ("max", F.max))]
    while leaves := tree.open_leaves():
        found = points.groupBy(tree.leaf_of(F.col("at")).alias("node")).agg(F.sum("size").alias("size"), *bounds).collect()
        rows = {r["node"]: r for r in found}
        spans = {node: [r[f"max_{d}"] - r[f"min_{d}"] for d in range(dimensions)] for node, r in rows.items()}
        ranges = ranges or [max((s[d] for s in spans.values()), default=0) or 1 for d in range(dimensions)]
        searches = {}
        for leaf in leaves:
            if (row := rows.get(leaf)) is not None:
                widest = max(range(dimensions), key=lambda d: spans[leaf][d] / ranges[d])
                wanted = row["size"] * (tree.shards[leaf] // 2) / tree.shards[leaf]
                searches[leaf] = Search(widest, row[f"min_{widest}"], row[f"max_{widest}"], 0, wanted)
        cuts = {leaf: (0, 0.0) for leaf in leaves if leaf not in searches}
        total = sum(r["size"] for r in found)
        tree.split(cuts | (_medians(points, tree, searches, TOLERANCE * total / shards) if searches else {}))
    return tree


def shard(
    docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30, doc_id: str = "doc_id", text: str = "text",
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Return one row per document: (doc_id, size, text_crc32, shard, slot).

    ``size`` is the text's UTF-8 bytes and 8 more for its length; a null text counts as empty. Without ``shards``
    there are as many as ``target_bytes`` each require. Slots number a shard's documents from 0 without gaps, in the order of a
    hash of their ids. Nulls in a dimension are a value like any other. Repeated rows have the same place and stay
    together. An empty table gives no rows.
    """
    body = F.coalesce(text_of(docs, text), F.lit("")).cast("binary")
    tie = F.pmod(F.xxhash64(docs[doc_id], F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    points = stored(
        docs.select(
            docs[doc_id].alias("doc_id"),
            (F.octet_length(body) + 8).cast("long").alias("size"),
            F.crc32(body).alias("text_crc32"),
            F.array(*[_position(docs, d, tie) for d in dimensions]).alias("at"),
        )
    )
    count, total = points.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    tree = grow_tree(points, len(dimensions), shards or max(1, ceil(total / target_bytes)))

    # Numbering a whole shard at once would need it in one task; pieces are numbered alone and then moved up.
    pieces = F.lit(count // PIECE_ROWS + 1)
    placed = points.select("doc_id", "size", "text_crc32", tree.shard_of(F.col("at")).alias("shard"), F.pmod(F.xxhash64("doc_id"), pieces).alias("piece"))
    earlier = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "piece").agg(F.count("*").alias("rows")).select(
        "shard", "piece", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")
    )
    inside = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32")) - 1
    return placed.withColumn("inside", inside).join(starts, ["shard", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("inside")).alias("slot")
    )
