"""Exact tiles of a global order without sorting.

To split rows into tiles, only the rows at which a new tile begins must be known: any other row is compared with them. Each of
these cuts is searched by histograms. One pass counts rows in a few thousand equally wide bins of a value; the bin
that holds the wanted position is divided again, until it is a single value. Rows of equal value are then told apart by their
id in the same way. All cuts of all orders share the passes, and only bin counts reach the driver.

Rows may carry a weight: a row standing for ``w`` rows of a larger table occupies ``w`` positions, and a tile can begin inside it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 4_096


class Cut(NamedTuple):
    """The row at which a tile begins, and how many of its positions belong to the tile before."""

    value: int
    row_id: int
    inside: int


class _Search(NamedTuple):
    """Where a position can still be: values ``low`` to ``high`` of a column, with ``rank`` positions before it from ``low`` on."""

    order: str
    value: int | None
    low: int
    high: int
    rank: int


def tile_starts(total: int, tiles: int) -> list[int]:
    """0-based position at which each tile but the first begins, as SQL ``NTILE(tiles)`` deals ``total`` rows; empty tiles have none."""
    size, larger = divmod(total, tiles)
    starts = [tile * size + min(tile, larger) for tile in range(1, tiles)]
    return [start for start in starts if start < total]


def find_cuts(rows: DataFrame, orders: list[str], row_id: str, weight: str, tiles: int, bins: int = BINS) -> dict[str, list[Cut]]:
    """Cuts of each of ``orders``: ascending by that column, then by ``row_id``, which is unique.

    All columns hold whole numbers, and ``weight`` is at least 1. Rows with a null in an order's column are not part of that order. ``rows`` is read once for each halving of about twelve
    bits, so it should be stored.
    """
    columns = [*orders, row_id]
    ends = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("low", F.min), ("high", F.max))]
    bounds = rows.agg(*ends, *[F.sum(F.when(F.col(c).isNotNull(), F.col(weight))).alias(f"total_{c}") for c in orders]).first()
    found: dict[str, list[Cut]] = {order: [] for order in orders}
    searches = [_Search(order, None, bounds[f"low_{order}"], bounds[f"high_{order}"], start) for order in orders for start in tile_starts(bounds[f"total_{order}"] or 0, tiles)]
    while searches:
        ranges = sorted({search._replace(rank=0) for search in searches}, key=str)
        entries = []
        for at, (order, value, low, high, _) in enumerate(ranges):
            key = F.col(order if value is None else row_id)
            held = key.between(low, high) & (F.lit(True) if value is None else F.col(order) == value)
            width = -(-(high - low + 1) // bins)
            entries.append(F.when(held, F.struct(F.lit(at).alias("range"), F.call_function("div", key - low, F.lit(width)).cast("int").alias("bin"))))
        binned = rows.select(weight, F.explode(F.array_compact(F.array(*entries))).alias("at")).groupBy("at").agg(F.sum(weight).alias("n"))
        counts: dict[int, list[tuple[int, int]]] = {}
        for place, n in sorted(binned.collect()):
            counts.setdefault(place["range"], []).append((place["bin"], n))
        left = []
        for order, value, low, high, rank in searches:
            width = -(-(high - low + 1) // bins)
            for place, n in counts[ranges.index(_Search(order, value, low, high, 0))]:
                if rank < n:
                    break
                rank -= n
            first = low + place * width
            if width > 1:
                left.append(_Search(order, value, first, min(high, first + width - 1), rank))
            elif value is None:
                left.append(_Search(order, first, bounds[f"low_{row_id}"], bounds[f"high_{row_id}"], rank))
            else:
                found[order].append(Cut(value, first, rank))
        searches = left
    return {order: sorted(cuts) for order, cuts in found.items()}


def tile_of(order: str, row_id: str, cuts: list[Cut], position: Column | int = 0) -> Column:
    """1-based tile of the ``position``-th (from 0) of a row's positions in ``order``."""
    tile = F.lit(1)
    for value, cut_id, inside in cuts:
        at_cut = (F.col(order) == value) & ((F.col(row_id) > cut_id) | ((F.col(row_id) == cut_id) & (F.lit(inside) <= position)))
        tile = tile + ((F.col(order) > value) | at_cut).cast("int")
    return tile


def splits(cuts_by_order: dict[str, list[Cut]], row_id: str) -> Column:
    """The positions inside a row's block at which some tile changes, and 0: an array."""
    inside = [F.when(F.col(row_id) == cut.row_id, F.lit(cut.inside)) for cuts in cuts_by_order.values() for cut in cuts]
    return F.array_distinct(F.array_compact(F.array(F.lit(0), *inside)))
