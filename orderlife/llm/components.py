"""Connected components of a link table, found by joins alone.

Alternates two steps until nothing changes. Each node first hangs its larger neighbours below
the smallest node it knows, then its smaller neighbours. Paths shorten geometrically, so the number of
rounds grows with the logarithm of the longest chain. No list of neighbours is ever held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlife.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node in ``links``, a table of two columns of comparable ids.

    ``root`` is the smallest node reachable; roots themselves are not listed. Links to oneself,
    repeated links and links with a null end are ignored; no links give no rows.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct()
    )
    before = _state(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)))
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.select(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
    return row[0], row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.select("node", F.col("root").alias("other")).union(
        edges.select(F.col("root").alias("node"), F.col("node").alias("other"))
    )
    lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("root"))
    return both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
    down = edges.join(lowest, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return lowest.select("node", F.col("low").alias("root")).union(down).distinct()
