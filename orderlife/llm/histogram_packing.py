"""Pack tokenised documents into training sequences by their length histogram.

Documents of equal length are interchangeable, so the packing is worked out for lengths and counts, not for documents. A
document first fills whole sequences. What is left is placed longest length first, each into the sequence that is shortest so far.
If it fits nowhere it is cut: it fills up the shortest sequence and its rest is placed in its turn. There are just as many sequences as the
tokens need, so all of them together have less room left than one sequence.

The result is a list of patterns: how the k-th document of a length is cut and where its pieces go. Its size follows from the
number of lengths, not from the number of documents. Documents get their pattern by their rank among those of their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlife.llm import byte_level
from orderlife.llm.shared import stored, text_of

CAPACITY = 2_048
END_TOKEN = 1
ID_KIND = "<u2"
"""Numpy type of ids in encoded documents; "<u4" for vocabularies of more than 65,536 tokens."""


class Pattern(NamedTuple):
    """Documents ``first`` to ``first + count - 1`` of one length, and the pieces (start, tokens, sequence, offset) of the first of them.

    For each later document the sequences are one higher.
    """

    length: int
    first: int
    count: int
    pieces: tuple[tuple[int, int, int, int], ...]

    def later(self, skipped: int) -> Pattern:
        """The pattern without its first documents."""
        pieces = tuple((start, n, sequence + skipped, offset) for start, n, sequence, offset in self.pieces)
        return self._replace(first=self.first + skipped, count=self.count - skipped, pieces=pieces)


def pack_lengths(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns for ``counts`` documents of each length, all of them from 1 to ``capacity``."""
    sequences = -(-sum(length * n for length, n in counts.items()) // capacity)
    shortest = [(0, 0, sequences)] if sequences else []
    """Groups of equally long sequences: (tokens held, first sequence, sequences)."""
    waiting = [(-length, length, Pattern(length, 0, n, ())) for length, n in counts.items() if n]
    heapify(waiting)
    placed = []
    while waiting:
        left, length, documents = heappop(waiting)
        held, sequence, free = heappop(shortest)
        n, tokens = min(documents.count, free), min(-left, capacity - held)
        if documents.count > n:
            heappush(waiting, (left, length, documents.later(n)))
        if free > n:
            heappush(shortest, (held, sequence + n, free - n))
        if held + tokens < capacity:
            heappush(shortest, (held + tokens, sequence, n))
        documents = documents._replace(count=n, pieces=(*documents.pieces, (length + left, tokens, sequence, held)))
        if left + tokens:
            heappush(waiting, (left + tokens, length, documents))
        else:
            placed.append(documents)
    return placed


def encode(
    docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", end_token: int = END_TOKEN, kind: str = ID_KIND
) -> DataFrame:
    """Return (doc_id, ids) of every document: token ids as numbers of ``kind``, the last of which is ``end_token``.

    ``vocabulary`` is a byte-level BPE file of the ``tokenizers`` library. No special token is added, and their names in a text are
    plain text. Null texts count as empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast({"pieces": byte_level.read_pieces(vocabulary)})

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = byte_level.opened(sent.value)
        for texts in batches:
            yield pd.Series([np.array([*encoding.encode_ordinary(t or ""), end_token], kind).tobytes() for t in texts], dtype=object)

    return docs.select(docs[doc_id].alias("doc_id"), ids(text_of(docs, text)).alias("ids"))


def pack(encoded: DataFrame, capacity: int = CAPACITY, kind: str = ID_KIND) -> DataFrame:
    """Pack documents (doc_id, ids) as ``encode`` returns them; a row per piece: (doc_id, start, ids, doc_tokens, sequence, offset).

    Every token of every document is in exactly one piece, whose ``ids`` are 32-bit little-endian numbers. ``start`` counts the document's tokens before the piece, ``offset`` those of
    the sequence. Repeated rows are documents of their own; a document without ids has no piece.
    """
    spark = encoded.sparkSession
    size = (F.octet_length("ids") / np.dtype(kind).itemsize).cast("long")
    docs = stored(encoded.select("doc_id", "ids", size.alias("tokens"), F.monotonically_increasing_id().alias("row")).where("tokens > 0"))
    # Documents of one length may be a large part of all, so they are ranked in as many parts as there are tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slim = docs.select("row", "tokens", (F.col("tokens") % capacity).alias("rest"), F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part"))
    counts = slim.groupBy("rest", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("rest", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("rest", "part").orderBy("row")) - 1
    ranked = slim.withColumn("place", place).join(offsets, ["rest", "part"])

    histogram = dict(counts.groupBy("rest").agg(F.sum("n")).collect())
    patterns = sorted(pack_lengths({rest: n for rest, n in histogram.items() if rest}, capacity))
    firsts = np.array([(p.length << 48) + p.first for p in patterns], np.int64)
    shared = max((sequence + p.count for p in patterns for _, _, sequence, _ in p.pieces), default=0)
    span = capacity * max(histogram.values(), default=0)

    @F.pandas_udf("array<struct<start:long,ids:binary,sequence:long,offset:long>>")
    def pieces(ids: pd.Series, ranks: pd.Series) -> pd.Series:
        tokens = [np.frombuffer(own, kind).astype("<u4") for own in ids]
        wholes, rests = np.divmod(np.fromiter(map(len, tokens), np.int64, len(tokens)), capacity)
        found = []
        for own, whole, rest, rank, at in zip(tokens, wholes, rests, ranks, np.searchsorted(firsts, (rests << 48) + ranks.to_numpy(), side="right") - 1):
            # Sequences that one document fills are numbered after the shared ones.
            places = [(k * capacity, capacity, shared + k * span + rank * capacity + rest, 0) for k in range(whole)]
            if rest:
                places += [(whole * capacity + start, *piece) for start, *piece in patterns[at].later(rank - patterns[at].first).pieces]
            found.append([(start, own[start : start + n].tobytes(), *place) for start, n, *place in places])
        return pd.Series(found, dtype=object)

    placed = docs.join(ranked.select("row", (F.col("before") + F.col("place")).alias("rank")), "row")
    return placed.select("doc_id", F.col("tokens").alias("doc_tokens"), F.inline(pieces("ids", "rank"))).select(
        "doc_id", "start", "ids", "doc_tokens", "sequence", "offset"
    )
