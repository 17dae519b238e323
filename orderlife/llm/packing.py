"""Pack documents into training sequences of fixed length by conflict-constrained best fit.

Documents of one source, or copies of one text, must not meet in a sequence. Documents are dealt to groups of
bounded size by a hash, and every group is packed by itself: longest document first, each into the fullest
sequence that still has room and no conflict. Sequences are kept in the order of their free room, with bitmaps of
the sources and clusters they hold, so the search starts at the tightest fit and goes on to the next until one
is compatible. A document longer than a sequence fills whole ones and leaves a remainder to pack.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlife.llm.shared import stored, text_of

CAPACITY = 2_048
GROUP_DOCUMENTS = 8_192


def best_fit(lengths: Sequence[int], sources: Sequence, clusters: Sequence, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Return (document, first word, number of words, sequence, place in the sequence) of every piece.

    Null sources and clusters conflict with nothing. Documents without words get no piece.
    """
    common = [{v: 1 << i for i, v in enumerate(v for v, n in Counter(column).items() if n > 1 and not pd.isna(v))} for column in (sources, clusters)]
    marks = [(common[0].get(s, 0), common[1].get(c, 0)) for s, c in zip(sources, clusters)]
    pieces, held, sequences = [], [], 0
    rest = []
    for document, length in enumerate(lengths):
        whole = length // capacity
        for k in range(whole):
            pieces.append((document, k * capacity, capacity, sequences, 0))
            sequences += 1
        if length % capacity:
            rest.append((length % capacity, document, whole * capacity))
    room: list[tuple[int, int]] = []
    for length, document, first in sorted(rest, key=lambda x: (-x[0], x[1])):
        source, cluster = marks[document]
        at = bisect_left(room, (length, -1))
        while at < len(room) and (held[room[at][1]][1] & source or held[room[at][1]][2] & cluster):
            at += 1
        if at < len(room):
            free, box = room.pop(at)
        else:
            free, box = capacity, len(held)
            held.append([sequences, 0, 0])
            sequences += 1
        held[box][1] |= source
        held[box][2] |= cluster
        pieces.append((document, first, length, held[box][0], capacity - free))
        if free > length:
            insort(room, (free - length, box))
    return pieces


def pack(
    docs: DataFrame, length: Column | None = None, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    cluster: Column | None = None, capacity: int = CAPACITY,
) -> DataFrame:
    """Return one row per piece: (doc_id, first_word, n_words, sequence, position).

    ``length`` is each document's size in the units of ``capacity``, by default its number of words. ``cluster`` marks copies, by
    default equal texts. Every word of every document is in exactly one piece; null and empty texts have none.
    Repeated rows are packed as documents of their own and, being copies, apart from each other.
    """
    body = F.coalesce(text_of(docs, text), F.lit(""))
    words = F.size(F.array_remove(F.split(body, r"[ \t\n\x0B\f\r]+"), ""))
    items = stored(
        docs.select(
            docs[doc_id].alias("doc_id"),
            (words if length is None else length).cast("long").alias("length"),
            docs[source].cast("string").alias("source"),
            (F.xxhash64(body) if cluster is None else cluster.cast("long")).alias("cluster"),
            F.monotonically_increasing_id().alias("row"),
        ).where("length > 0")
    )
    groups = max(1, -(-items.count() // GROUP_DOCUMENTS))

    def pack_group(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "row"], ignore_index=True)
        columns = [group[c].tolist() for c in ("length", "source", "cluster")]
        found = pd.DataFrame(best_fit(*columns, capacity), columns=["at", "first_word", "n_words", "sequence", "position"])
        found["sequence"] += key[0] << 32
        found.insert(0, "doc_id", group["doc_id"].take(found["at"]).array)
        return found.drop(columns="at")

    kind = items.schema["doc_id"].dataType.simpleString()
    dealt = items.withColumn("_group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(
        pack_group, f"doc_id {kind}, first_word long, n_words long, sequence long, position long"
    )
