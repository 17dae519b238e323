"""Token counts by a unigram segmentation that is computed once per shared prefix.

A text is cut into pre-tokens by the tokenizer's own pattern. The distinct pre-tokens of a block of texts form a trie;
walked in sorted order, each shares with the one before it all nodes of their common prefix. The best
segmentation of every prefix is kept on the path, so only the nodes below the common prefix are computed, and
the number of tokens at a pre-token's last node is its count. A text's count is the sum over its pre-tokens.

Pieces come from a public vocabulary in order of rank. Their probabilities follow Zipf's law of that rank, so no
tokenizer is trained. All single bytes are pieces, so every text can be segmented.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from math import inf, log

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlife.llm.shared import text_of
from orderlife.llm.words import blocks

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# The pre-tokens of a text are those of these runs, which repeat often and are quicker to find.
RUN = re.compile(r" ?\S+|\s+(?!\S)|\s+")
REMEMBERED = 500_000
"""Runs whose counts a task keeps between blocks; beyond that it starts afresh."""


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Pieces of a rank file, most frequent first; by default one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, lines))
    return [piece for _, piece in ranked]


def piece_costs(pieces: list[bytes]) -> dict[bytes, float]:
    """Negative log probability of each piece, and infinity for other endings of pieces.

    An ending that is absent is the end of no piece, however it is extended to the left.
    """
    costs = {piece[at:]: inf for piece in pieces for at in range(1, len(piece))}
    return costs | {piece: log((rank + 1) * log(len(pieces) + 1)) for rank, piece in enumerate(pieces)}


def count_pieces(words: Iterable[bytes], costs: dict[bytes, float]) -> dict[bytes, int]:
    """Number of pieces in the cheapest segmentation of each word; of equal ones, the shortest."""
    counts: dict[bytes, int] = {}
    path, last = [(0.0, 0)], b""
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix((last, word)))
        del path[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            best = (inf, 0)
            for start in range(end - 1, -1, -1):
                cost = costs.get(word[start:end])
                if cost is None:
                    break
                if cost < inf:
                    before = path[start]
                    found = (before[0] + cost, before[1] + 1)
                    if found < best:
                        best = found
            path.append(best)
        counts[word], last = path[-1][1], word
    return counts


def count_tokens(docs: DataFrame, pieces: list[bytes], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (doc_id, n_tokens) for every row of ``docs``; null and empty texts have no tokens.

    Whole texts are counted. Repeated rows each return a row; other columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        costs, known = piece_costs(sent.value), {}
        for texts in batches:
            found = []
            for _, part in blocks(texts.tolist()):
                runs = [RUN.findall(t or "") for t in part]
                new = {run for text_runs in runs for run in text_runs if run not in known}
                if len(known) + len(new) > REMEMBERED:
                    known, new = {}, {run for text_runs in runs for run in text_runs}
                cut = {run: [p.encode("utf-8", "replace") for p in PRE_TOKEN.findall(run)] for run in new}
                sizes = count_pieces((p for parts in cut.values() for p in parts), costs)
                known |= {run: sum(map(sizes.__getitem__, parts)) for run, parts in cut.items()}
                found += [sum(map(known.__getitem__, text_runs)) for text_runs in runs]
            yield pd.Series(found, dtype="int64")

    return docs.select(docs[doc_id].alias("doc_id"), counts(text_of(docs, text)).alias("n_tokens"))
