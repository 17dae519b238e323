"""Text quality by a factorisation machine over hashed words, structure statistics and metadata.

The machine scores a text as ``w0 + sum(w_i x_i) + sum over pairs of <v_i, v_j> x_i x_j``. The pair sum is taken as
half of ``|sum(v_i x_i)|^2 - sum(|v_i x_i|^2)``, so a text costs time in proportion to its features, not to
their pairs. It is fitted to a bounded sample of labelled documents and then applied to every whole text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlife.llm.shared import text_of
from orderlife.llm.words import blocks, hash_words

BUCKETS = 1 << 14
FACTORS = 8
TRAIN_DOCUMENTS = 6_000
"""Most labelled documents the machine is fitted to, taken in the order of a hash of their ids."""

_KINDS = [
    np.isin(np.arange(256), list(chars))
    for chars in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!", b"#*$%&<>@_=+~^\\/{}[]", b"|", b"\n")
]
STATISTICS = len(_KINDS) + 5


class Rows(NamedTuple):
    """Sparse feature rows: row ``i`` holds the entries from ``starts[i]`` to the next start."""

    index: np.ndarray
    value: np.ndarray
    starts: np.ndarray


def features(texts: list[str | None], metadata: np.ndarray) -> Rows:
    """Feature rows of a block of texts and their metadata, one column per number; missing numbers are NaN."""
    n, words = len(texts), hash_words(texts)
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    size = np.fromiter(map(len, encoded), np.int64, n)
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    begins = np.cumsum(size + 1) - size - 1
    count = np.bincount(words.text, minlength=n)
    kinds = [np.add.reduceat(kind[data], begins, dtype=np.int64) / (size + 1) for kind in _KINDS]
    same = (words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])
    repeats = np.bincount(words.text[1:][same], minlength=n) / np.maximum(count, 1)

    keys, times = np.unique(words.text * BUCKETS + (words.hashes >> np.uint64(50)).astype(np.int64), return_counts=True)
    row, bucket, weight = keys // BUCKETS, keys % BUCKETS, np.log1p(times)
    weight /= np.sqrt(np.bincount(row, weight**2, minlength=n))[row]
    distinct = np.bincount(row, minlength=n) / np.maximum(count, 1)
    lengths = size / np.maximum(count, 1) / 10
    dense = np.column_stack([np.ones(n), np.log1p(count) / 10, lengths, distinct, repeats, *[np.sqrt(k) * 2 for k in kinds]])
    known = np.log1p(np.maximum(np.nan_to_num(metadata), 0)) / 10
    dense = np.column_stack([dense, known, np.isnan(metadata)])

    width = dense.shape[1]
    row = np.concatenate([row, np.repeat(np.arange(n), width)])
    order = np.argsort(row, kind="stable")
    index = np.concatenate([bucket, np.tile(BUCKETS + np.arange(width), n)])[order]
    value = np.concatenate([weight, dense.ravel()])[order]
    return Rows(index, value, np.searchsorted(row[order], np.arange(n)))


class Machine(NamedTuple):
    """Weights of a fitted machine; ``bias`` alone decides where nothing could be learned."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of each row, and the terms that the gradient needs again."""
        scaled = self.factors[rows.index] * rows.value[:, None]
        total = np.add.reduceat(scaled, rows.starts)
        pairs = 0.5 * (total**2 - np.add.reduceat(scaled**2, rows.starts)).sum(axis=1)
        return self.bias + np.add.reduceat(self.linear[rows.index] * rows.value, rows.starts) + pairs, scaled, total

    def scores(self, rows: Rows) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows)[0], -30, 30)))


def fit(parts: Sequence[tuple[Rows, np.ndarray]], width: int, passes: int = 10, rate: float = 0.1) -> Machine:
    """Fit to batches of rows and 0/1 labels by stochastic gradient steps with per-weight rates."""
    labels = np.concatenate([y for _, y in parts]) if parts else np.zeros(0)
    share = (labels.sum() + 1) / (len(labels) + 2)
    machine = Machine(float(np.log(share / (1 - share))), np.zeros(width), np.zeros((width, FACTORS)))
    if len(np.unique(labels)) < 2:
        return machine
    table = np.column_stack([np.zeros(width), np.random.default_rng(7).normal(0, 0.02, (width, FACTORS))])
    seen = np.full_like(table, 1e-6)
    places = [np.unique(rows.index, return_inverse=True) for rows, _ in parts]
    for _ in range(passes):
        for (rows, y), (used, place) in zip(parts, places):
            machine = Machine(machine.bias, table[:, 0], table[:, 1:])
            margin, scaled, total = machine.margins(rows)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y) / len(y)
            each = np.diff(np.append(rows.starts, len(rows.index)))
            push = np.repeat(error, each) * rows.value
            change = np.column_stack([push, push[:, None] * (np.repeat(total, each, axis=0) - scaled)])
            step = np.column_stack([np.bincount(place, column) for column in change.T.copy()]) + 1e-5 * table[used]
            seen[used] += step**2
            table[used] -= rate * step / np.sqrt(seen[used])
    return Machine(machine.bias, table[:, 0], table[:, 1:])


def _sample(docs: DataFrame, labels: DataFrame, doc_id: str, limit: int) -> DataFrame:
    """The labelled documents to learn from. The sample is at most ``limit`` ids, so it is sent to every task."""
    known = labels.select(F.col(labels.columns[0]).alias("_id"), F.col(labels.columns[1]).cast("double").alias("_label"))
    chosen = known.dropna().orderBy(F.xxhash64("_id"), "_id", "_label").limit(limit)
    return docs.join(F.broadcast(chosen), docs[doc_id] == F.col("_id"))


def train(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
    metadata: Sequence[str] = ("n_chars",), train_documents: int = TRAIN_DOCUMENTS,
) -> Machine:
    """Fit a machine to ``labels`` (an id and a 0/1 column) of ``docs``; without both labels it scores a constant."""

    @F.pandas_udf("index array<int>, value array<float>")
    def rows_of(texts: pd.Series, numbers: pd.DataFrame) -> pd.DataFrame:
        found = []
        for text, number in zip(texts, numbers.to_numpy(float)):
            rows = features([text], number[None, :])
            found.append((rows.index.astype("int32"), rows.value.astype("float32")))
        return pd.DataFrame(found, columns=["index", "value"])

    sample = _sample(docs.select(*dict.fromkeys([doc_id, text, *metadata])), labels, doc_id, train_documents)
    table = sample.select("_id", "_label", rows_of(text_of(sample, text), _numbers(sample, metadata)).alias("x"))
    taken = table.select("_id", "_label", "x.*").toPandas().sort_values(["_label", "_id"])
    taken = taken.sample(frac=1, random_state=7)
    parts = []
    for k in range(0, len(taken), 256):
        part = taken.iloc[k : k + 256]
        ends = np.cumsum([len(x) for x in part["index"]])
        rows = Rows(np.concatenate(part["index"].tolist()), np.concatenate(part["value"].tolist()).astype(float), np.append(0, ends[:-1]))
        parts.append((rows, part["_label"].to_numpy()))
    return fit(parts, BUCKETS + STATISTICS + 2 * max(1, len(metadata)))


def _numbers(docs: DataFrame, metadata: Sequence[str]) -> Column:
    columns = [docs[c].cast("double").alias(f"m{i}") for i, c in enumerate(metadata)]
    return F.struct(*(columns or [F.lit(None).cast("double").alias("m0")]))


def score(docs: DataFrame, machine: Machine, text: str = "text", metadata: Sequence[str] = ("n_chars",)) -> Column:
    """Column with the chance, 0 to 1, that a document of ``docs`` is good. Null and empty texts get a score too."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series, numbers: pd.DataFrame) -> pd.Series:
        values, known = texts.tolist(), numbers.to_numpy(float)
        found = [machine.scores(features(part, known[at : at + len(part)])) for at, part in blocks(values)]
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    return scores(text_of(docs, text), _numbers(docs, metadata))
