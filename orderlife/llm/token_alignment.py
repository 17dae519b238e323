"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers cut a text into tokens. Wherever a token of each ends at the same byte, a group ends: the tokens of A and of B
since the last such place spell the same bytes. The two last tokens of a group are linked. Links are counted over all
documents, which shows what a token of B most often corresponds to in A.

A very long text is cut into byte ranges that different tasks align. A range need not begin or end with a group, so its
result is a ``Fragment``: the end of a group that began earlier, whole groups, and the beginning of one that ends later.
``compose`` joins two neighbours and is associative, so the fragments of a text are reduced as a tree.

A is a byte-level BPE vocabulary for the ``tokenizers`` library, which encodes the text with a space before it. B is a
``sentencepiece`` BPE model, which adds that space itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlife.llm import byte_level
from orderlife.llm.shared import stored, text_of
from orderlife.llm.words import blocks

RANGE = 32_768
"""Characters of a byte range; longer texts are cut."""
FAN_IN = 16
"""Neighbouring fragments that one task joins."""
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
"""Tokens of neither tokenizer go on over the space between two words."""


class Fragment(NamedTuple):
    """Alignment of a byte range. Ids are decimal text; a group is written ``a1,a2|b1``, groups are joined by ``;``.

    Without a place where tokens of both end (``closed`` is false), all tokens are in ``head_a`` and ``head_b``.
    """

    head_a: str = ""
    head_b: str = ""
    closed: bool = False
    groups: str = ""
    tail_a: str = ""
    tail_b: str = ""


def _joined(separator: str, *parts: str) -> str:
    return separator.join(filter(None, parts))


def compose(left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges; ``Fragment()`` changes nothing."""
    if not left.closed:
        return right._replace(head_a=_joined(",", left.head_a, right.head_a), head_b=_joined(",", left.head_b, right.head_b))
    tail_a, tail_b = _joined(",", left.tail_a, right.head_a), _joined(",", left.tail_b, right.head_b)
    if not right.closed:
        return left._replace(tail_a=tail_a, tail_b=tail_b)
    return right._replace(head_a=left.head_a, head_b=left.head_b, groups=_joined(";", left.groups, f"{tail_a}|{tail_b}", right.groups))


class Tokens(NamedTuple):
    """Tokens that end in a byte range: ids of each tokenizer and the bytes where they end."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def shared_ends(self) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``a`` and ``b`` of the tokens that end together."""
        at = np.searchsorted(self.a_ends, self.b_ends)
        both = np.append(self.a_ends, -1)[at] == self.b_ends
        return at[both], np.flatnonzero(both)


class Aligner:
    """Both tokenizers, built from the contents of their files."""

    def __init__(self, sent: dict):
        self.a = byte_level.opened(sent)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=sent["model"])
        self.a_sizes = np.zeros(max(sent["pieces"].values()) + 1, np.int64)
        self.a_sizes[list(sent["pieces"].values())] = [len(piece) for piece in sent["pieces"]]
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.b_sizes = np.array([len(piece) for piece in self.b_bytes])
        self.kind = np.min_scalar_type(max(len(self.a_sizes), len(self.b_sizes)))
        """Smallest type for ids, in which they are stored."""
        ids = range(max(len(self.a_sizes), len(self.b_sizes)))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in ids]
        """Each id as text with each mark after it."""

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode()

    def encode(self, text: str, start: int, end: int) -> tuple[bytes, int, bytes, int] | None:
        """Ids of the tokens that end after byte ``start``, up to ``end``, and the byte where the first begins, for A and for B.

        None if B's tokens don't spell the text, which begins with a space.
        """
        b = self.b.encode(text[1:], num_threads=1)
        if b"".join(map(self.b_bytes.__getitem__, b)) != text.encode():
            return None
        found = []
        for ids, sizes in ((self.a.encode_ordinary(text), self.a_sizes), (b, self.b_sizes)):
            ids = np.array(ids, self.kind)
            ends = np.cumsum(sizes[ids])
            first, last = np.searchsorted(ends, (start, end), side="right")
            found += [ids[first:last].tobytes(), int(ends[first - 1]) if first else 0]
        return tuple(found)

    def tokens(self, a: bytes, a_start: int, b: bytes, b_start: int) -> Tokens:
        """What ``encode`` returned, as arrays."""
        a, b = np.frombuffer(a, self.kind), np.frombuffer(b, self.kind)
        return Tokens(a, a_start + np.cumsum(self.a_sizes[a]), b, b_start + np.cumsum(self.b_sizes[b]))

    def links(self, tokens: Tokens) -> np.ndarray:
        """One number for each link, made of both ids."""
        at_a, at_b = tokens.shared_ends()
        return tokens.a[at_a].astype(np.int64) * len(self.b_bytes) + tokens.b[at_b]

    def _write(self, ids: np.ndarray, marks: np.ndarray | int) -> str:
        """Ids as text, each followed by one of the marks ``,|;``; the last mark is left out."""
        return "".join(map(self.written.__getitem__, (ids + marks * (len(self.written) // 3)).tolist()))[:-1]

    def fragment(self, tokens: Tokens) -> Fragment:
        a, b = tokens.a.astype(np.int64), tokens.b.astype(np.int64)
        at_a, at_b = (at + 1 for at in tokens.shared_ends())
        if not len(at_a):
            return Fragment(self._write(a, 0), self._write(b, 0))
        inner_a, inner_b = a[at_a[0] : at_a[-1]], b[at_b[0] : at_b[-1]]
        ends_a, ends_b = at_a - at_a[0], at_b - at_b[0]
        # Each group's tokens of A come before those of B: a token moves up by the other's tokens in front of it.
        place_a = np.arange(len(inner_a)) + np.repeat(ends_b[:-1], np.diff(ends_a))
        place_b = np.arange(len(inner_b)) + np.repeat(ends_a[1:], np.diff(ends_b))
        ids, marks = (np.zeros(len(inner_a) + len(inner_b), np.int64) for _ in range(2))
        ids[place_a], ids[place_b] = inner_a, inner_b
        marks[place_a[ends_a[1:] - 1]], marks[place_b[ends_b[1:] - 1]] = 1, 2
        ends = [self._write(part, 0) for part in (a[: at_a[0]], b[: at_b[0]], a[at_a[-1] :], b[at_b[-1] :])]
        return Fragment(*ends[:2], True, self._write(ids, marks), *ends[2:])


def _opened(sent: dict) -> Aligner:
    """The tokenizers of a broadcast; a worker process builds them once for all its tasks."""
    if "aligner" not in sent:
        sent["aligner"] = Aligner(sent)
    return sent["aligner"]


def cut_text(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Ranges (text, start, end) of about ``size`` characters: theirs are the tokens that end after byte ``start``, up to ``end``.

    A range's text reaches from the word gap before it to the one after it, so its tokens are those of the whole text. Where there
    is no word gap within half of ``size``, the range goes on.
    """
    edges = [(0, 0, 0)]
    for at in range(size, len(text), size):
        before = [gap.start() for gap in WORD_GAP.finditer(text, at - size // 2, at)]
        after = WORD_GAP.search(text, at, at + size // 2)
        if before and after:
            edges.append((before[-1], at, after.start()))
    edges.append((len(text),) * 3)
    for (begin, start, _), (_, end, stop) in zip(edges, edges[1:]):
        yield text[begin:stop], len(text[begin:start].encode()), len(text[begin:end].encode())


NUMBERS = ("n_a", "n_b", "n_links", "n_best", "count_sum")
PLACE = ("row", "doc_id", "part")


def _ranges(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """(row, doc_id, part, text, start, end) of all ranges; documents of up to ``size`` characters are one. A null text stays null."""
    known = docs.select(F.monotonically_increasing_id().alias("row"), docs[doc_id].alias("doc_id"), text_of(docs, text).alias("text"))
    long = F.coalesce(F.length("text") > size, F.lit(False))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, name, whole in batch.itertuples(index=False):
                ranges = [(row, name, part, *r) for part, r in enumerate(cut_text(" " + whole, size))]
                yield pd.DataFrame(ranges, columns=[*PLACE, "text", "start", "end"])

    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias("text")
    short = known.where(~long).select("row", "doc_id", F.lit(-1).alias("part"), spaced, F.lit(0).alias("start"), F.lit(4 * size + 1).alias("end"))
    kind = docs.schema[doc_id].dataType.simpleString()
    cuts = known.where(long).mapInPandas(cut, f"row long, doc_id {kind}, part int, text string, start int, end int")
    # Written before they are dealt to all tasks, so that a repeated task sees the same row numbers.
    return short.unionAll(stored(cuts).repartition("row", "part"))


class Alignment(NamedTuple):
    """Result of ``align``."""

    links: DataFrame
    """(a_id, b_id, links): how often each pair of ids is linked in all documents."""
    documents: DataFrame
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each document."""


def align(docs: DataFrame, vocabulary: str, pieces: str, doc_id: str = "doc_id", text: str = "text", size: int = RANGE) -> Alignment:
    """Align the tokens of all ``docs`` under the vocabulary files ``vocabulary`` (A) and ``pieces`` (B).

    ``n_best`` counts a document's links that are the most frequent of their B id in all documents, ties included; ``count_sum`` adds
    up how often each of its links occurs in all documents. Null and empty texts, and texts that B's tokens don't spell, have
    no tokens: zeros and empty ``groups``. Repeated rows are documents of their own; other columns are not read.

    Linked tokens end together, so the bytes of one end with those of the other. Each token has few such partners, which bounds
    the table of links by the vocabularies, whatever the documents: it is small enough to send to every task.
    """
    context = docs.sparkSession.sparkContext
    with open(pieces, "rb") as file:
        files = context.broadcast({"pieces": byte_level.read_pieces(vocabulary), "model": file.read()})
    kind = docs.schema[doc_id].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _opened(files.value)
        for batch in batches:
            for at, texts in blocks(batch["text"].tolist()):
                own = batch.iloc[at : at + len(texts)]
                found = [text and aligner.encode(text, start, end) or (None, 0, None, 0) for text, start, end in zip(texts, own["start"], own["end"])]
                yield own[list(PLACE)].reset_index(drop=True).join(pd.DataFrame(found, columns=["a", "a_start", "b", "b_start"]))

    encoded = stored(
        _ranges(docs, doc_id, text, size).mapInPandas(encode, f"row long, doc_id {kind}, part int, a binary, a_start int, b binary, b_start int")
    )
    tokens = ["a", "a_start", "b", "b_start"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, total = _opened(files.value), pd.Series(dtype="int64")
        for batch in batches:
            if len(batch):
                found = np.concatenate([aligner.links(aligner.tokens(*row)) for row in batch.itertuples(index=False)])
                total = total.add(pd.Series(found).value_counts(), fill_value=0)
        a_id, b_id = np.divmod(total.index.to_numpy(np.int64), len(aligner.b_bytes))
        yield pd.DataFrame({"a_id": a_id, "b_id": b_id, "links": total.to_numpy(np.int64)})

    counted = encoded.where("a IS NOT NULL").select(tokens).mapInPandas(count, "a_id long, b_id long, links long")
    links = stored(counted.groupBy("a_id", "b_id").agg(F.sum("links").alias("links")))
    table = links.toPandas().sort_values(["a_id", "b_id"])
    table["best"] = table["links"] == table.groupby("b_id")["links"].transform("max")
    counts = context.broadcast(table.to_numpy(np.int64))

    names = [*PLACE, "spelt", *NUMBERS, *Fragment._fields]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _opened(files.value)
        a_id, b_id, total, best = counts.value.T
        pairs = a_id * len(aligner.b_bytes) + b_id
        for batch in batches:
            rows, held = [], 0
            for *place, a, a_start, b, b_start in batch[[*PLACE, *tokens]].itertuples(index=False):
                if a is None:
                    rows.append((*place, False, *[0] * len(NUMBERS), *Fragment()))
                    continue
                found = aligner.tokens(a, a_start, b, b_start)
                own = np.searchsorted(pairs, aligner.links(found))
                rows.append((*place, True, len(found.a), len(found.b), len(own), best[own].sum(), total[own].sum(), *aligner.fragment(found)))
                held += len(a)
                if held > 1 << 20:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    def join(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        whole = reduce(compose, map(Fragment._make, parts[list(Fragment._fields)].itertuples(index=False)))
        row = (key[0], parts["doc_id"].iloc[0], key[1], parts["spelt"].all(), *parts[list(NUMBERS)].sum(), *whole)
        return pd.DataFrame([row], columns=names)

    schema = (
        f"row long, doc_id {kind}, part int, spelt boolean, {', '.join(f'{c} long' for c in NUMBERS)}, "
        "head_a string, head_b string, closed boolean, groups string, tail_a string, tail_b string"
    )
    joined, parts = encoded.where("part >= 0").mapInPandas(measure, schema), encoded.agg(F.max("part")).first()[0] or 0
    while parts > 0:
        joined = joined.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("_part")).applyInPandas(join, schema)
        parts //= FAN_IN
    every = encoded.where("part < 0").mapInPandas(measure, schema).unionAll(joined)
    groups = F.when(F.col("spelt"), F.concat_ws(";", F.concat("head_a", F.lit("|"), "head_b"), F.nullif("groups", F.lit("")))).otherwise("")
    numbers = {c: F.when(F.col("spelt"), F.col(c)).otherwise(0) for c in NUMBERS}
    documents = every.select(
        "doc_id", numbers["n_a"].alias("n_a"), numbers["n_b"].alias("n_b"), numbers["n_links"].alias("n_groups"),
        *[numbers[c].alias(c) for c in NUMBERS[2:]], groups.alias("groups"),
    )
    return Alignment(links, documents)
