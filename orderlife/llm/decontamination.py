"""Find benchmark passages in documents by SimHash windows of each item's own length.

Only places that share at least one five-word shingle with an item can reach the required similarity, so the
search looks at the windows around those places and at no others. There, every window as long as some item gets a
64-bit SimHash of its words. Two fingerprints within 15 bits differ in at most one bit in one of eight
blocks, so an index of each item's eight blocks and their one-bit neighbours finds every item within that radius.
A text shorter than an item is one window for it, if the shingles they share weigh enough to reach the similarity.
Candidates are then compared exactly: the weighted Jaccard similarity of five-word shingles, rarer shingles
weighing more.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlife.llm.shared import text_of, without
from orderlife.llm.words import blocks, hash_words, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 15
ITEM_BLOCK = 20_000
"""Items held in a task at once; a larger benchmark is searched for in several passes over the documents."""
_PIECE = 1 << 21
"""Windows times items compared at once."""


class Items(NamedTuple):
    """A block of benchmark items, ready to be searched for."""

    ids: list
    shingles: list[Counter]
    prints: dict[int, tuple[np.ndarray, np.ndarray]]
    """By length in words: the items' fingerprints and their places in ``ids``."""
    weights: dict[int, float]
    known: np.ndarray
    """Sorted hashes of all shingles."""
    starts: np.ndarray
    """For each known shingle, where its items begin in ``holders``; then the end."""
    holders: np.ndarray
    lengths: np.ndarray
    """Words of each item."""
    totals: np.ndarray
    """Weight of all shingles of each item."""
    rarest: float
    """Weight of a shingle that a single item holds."""


def window_prints(words: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every run of ``length`` word hashes."""
    bits = np.unpackbits(words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))
    return np.packbits(2 * (sums[length:] - sums[:-length]) > length, axis=1, bitorder="little").view("<u8").ravel()


def prepare(ids: list, texts: list[str | None], holding: dict[int, int], n_items: int) -> Items:
    """Index a block of benchmark items; those shorter than a shingle hold none and are never found.

    ``holding`` tells how many of all ``n_items`` items hold each shingle, so that a shingle weighs the same in every block.
    """
    shingles, by_length, lengths = [], defaultdict(list), []
    for at, text in enumerate(texts):
        words = hash_words([text])
        lengths.append(len(words.hashes))
        shingles.append(Counter(windows(words, SHINGLE_WORDS)[0].tolist()))
        if shingles[-1]:
            by_length[len(words.hashes)].append((int(window_prints(words.hashes, len(words.hashes))[0]), at))
    holders = Counter(s for item in shingles for s in item)
    weights = {s: float(np.log1p(n_items / holding[s])) for s in holders}
    prints = {n: (np.array([p for p, _ in found], np.uint64), np.array([a for _, a in found])) for n, found in by_length.items()}
    known = np.array(sorted(holders), np.uint64)
    starts = np.cumsum([0, *(holders[s] for s in known.tolist())])
    pairs = sorted((s, at) for at, item in enumerate(shingles) for s in item)
    totals = np.array([sum(n * weights[s] for s, n in item.items()) for item in shingles])
    return Items(ids, shingles, prints, weights, known, starts, np.array([at for _, at in pairs], np.int64), np.array(lengths), totals, float(np.log1p(n_items)))


class BlockIndex(NamedTuple):
    """For each of eight blocks and each value of it, the fingerprints with that value or one a bit away."""

    starts: np.ndarray
    members: np.ndarray


def _block_keys(prints: np.ndarray) -> np.ndarray:
    return prints.astype("<u8").view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)


def block_index(prints: np.ndarray) -> BlockIndex:
    """Index fingerprints by their blocks and the blocks' one-bit neighbours."""
    keys = (_block_keys(prints)[:, :, None] ^ np.array([0, *(1 << b for b in range(8))])).ravel()
    order = np.argsort(keys, kind="stable")
    return BlockIndex(np.searchsorted(keys[order], np.arange(8 * 256 + 1)), order // 72)


def candidates(prints: np.ndarray, items: np.ndarray, index: BlockIndex) -> Iterator[tuple[int, int]]:
    """All (window, item) places whose fingerprints differ in at most ``RADIUS`` bits, each once."""
    keys = _block_keys(prints).ravel()
    size = index.starts[keys + 1] - index.starts[keys]
    window = np.repeat(np.arange(len(keys)) // 8, size)
    item = index.members[np.repeat(index.starts[keys] - np.cumsum(size) + size, size) + np.arange(len(window))]
    near = np.bitwise_count(prints[window] ^ items[item]) <= RADIUS
    yield from set(zip(window[near].tolist(), item[near].tolist()))


def similarity(found: Counter, item: Counter, weights: dict[int, float], rarest: float) -> float:
    """Weighted Jaccard similarity of a text's shingles and an item's; those that the item lacks weigh as much as the rarest."""
    shared = sum(min(n, found[s]) * weights[s] for s, n in item.items())
    total = sum(max(n, found[s]) * weights[s] for s, n in item.items()) + sum(n for s, n in found.items() if s not in item) * rarest
    return shared / total if total else 0.0


def longer_items(length: int, known: np.ndarray, items: Items) -> list[int]:
    """Items of more than ``length`` words that a text with these ``known`` shingles (places) may be similar to as a whole."""
    size = items.starts[known + 1] - items.starts[known]
    members = items.holders[np.repeat(items.starts[known] - np.cumsum(size) + size, size) + np.arange(size.sum())]
    weights = np.array([items.weights[s] for s in items.known[known].tolist()])
    shared = np.bincount(members, np.repeat(weights, size), minlength=len(items.ids))
    return np.flatnonzero((items.lengths > length) & (shared >= (SIMILARITY - 1e-9) * items.totals)).tolist()


def search(words: np.ndarray, shingles: np.ndarray, items: Items, indexes: dict[int, BlockIndex]) -> dict[int, tuple[float, int, int]]:
    """Best match of each item in one text: {item: (similarity, first word, number of words)}."""
    place = np.searchsorted(items.known, shingles)
    hits = np.flatnonzero(items.known[np.minimum(place, len(items.known) - 1)] == shingles)
    best: dict[int, tuple[float, int, int]] = {}
    for length, (prints, members) in items.prints.items():
        if len(words) < length or not len(hits):
            continue
        # Windows of this length that hold a hit, as runs of first words, in pieces of bounded size.
        marks = np.zeros(len(words) - length + 2, np.int64)
        np.add.at(marks, np.clip(hits - length + SHINGLE_WORDS, 0, len(marks) - 1), 1)
        np.add.at(marks, np.minimum(hits + 1, len(marks) - 1), -1)
        firsts = np.flatnonzero(np.cumsum(marks)[:-1] > 0)
        piece = max(1, _PIECE // len(prints))
        for run in np.split(firsts, np.flatnonzero(np.diff(firsts) > 1) + 1):
            for k in range(0, len(run), piece):
                begin, end = run[k], run[min(k + piece, len(run)) - 1] + length
                for window, item in candidates(window_prints(words[begin:end], length), prints, indexes[length]):
                    first, member = int(begin) + window, int(members[item])
                    bag = Counter(shingles[first : first + length - SHINGLE_WORDS + 1].tolist())
                    alike = similarity(bag, items.shingles[member], items.weights, items.rarest)
                    earlier = best.get(member, (0.0, 0))
                    # Of equally similar places the first counts.
                    if alike >= SIMILARITY and (alike, -first) > (earlier[0], -earlier[1]):
                        best[member] = (alike, first, length)
    if len(hits) and len(words) < items.lengths.max():
        bag = Counter(shingles.tolist())
        for member in longer_items(len(words), place[hits], items):
            alike = similarity(bag, items.shingles[member], items.weights, items.rarest)
            if alike >= SIMILARITY:
                best[member] = (alike, 0, len(words))
    return best


def find_passages(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Return (doc_id, item_id, similarity, first_word, n_words) for each document and item whose passage it holds.

    Whole texts are searched, whatever their letters' case. Null and empty texts, and items of fewer than five words, match nothing. Repeated
    rows each return their matches. The benchmark is the query set: its items go to the tasks in blocks of bounded size,
    one pass over the documents for each.
    """
    names = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, item_id {benchmark.schema[item_id].dataType.simpleString()}"
    schema = f"{names}, similarity double, first_word long, n_words int"
    wanted = benchmark.select(benchmark[item_id].alias("i"), F.lower(text_of(benchmark, item_text)).alias("t")).dropna(subset=["t"])
    n_items = wanted.count()
    passes = max(1, -(-n_items // ITEM_BLOCK))
    wanted = wanted.withColumn("part", F.pmod(F.xxhash64("t"), F.lit(passes)).cast("int"))
    holding = wanted.select("part", "t").mapInPandas(_item_shingles, "part int, shingle long").groupBy("shingle").agg(
        F.count("*").alias("n"), F.collect_set("part").alias("parts")
    )
    texts = docs.select(docs[doc_id].alias("doc_id"), F.lower(text_of(docs, text)).alias("text")).where("text IS NOT NULL")
    found = None
    for part in range(passes):
        rows = wanted.where(F.col("part") == part).collect()
        counts = holding.where(F.array_contains("parts", part)).select("shingle", "n").toPandas()
        held = dict(zip(counts["shingle"].to_numpy(np.int64).view(np.uint64).tolist(), counts["n"].tolist()))
        items = prepare([r["i"] for r in rows], [r["t"] for r in rows], held, n_items)
        matches = texts.mapInPandas(_matcher(items), schema)
        found = matches if found is None else found.union(matches)
    return found


def _item_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each distinct shingle of every item, with the block that the item is in."""
    for batch in batches:
        for part, text in zip(batch["part"], batch["t"]):
            own = np.unique(windows(hash_words([text]), SHINGLE_WORDS)[0])
            yield pd.DataFrame({"part": np.int32(part), "shingle": own.view(np.int64)})


def _matcher(items: Items):
    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        indexes = {length: block_index(prints) for length, (prints, _) in items.prints.items()}
        for batch in batches:
            ids, rows = batch["doc_id"].tolist(), []
            for at, part in blocks(batch["text"].tolist()):
                words = hash_words(part)
                shingles, first = windows(words, SHINGLE_WORDS)
                if not len(items.known) or not len(shingles):
                    continue
                place = np.minimum(np.searchsorted(items.known, shingles), len(items.known) - 1)
                for text in np.unique(words.text[first[items.known[place] == shingles]]).tolist():
                    low, high = np.searchsorted(words.text, [text, text + 1])
                    own = shingles[slice(*np.searchsorted(first, [low, high]))]
                    for item, (alike, word, length) in search(words.hashes[low:high], own, items, indexes).items():
                        rows.append((ids[at + text], items.ids[item], alike, word, length))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return match


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a passage of ``benchmark``; rows without an id stay."""
    return without(docs, find_passages(docs, benchmark, doc_id, text).select("doc_id"), doc_id)
