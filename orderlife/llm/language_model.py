"""How much a text reads like a target part of the corpus: cross-entropy difference of two n-gram models.

A target model and a background model are counted together over all documents and share one vocabulary, so their
losses on a word can be subtracted. A text's score is the mean difference per word: above zero, the target model
predicts it better than the background model does.

Every word and every pair of words counts, however rare. A text's loss is a sum of terms for its words and pairs. Those of
common words and pairs, of which there are at most ``1 / COMMON_WORD`` and ``1 / COMMON_PAIR``, are counted first and sent
to every task. Every other occurrence is shuffled once, together with its text, to the bucket of its word or pair, where
it is both counted and scored, so no table of rare pairs is ever stored or joined. Rows of that shuffle hold many
occurrences each, packed as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlife.llm.shared import stored, text_of
from orderlife.llm.words import Words, blocks, hash_words, windows

COMMON_WORD = 1e-6
COMMON_PAIR = 1e-6
"""Shares of all words from which on a word or pair is counted first and sent to every task. They do not change any result."""
SMOOTHING = 50.0
"""Weight of the simpler model against observed counts: single words against pairs, background against target."""
BUCKET_WORDS = 1 << 21
"""Words of the corpus for each bucket."""
_GATHER = 1 << 20
_REPEATED = 8
"""Times that a pair must occur in a run of ``4 * _GATHER`` words to be considered common."""
_NUMBER_BITS = 20
_TARGET, _COUNTED, _LAST = 1, 2, 4
"""Marks of an occurrence: in a target text, in a text that is counted, at the end of its text."""


class Common(NamedTuple):
    """Common words and pairs as sorted hashes, with one more row of counts for all that are not common."""

    words: np.ndarray
    seen: np.ndarray
    """Occurrences of each word in target texts and in all."""
    pairs: np.ndarray
    joint: np.ndarray
    """Occurrences of each pair in target texts and in all."""


class Totals(NamedTuple):
    """Size of the corpus: words in target texts, words in all, distinct words."""

    target: int
    every: int
    distinct: int

    def alone(self, seen: np.ndarray) -> np.ndarray:
        """Chances of words with these counts (target, all) under both models, whatever the word before."""
        background = (seen[:, 1] + 1) / (self.every + self.distinct + 1)
        return np.column_stack([(seen[:, 0] + SMOOTHING * background) / (self.target + SMOOTHING), background])


def _find(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in the sorted ``known``, or their count."""
    if not len(known):
        return np.zeros(len(keys), np.int64)
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[place] == keys, place, len(known))


def _tally(keys: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, their occurrences in counted texts (target, all), and each entry's place among them."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))[: len(keys)]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    counted = (marks & _COUNTED) > 0
    both = (counted & ((marks & _TARGET) > 0), counted)
    return ranked[new], np.column_stack([np.bincount(place, b, minlength=int(new.sum())) for b in both]), place


def _gathered(batches: Iterator[pd.DataFrame], entries, size: int) -> Iterator[list[np.ndarray]]:
    """Join the arrays that ``entries(words, mark of each word)`` makes of each block, about ``size`` words at a time."""
    held, count = [], 0
    for batch in batches:
        marks = batch["marks"].to_numpy(np.uint8)
        for at, part in blocks(batch["text"].tolist()):
            words = hash_words(part)
            held.append(entries(words, marks[at + words.text]))
            count += len(words.hashes)
            if count >= size:
                yield [np.concatenate(c) for c in zip(*held)]
                held, count = [], 0
    if count:
        yield [np.concatenate(c) for c in zip(*held)]


def _pairs(words: Words, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, first = windows(words, 2)
    return keys, marks[first]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of every word, and of the pairs that are repeated often nearby."""
    for words, marks, pairs, pair_marks in _gathered(batches, lambda w, m: (w.hashes, m, *_pairs(w, m)), 4 * _GATHER):
        for pair, keys, own in ((False, words, marks), (True, pairs, pair_marks)):
            found, seen, _ = _tally(keys, own)
            kept = seen[:, 1] >= (_REPEATED if pair else 1)
            target, total = seen[kept].astype(np.int64).T
            yield pd.DataFrame({"pair": pair, "key": found[kept].view(np.int64), "target": target, "total": total})


def _sorted_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A bounded table of counts as sorted keys and their (target, total), with a row of zeros at the end."""
    rows = counts.select("key", "target", "total").toPandas()
    keys = rows["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.vstack([rows[["target", "total"]].to_numpy(float)[order], np.zeros((1, 2))])


def _find_common(texts: DataFrame, common_word: float, common_pair: float) -> tuple[Common, Totals]:
    """Count the common words and pairs exactly, and the size of the corpus."""
    shape = "pair boolean, key long, target long, total long"
    sums = [F.sum(c).alias(c) for c in ("target", "total")]
    counts = stored(texts.where(F.col("marks") >= _COUNTED).mapInPandas(_count, shape).groupBy("pair", "key").agg(*sums))
    words = counts.where("NOT pair")
    totals = Totals(*words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("target", "total")], F.count("*")).first())
    hashes, seen = _sorted_counts(words.where(F.col("total") >= common_word * totals.every))
    often = _sorted_counts(counts.where("pair").where(F.col("total") >= common_pair * totals.every))[0]
    sent = texts.sparkSession.sparkContext.broadcast(often)

    def count_often(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = sent.value
        seen = np.zeros((len(known) + 1, 2), np.int64)
        for keys, marks in _gathered(batches, _pairs, _GATHER):
            place = _find(known, keys)
            seen[:, 0] += np.bincount(place[(marks & _TARGET) > 0], minlength=len(seen))
            seen[:, 1] += np.bincount(place, minlength=len(seen))
        held = np.flatnonzero(seen[:-1, 1])
        yield pd.DataFrame({"key": known[held].view(np.int64), "target": seen[held, 0], "total": seen[held, 1]})

    exact = texts.where(F.col("marks") >= _COUNTED).mapInPandas(count_often, "key long, target long, total long").groupBy("key").agg(*sums)
    return Common(hashes, seen, *_sorted_counts(exact)), totals


def _planes(codes: np.ndarray) -> bytes:
    """Numbers below 2**32 as four runs of bytes, of which compression removes the upper ones."""
    return codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _dealt(bucket: np.ndarray, codes: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(bucket, packed codes, bytes of each column) for every bucket that has entries."""
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    codes, *columns = (column[order] for column in (codes, *columns))
    for b, start, end in zip(found.tolist(), starts, [*starts[1:], len(order)]):
        yield b, _planes(codes[start:end]), *(column[start:end].tobytes() for column in columns)


def score(
    docs: DataFrame, target: Column, counted: Column | None = None, doc_id: str = "doc_id", text: str = "text",
    common_word: float = COMMON_WORD, common_pair: float = COMMON_PAIR, bucket_words: int = BUCKET_WORDS,
) -> DataFrame:
    """Return one row per document: (doc_id, n_words, target_loss, background_loss, score).

    ``target`` is true for the documents to resemble. Both models are counted over the documents where ``counted`` is
    true, by default all; the others are scored only. Null counts as false in both. Losses are means per word in nats
    and ``score`` is background minus target. Null and empty texts have no losses and score 0. Repeated rows each
    count and each return a row; other columns are not read. ``docs`` is read three times, so pass a stored table.
    """
    if common_word < 2.0**-_NUMBER_BITS:
        raise ValueError(f"common_word must be at least {2.0**-_NUMBER_BITS}")
    flags = [F.coalesce(c, F.lit(False)).cast("int") * mark for c, mark in ((target, _TARGET), (F.lit(True) if counted is None else counted, _COUNTED))]
    texts = docs.select(docs[doc_id].cast("string").alias("id"), text_of(docs, text).alias("text"), (flags[0] + flags[1]).alias("marks"))
    common, totals = _find_common(texts, common_word, common_pair)
    buckets = 1 << (totals.every // bucket_words).bit_length()
    sent = docs.sparkSession.sparkContext.broadcast(tuple(common))

    def gains(joint: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """Terms of pairs that occur ``joint`` times, whose second words have the chances ``alone``."""
        return -np.log1p(joint / (SMOOTHING * alone))

    def bucket_of(keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64(buckets - 1)).astype(np.int64)

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sum the common terms of each text, and deal its other words and pairs to their buckets; a part is a run of texts."""
        known = Common(*sent.value)
        alone = totals.alone(known.seen)
        single = np.column_stack([-np.log(alone), np.log1p(known.seen / SMOOTHING)])
        single[-1] = 0
        part, ids, sums, pairs, words = TaskContext.get().partitionId() << 32, [], [], [], []

        def rows() -> pd.DataFrame:
            found = [(b, part, None, codes, None, keys) for b, codes, keys in _dealt(*(np.concatenate(c) for c in zip(*pairs)))]
            found += [(b, part, None, *packed) for b, *packed in _dealt(*(np.concatenate(c) for c in zip(*words)))]
            found.append((part % buckets, part, ids, np.concatenate(sums).tobytes(), None, None))
            return pd.DataFrame(found, columns=["bucket", "part", "ids", "data", "second", "pairs"])

        for batch in batches:
            names, marks = batch["id"].tolist(), batch["marks"].to_numpy(np.int64)
            for at, block in blocks(batch["text"].tolist()):
                own = hash_words(block)
                number = _find(known.words, own.hashes)
                rare = number == len(known.words)
                last = np.append(own.text[1:] != own.text[:-1], True)[: len(own.text)]
                loss = single[number, :2] + np.where(last[:, None], 0.0, single[number, 2:])
                keys, second = windows(own, 2)
                second = second + 1
                place = _find(known.pairs, keys)
                near = (place < len(known.pairs)) & ~rare[second]
                loss[second[near]] += gains(known.joint[place[near]], alone[number[second[near]]])
                codes = (own.text + len(ids)) << 3 | marks[at + own.text] | last * _LAST
                far = ~near & ~rare[second]
                packed = keys[far] >> np.uint64(_NUMBER_BITS) << np.uint64(_NUMBER_BITS) | number[second[far]].astype(np.uint64)
                pairs.append((bucket_of(keys[far]), codes[second[far]], packed))
                before = np.zeros(len(own.hashes), np.uint64)
                before[second] = keys
                words.append((bucket_of(own.hashes[rare]), codes[rare], own.hashes[rare], before[rare]))
                sums.append(np.column_stack([np.bincount(own.text, c, minlength=len(block)) for c in (None, *loss.T)]))
                ids += names[at : at + len(block)]
                if sum(len(e[0]) for e in pairs + words) > _GATHER:
                    yield rows()
                    part, ids, sums, pairs, words = part + 1, [], [], [], []
        if ids:
            yield rows()

    def look_up(key: tuple, entries: pd.DataFrame) -> pd.DataFrame:
        """Count the words and pairs of a bucket, and return the sums of their terms for each text of each part."""
        alone = totals.alone(sent.value[1])
        whole = entries["pairs"].isna()
        found = [(part, ids, data, None) for part, ids, data in entries.loc[whole, ["part", "ids", "data"]].itertuples(index=False)]
        for own, rare in ((entries[~whole & entries["second"].isna()], False), (entries[~whole & entries["second"].notna()], True)):
            if not len(own):
                continue
            each = [_from_planes(data) for data in own["data"]]
            codes = np.concatenate(each)
            pairs = np.frombuffer(b"".join(own["pairs"]), np.uint64)
            joined, joint, place = _tally(pairs, codes)
            if rare:
                _, seen, word = _tally(np.frombuffer(b"".join(own["second"]), np.uint64), codes)
                chance = totals.alone(seen)[word]
                terms = -np.log(chance) + np.where((codes & _LAST)[:, None] > 0, 0.0, np.log1p(seen / SMOOTHING)[word])
                terms += np.where(pairs[:, None] > 0, gains(joint[place], chance), 0.0)
            else:
                terms = gains(joint, alone[(joined & np.uint64((1 << _NUMBER_BITS) - 1)).astype(np.int64)])[place]
            ends = np.cumsum([len(e) for e in each])
            for part, start, end in zip(own["part"], [0, *ends[:-1]], ends):
                text, inverse = np.unique(codes[start:end] >> 3, return_inverse=True)
                sums = np.column_stack([np.bincount(inverse, c) for c in terms[start:end].T]).astype(np.float32)
                found.append((part, None, _planes(text), sums.tobytes()))
        return pd.DataFrame(found, columns=["part", "ids", "data", "sums"])

    def finish(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Add up the terms of each text of a part."""
        whole = rows["sums"].isna()
        ids, data = rows.loc[whole, ["ids", "data"]].iloc[0]
        total = np.frombuffer(data, float).reshape(-1, 3).copy()
        for text, sums in rows.loc[~whole, ["data", "sums"]].itertuples(index=False):
            total[_from_planes(text), 1:] += np.frombuffer(sums, np.float32).reshape(-1, 2)
        means = total[:, 1:] / np.maximum(total[:, :1], 1)
        return pd.DataFrame({"id": list(ids), "n_words": total[:, 0].astype(np.int64), "target_loss": means[:, 0], "background_loss": means[:, 1]})

    begun = texts.mapInPandas(begin, "bucket long, part long, ids array<string>, data binary, second binary, pairs binary")
    looked = begun.groupBy("bucket").applyInPandas(look_up, "part long, ids array<string>, data binary, sums binary")
    done = looked.groupBy("part").applyInPandas(finish, "id string, n_words long, target_loss double, background_loss double")
    losses = [F.when(F.col("n_words") > 0, F.col(c)).alias(c) for c in ("target_loss", "background_loss")]
    return done.select(F.col("id").cast(docs.schema[doc_id].dataType).alias("doc_id"), "n_words", *losses).withColumn(
        "score", F.coalesce(F.col("background_loss") - F.col("target_loss"), F.lit(0.0))
    )
