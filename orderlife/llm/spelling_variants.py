"""Rare spellings of frequent words, found by exact signatures instead of comparing all words.

Two words are near if one inserted, deleted or replaced letter turns one into the other. As sets of numbered letters
("letter" is l1 e1 t1 t2 e2 r1), near words differ in at most two members: two binary vectors with a Hamming distance of at most two.
Members are dealt to parts by a hash, and a difference of two members touches at most two parts. So for some choice of two
parts, near words agree on all the others. A word has one signature for each choice, made of the members in the other parts.

One changed letter also leaves the first three letters of a word as they were, or else its last three. Each signature is therefore
joined once with the first and once with the last letters, which keeps apart words that merely use the same letters. Words meet by
an equality join on these keys, and each pair that meets is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2, log10

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlife.llm.shared import stored, text_of
from orderlife.llm.words import blocks, mix

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
DISTANCE = 2
"""Members by which near words can differ: a replaced letter is one less and one more."""
PARTS = 4
ENDS = 3
"""Letters at either end of a word that join its signatures; a word must have twice as many and one more."""
LEAST_LETTERS = 7
TIMES = 10
"""How much more frequent a word must be to count as the form of a near one."""
HELD_WORDS = 500_000
"""Words that a task counts before it passes their counts on."""


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """Return (word, n) for all runs of Latin letters of at least ``least_letters``; A-Z count as a-z. Null texts have none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for _, part in blocks(batch["text"].tolist()):
                # Lower-casing bytes changes A-Z alone.
                words = LETTERS.findall("\n".join(t or "" for t in part).encode().lower().decode())
                found.update(word for word in words if len(word) >= least_letters)
                if len(found) > HELD_WORDS:
                    yield pd.DataFrame(found.items(), columns=["word", "n"])
                    found.clear()
        yield pd.DataFrame(found.items(), columns=["word", "n"])

    counted = docs.select(text_of(docs, text).alias("text")).mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def signatures(words: list[str]) -> np.ndarray:
    """One row of keys per word; near words have a key in common."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    word, starts = np.repeat(np.arange(len(words)), sizes), np.cumsum(sizes) - sizes
    order = np.lexsort((letters, word))
    ranked = letters[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(word) > 0) | (ranked[1:] != ranked[:-1]))))
    number = np.arange(len(letters)) - np.repeat(first, np.diff([*first, len(letters)]))
    members = mix((ranked << np.uint64(16)) + number.astype(np.uint64) + np.uint64(1))
    parts = np.zeros((len(words), PARTS), np.uint64)
    np.add.at(parts, (word, (members % np.uint64(PARTS)).astype(np.int64)), members)
    ends = []
    for side, at in enumerate((starts, starts + sizes - ENDS)):
        key = np.full(len(words), side, np.uint64)
        for k in range(ENDS):
            key = mix(key + letters[at + k] + np.uint64(2))
        ends.append(key)
    kept = [mix(parts[:, list(choice)].sum(axis=1, dtype=np.uint64) + np.uint64(i)) for i, choice in enumerate(combinations(range(PARTS), PARTS - DISTANCE))]
    return np.column_stack([signature + end for signature in kept for end in ends])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words among ``words`` (word, n), which are distinct: (word, other, n, other_n), once in either order."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = signatures(batch["word"].tolist())
                yield batch.loc[batch.index.repeat(found.shape[1])].assign(key=found.view(np.int64).ravel())

    keyed = stored(words.select("word", "n").mapInPandas(keys, "word string, n long, key long"))
    other = keyed.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = (F.col("word") < F.col("other")) & (F.levenshtein("word", "other", 1) == 1)
    pairs = keyed.join(other, "key").where(near).select("word", "other", "n", "other_n").distinct()
    both = [F.struct(*[F.col(c).alias(name) for c, name in zip(order, pairs.columns)]) for order in (pairs.columns, ["other", "word", "other_n", "n"])]
    return pairs.select(F.inline(F.array(*both)))


def group_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """The usual form of each of ``words`` (word, n): (word, form, root, n, n_near, form_n).

    ``form`` is the most frequent near word, of equally frequent ones the first in code-point order, if it is at least ``times`` as
    frequent as the word; otherwise null. ``root`` is where the forms lead, the word itself if it has none. Words have at least
    seven letters, each in one row.
    """
    words = stored(words.select("word", "n"))
    best = F.min_by("other", F.struct(-F.col("other_n"), F.col("other")))
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.max("other_n").alias("form_n"), best.alias("form"))
    usual = F.col("form_n") >= times * F.col("n")
    found = stored(
        words.join(nearest, "word", "left").select(
            "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n")
        )
    )
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each form is ``times`` as frequent as the one before, which bounds the length of the way; every round doubles what is covered.
    steps = log10(words.agg(F.max("n")).first()[0] or 1) / log10(times)
    for _ in range(ceil(log2(max(1, steps)))):
        roots = stored(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
