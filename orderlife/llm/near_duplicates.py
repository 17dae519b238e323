"""Near-duplicate documents by SimHash, with candidates found through a Golay code.

A document's fingerprint has 64 bits; two documents are linked if their fingerprints differ in at most
three. The fingerprint is cut into three segments of 22, 21 and 21 bits. Three differing bits can lie in three ways:

- all in one segment: the other two are equal, and are the key;
- in two segments, one of which has a single one: the key is the equal segment and that one's codeword;
- one in each segment: the key is the codewords of all three.

The binary Golay code makes "one difference" an equality. Every 23-bit word lies within three bits of exactly one of
4,096 codewords. The codewords of a segment's one-bit neighbours are six at most, and include the codeword of any
segment one bit away. So one side of the join takes the plain codeword and the other all near ones. One difference also changes
whether the number of set bits is odd, which the key holds too. Keys have 34 bits or more, so that
unrelated fingerprints hardly ever meet.

Documents with equal fingerprints are joined before the search, so copies never meet in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlife.llm.components import connected_components
from orderlife.llm.shared import stored, text_of, without

MAX_BITS = 3
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GOLAY_GENERATOR = 0b110001110101
_PIECE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash over all shingles of a text, repeats included; 0 for a text without words.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes (seed 42). A text of fewer
    words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[: n - 1])).tolist()
    stops = (ends[-n:] - 1).tolist()
    digest, total = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for k in range(0, n, _PIECE):
        hashes = [digest(joined[i:j], 42) for i, j in zip(starts[k : k + _PIECE], stops[k : k + _PIECE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhashes(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return simhashes(text)


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word, as a polynomial over two elements, by the generator."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return rest


def _error_patterns() -> np.ndarray:
    """For each remainder, the error of at most three bits that leaves it."""
    errors = np.array([sum(1 << p for p in places) for weight in range(4) for places in combinations(range(23), weight)])
    table = np.zeros(1 << 11, np.int64)
    table[_remainders(errors)] = errors
    return table


_ERRORS = _error_patterns()


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """12-bit index of the Golay codeword nearest to each 23-bit word."""
    return (words ^ _ERRORS[_remainders(words)]) >> 11


def near_indices(words: np.ndarray) -> np.ndarray:
    """Codeword indices of each word and its one-bit neighbours: six columns, -1 where there are fewer."""
    flips = np.concatenate(([0], 1 << np.arange(23)))
    found = np.sort(codeword_indices(words[:, None] ^ flips), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return -np.sort(-found, axis=1)[:, :6]


def _joined(*columns: np.ndarray) -> np.ndarray:
    """Every combination of one codeword index from each column group, as one number; -1 if any is missing."""
    keys = columns[0]
    for near in columns[1:]:
        both = (keys[:, :, None] << 12) + near[:, None, :]
        keys = np.where((keys[:, :, None] < 0) | (near[:, None, :] < 0), -1, both).reshape(len(keys), -1)
    return keys


def search_keys(fingerprints: np.ndarray, side: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row, key) arrays for side 0 or 1; fingerprints within three bits share a key on opposite sides."""
    bits = fingerprints.astype(np.int64).view(np.uint64)
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    exact, near = [codeword_indices(p)[:, None] for p in parts], [near_indices(p) for p in parts]
    odd = [(np.bitwise_count(p).astype(np.int64) + side) % 2 for p in parts]
    found = [(parts[i] << 22 | parts[j])[:, None] for i, j in combinations(range(3), 2)]
    for i, j in permutations(range(3), 2):
        codes = near[j] if side else exact[j]
        found.append(np.where(codes < 0, -1, (parts[i] << 1 | odd[j])[:, None] << 12 | codes))
    codes = _joined(exact[0], near[1], near[2]) if side else _joined(near[0], exact[1], exact[2])
    found.append(np.where(codes < 0, -1, (odd[0] << 2 | odd[1] << 1 | odd[2])[:, None] << 36 | codes))
    for way, keys in enumerate(found):
        row, column = np.nonzero(keys >= 0)
        yield row, (way << 44) + keys[row, column]


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (a, b), a < b, of the distinct values in column ``fingerprint`` that differ in ``max_bits`` bits or fewer."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the three segments guarantee pairs of up to {MAX_BITS} differing bits, not {max_bits}")

    def keyed(side: int, name: str) -> DataFrame:
        def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                values = batch["fingerprint"].to_numpy()
                for row, key in search_keys(values, side):
                    yield pd.DataFrame({"key": key, name: values[row]})

        return fingerprints.select("fingerprint").mapInPandas(keys, f"key long, {name} long")

    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    # Each fingerprint has dozens of keys, which Spark's size estimate leaves out: unless told otherwise it broadcasts them all.
    return keyed(0, "a").join(keyed(1, "b").hint("merge"), "key").where(close).select("a", "b").distinct()


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """Return one row per document: its id, fingerprint and ``component_id``, the smallest id reachable over links.

    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows each return a row.
    Rows without an id belong to a group but never name it; a group of such rows alone has a null
    ``component_id``. Further columns of ``docs`` are not read. An empty table gives an empty result.
    """
    marked = stored(docs.select(docs[doc_id].alias("doc_id"), fingerprint(text_of(docs, text), shingle_words).alias("fingerprint")))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    roots = connected_components(linked_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = stored(distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Of repeated rows one stays. Rows without an id stay.
    """
    groups = near_duplicate_groups(docs, doc_id, text, **options)
    kept = without(docs, groups.where("doc_id != component_id").select("doc_id"), doc_id)
    # Whole rows are compared only where an id occurs more than once.
    repeated = groups.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_repeated_id"))
    several = kept.join(repeated, kept[doc_id] == repeated["_repeated_id"], "left_semi").dropDuplicates([doc_id, text])
    return without(kept, repeated, doc_id).union(several)
