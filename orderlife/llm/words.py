"""Word and word-window hashes of many texts at once, computed with numpy inside a task.

A word is a run of bytes that are none of space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. Hashes are 64-bit, equal in every process, and depend on the
word alone, so counts from different tasks can be added.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _BASE)


class Words(NamedTuple):
    """The words of a block of texts, in order."""

    hashes: np.ndarray
    """One 64-bit hash per word."""
    text: np.ndarray
    """For each word, the position of its text in the block."""
    n_texts: int


def hash_words(texts: list[str | None]) -> Words:
    """Hash every word of ``texts``; a null or empty text has no words."""
    raw = "\n".join(t or "" for t in texts).encode("utf-8", "replace")
    data = _LOWER[np.frombuffer(raw, np.uint8)]
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), len(texts))
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), len(texts))
    lengths = ends - starts
    body = data[inside[1:-1]]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(body)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    hashes = mix(np.add.reduceat(_BYTE[body] * powers[place], first))
    sizes = np.fromiter((len((t or "").encode("utf-8", "replace")) + 1 for t in texts), np.int64, len(texts))
    return Words(hashes, np.searchsorted(np.cumsum(sizes), starts, side="right"), len(texts))


def blocks(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """Cut a batch into runs of about ``CHUNK_BYTES`` characters, so memory does not follow the batch size."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_BYTES:
            yield start, texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield start, texts[start:]


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words that lie in one text, and the index of each run's first word."""
    count = len(words.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words.hashes[:count].copy()
    for k in range(1, n):
        h = mix(h + _BASE) + words.hashes[k : k + count]
    whole = np.flatnonzero(words.text[:count] == words.text[n - 1 :])
    return mix(h[whole]), whole
