"""Shards of nearly equal bytes, and sequences without conflicts."""

import random
from collections import defaultdict

import pytest

from made_documents import docs_of
from orderlife.llm.packing import best_fit, pack
from orderlife.llm.sharding import grow_tree, shard


@pytest.mark.parametrize("shards", [1, 5, 24])
def test_shards_are_even_and_slots_have_no_gaps(docs_of, shards):
    rng = random.Random(shards)
    texts = ["é" * 20] * 1_500 + ["x" * rng.randrange(200) for _ in range(3_000)] + [None, ""]
    source = ["big"] * 2_000 + [f"s{rng.randrange(9)}" for _ in range(len(texts) - 2_001)] + [None]
    rows = shard(docs_of(texts, source=source), shards).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert {r.doc_id: r.size for r in rows} == {i: len((t or "").encode()) + 8 for i, t in enumerate(texts)}
    slots, size = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert set(slots) == set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) < 0.05 * sum(size.values()) / shards + 400


def test_shards_reach_target_bytes(docs_of):
    rows = shard(docs_of(["x" * 92] * 64), target_bytes=1_600).collect()
    assert {r.shard for r in rows} == {0, 1, 2, 3}


def plain_shards(points, shards, ranges, first=0):
    """Shard of each point (key, size, positions) by a k-d tree that sorts every node."""
    if shards == 1 or not points:
        return {key: first for key, _, _ in points}
    widest = max((0, 1), key=lambda d: (max(p[2][d] for p in points) - min(p[2][d] for p in points)) / ranges[d])
    points = sorted(points, key=lambda p: p[2][widest])
    left = shards // 2
    wanted, below, at = sum(p[1] for p in points) * left / shards, 0, 0
    while below + points[at][1] < wanted:
        below, at = below + points[at][1], at + 1
    at += wanted - below > points[at][1] / 2
    return plain_shards(points[:at], left, ranges, first) | plain_shards(points[at:], shards - left, ranges, first + left)


@pytest.mark.parametrize("shards", [7, 600])
def test_shards_equal_those_of_a_plain_tree(spark, shards):
    rng = random.Random(shards)
    points = [(i, rng.randrange(1, 90), (rng.random() * 1_000, rng.random() ** 3)) for i in range(3_000)]
    ranges = [max(p[2][d] for p in points) - min(p[2][d] for p in points) for d in (0, 1)]
    table = spark.createDataFrame([(k, s, list(at)) for k, s, at in points], "key long, size long, at array<double>").cache()
    tree = grow_tree(table, 2, shards)
    assert dict(table.select("key", tree.shard_of(table["at"])).collect()) == plain_shards(points, shards, ranges)


def test_packing_keeps_every_word_and_every_rule(docs_of):
    rng = random.Random(1)
    texts = [" ".join(["w"] * rng.choice([0, 3, 40, 99, 100, 101, 350])) for _ in range(300)] + [None]
    source = [rng.choice(["big", "big", f"s{i}"]) for i in range(300)] + [None]
    rows = pack(docs_of(texts, source=source), capacity=100).collect()
    words, held = defaultdict(list), defaultdict(list)
    for r in rows:
        words[r.doc_id] += range(r.first_word, r.first_word + r.n_words)
        held[r.sequence].append(r)
    for i, text in enumerate(texts):
        assert sorted(words.pop(i, [])) == list(range(len((text or "").split())))
    for pieces in held.values():
        places = [p for r in pieces for p in range(r.position, r.position + r.n_words)]
        assert len(set(places)) == len(places) and max(places) < 100
        assert len({source[r.doc_id] for r in pieces}) == len({texts[r.doc_id] for r in pieces}) == len(pieces)


def test_best_fit_takes_the_tightest_compatible_sequence():
    pieces = best_fit([70, 60, 50, 25], ["a", "b", "c", "a"], [None] * 4, 100)
    assert {p[0]: p[3] for p in pieces} == {0: 0, 1: 1, 2: 2, 3: 1}
