"""Benchmark passages planted in made-up documents."""

import random

import numpy as np

from made_documents import docs_of
from orderlife.llm import decontamination
from orderlife.llm.decontamination import RADIUS, block_index, candidates, drop_contaminated, find_passages


def test_planted_passages_are_found(spark, docs_of):
    rng = random.Random(5)
    word = lambda: f"é{rng.randrange(5_000)}"
    items = [[word() for _ in range(rng.choice([8, 20, 60]))] for _ in range(30)] + [["too", "short"]]
    texts, planted = [None, ""], set()
    for i in range(2, 120):
        text = [word() for _ in range(rng.randrange(5, 300))]
        if i % 3 == 0:
            item = rng.randrange(30)
            passage = list(items[item])
            if len(passage) == 60:
                passage[rng.choice([0, 59])] = "other"
            at = rng.randrange(len(text))
            text[at:at] = [w.upper() for w in passage]
            planted.add((i, item))
        texts.append(" \n".join(text))
    docs = docs_of(texts)
    benchmark = spark.createDataFrame([*[(i, " ".join(w)) for i, w in enumerate(items)], (90, None)], "item_id long, text string")
    rows = find_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == planted
    assert all(r.similarity >= 0.8 for r in rows)
    left = {r.doc_id for r in drop_contaminated(docs, benchmark).collect()}
    assert left == set(range(120)) - {d for d, _ in planted}
    assert find_passages(docs, benchmark.limit(0)).count() == 0


def test_matches_do_not_depend_on_the_number_of_blocks(spark, docs_of, monkeypatch):
    rng = random.Random(6)
    common = [f"shared{i}" for i in range(8)]
    items = [[f"w{rng.randrange(900)}" for _ in range(22)] + (common if i % 2 else []) for i in range(40)]
    texts = []
    for item in items * 3:
        edited = list(item)
        for _ in range(rng.randrange(3)):
            edited[rng.choice([0, 1, len(item) - 1])] = "other"
        texts.append(" ".join(["before", *edited, "after"]))
    docs, benchmark = docs_of(texts), spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    whole = set(find_passages(docs, benchmark).collect())
    monkeypatch.setattr(decontamination, "ITEM_BLOCK", 9)
    assert set(find_passages(docs, benchmark).collect()) == whole
    assert 50 < len(whole) < len(texts), "some edits leave too little of an item, others do not"


def test_texts_shorter_than_an_item_are_compared_whole(spark, docs_of):
    items = [[f"{name}{i}" for i in range(40)] for name in "ab"]
    docs = docs_of([" ".join(w) for w in (items[0][:-1], items[0][1:], items[1][:34], items[1][:20], items[1][:4])])
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r for r in find_passages(docs, benchmark).collect()}
    assert set(rows) == {(0, 0), (1, 0), (2, 1)}
    assert abs(rows[0, 0].similarity - 35 / 36) < 1e-9 and rows[0, 0].n_words == 39


def test_all_fingerprints_within_the_radius_are_candidates():
    rng = np.random.default_rng(4)
    items = rng.integers(0, 2**63, 60).astype(np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 25), replace=False)) for _ in range(600)]
    prints = np.repeat(items, 10) ^ np.array(flips, np.uint64)
    near = {(i, j) for i, j in zip(*np.nonzero(np.bitwise_count(prints[:, None] ^ items) <= RADIUS))}
    assert set(candidates(prints, items, block_index(items))) == near
