"""Near duplicates against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from made_documents import docs_of
from orderlife.llm.components import connected_components
from orderlife.llm.near_duplicates import keep_one_per_group, linked_fingerprints, near_duplicate_groups, search_keys


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest reachable place for each fingerprint, by comparing all pairs again and again."""
    group = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if group[j] < group[i] and (a ^ b).bit_count() <= 3:
                    group[i], changed = group[j], True
    return group


def test_groups_equal_brute_force(docs_of):
    rng = random.Random(3)
    texts = [None, "", "Ärger  im Haus", "ärger im Haus", "one", "ONE", "a b\x0bc", " "]
    for _ in range(40):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(300, 600))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
            texts.append("\n".join(words).upper())
    rows = near_duplicate_groups(docs_of(texts)).collect()
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(prints)
    assert len(set(groups)) < len(texts) - 15
    assert {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in rows} == {(i, p, g) for i, (p, g) in enumerate(zip(prints, groups))}


def test_every_pair_within_three_bits_shares_a_key():
    rng = np.random.default_rng(1)
    a = rng.integers(-(2**63), 2**63, 3_000)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 4), replace=False)) for _ in a]
    b = (a.view(np.uint64) ^ np.array(flips, np.uint64)).view(np.int64)
    keys = [[set() for _ in a] for _ in range(2)]
    for side, prints in enumerate((a, b)):
        for rows, found in search_keys(prints, side):
            for row, key in zip(rows.tolist(), found.tolist()):
                keys[side][row].add(key)
    assert all(x & y for x, y in zip(*keys))


def test_unrelated_fingerprints_hardly_ever_share_a_key():
    prints = np.random.default_rng(2).integers(-(2**63), 2**63, 100_000)
    one, other = (np.concatenate([key for _, key in search_keys(prints, side)]) for side in (0, 1))
    values, counts = np.unique(one, return_counts=True)
    place = np.minimum(np.searchsorted(values, other), len(values) - 1)
    shared = counts[place][values[place] == other].sum()
    # Each fingerprint shares its three keys of equal segments with itself.
    assert shared - 3 * len(prints) < 2e-8 * len(prints) ** 2


def test_search_keys_are_never_broadcast(spark, capsys):
    linked_fingerprints(spark.range(1_000).withColumnRenamed("id", "fingerprint")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(1, 61)} | {101: 100}


def test_one_document_of_each_group_stays(docs_of):
    long = "the quick brown fox jumps over the lazy dog again and again until night falls"
    docs = docs_of([long, long, "something else entirely", long.upper(), "something else entirely", None], ids=[4, 2, 7, 9, 7, None])
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect() if r.text) == [(2, long), (7, "something else entirely")]
