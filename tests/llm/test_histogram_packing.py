"""Packing by length histogram: every token in one piece, sequences without gaps and nearly without room left."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from made_documents import docs_of
from orderlife.llm.histogram_packing import encode, pack, pack_lengths
from orderlife.llm.jobs import BYTE_LEVEL_FILE

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE)


@given(st.dictionaries(st.integers(1, 20), st.integers(0, 30)))
def test_patterns_fill_all_sequences(counts):
    documents, sequences = Counter(), defaultdict(dict)
    for pattern in pack_lengths(counts, 20):
        for k in range(pattern.count):
            documents[pattern.length] += 1
            done = 0
            for start, n, sequence, offset in pattern.later(k).pieces:
                assert start == done and offset not in sequences[sequence]
                sequences[sequence][offset] = n
                done += n
            assert done == pattern.length
    assert documents == Counter({length: n for length, n in counts.items() if n})
    for held in sequences.values():
        assert sum(held.values()) <= 20 and all(sum(held[o] for o in held if o < offset) == offset for offset in held)
    assert len(sequences) == -(-sum(length * n for length, n in counts.items()) // 20)


def test_patterns_do_not_grow_with_documents():
    rng = random.Random(6)
    counts = {length: rng.randrange(1, 1_000) for length in range(1, 2_048)}
    few, many = (len(pack_lengths({length: n * times for length, n in counts.items()}, 2_048)) for times in (1, 1_000_003))
    assert many < 1.2 * few


def test_pieces_hold_all_tokens(docs_of):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["two words", "it's", "Größe", "\n\n", "12,5", "<|endoftext|>"], k=rng.randrange(1, 90))) for _ in range(200)]
    texts += [None, "", " ", "many words " * 2_000, *["same text here"] * 300]
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack(encode(docs_of(texts), VOCABULARY), capacity=100).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        pieces[row.doc_id].append((row.start, ids, row.doc_tokens))
        sequences[row.sequence].append((row.offset, len(ids)))
    for doc_id, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces[doc_id])
        assert [i for _, ids, _ in own for i in ids] == expected
        assert all(ids == expected[start : start + len(ids)] and n == len(expected) for start, ids, n in own)
    for held in sequences.values():
        held.sort()
        assert [offset for offset, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
    room = [100 - sum(n for _, n in held) for held in sequences.values()]
    assert min(room) >= 0 and sum(room) < 100


def test_odd_rows(docs_of):
    docs = docs_of([None, "same", "same", ""], ids=[None, 3, 3, 4])
    found = [(row.doc_id, row.doc_tokens) for row in pack(encode(docs, VOCABULARY)).collect()]
    assert Counter(found) == Counter([(None, 1), (3, 2), (3, 2), (4, 1)])
    assert pack(encode(docs.limit(0), VOCABULARY)).count() == 0
