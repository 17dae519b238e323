"""Token counts against a plain search for the cheapest segmentation."""

import random
from functools import cache

from made_documents import docs_of
from orderlife.llm.token_counts import PRE_TOKEN, count_pieces, count_tokens, piece_costs

PIECES = [bytes([b]) for b in b" abcde'"] + [b"ab", b"abc", b"cd", b"bcde", b" a", b"de"] + [bytes([b]) for b in range(256) if b not in b" abcde'"]


def plain_count(word):
    costs = {p: c for p, c in piece_costs(PIECES).items() if c < float("inf")}

    @cache
    def best(end):
        return min(((best(s)[0] + costs[word[s:end]], best(s)[1] + 1) for s in range(end) if word[s:end] in costs), default=(0.0, 0))

    return best(len(word))[1]


def test_counts_equal_plain_search():
    rng = random.Random(9)
    words = {bytes(rng.choice(b" abcde") for _ in range(rng.randrange(1, 12))) for _ in range(500)}
    assert count_pieces(words, piece_costs(PIECES)) == {w: plain_count(w) for w in words}


def test_counts_of_documents(docs_of):
    texts = [None, "", " ", "abc  abcde\n\nédéd abc's", "a" * 100_000, "abc cde " * 20_000]
    rows = {r.doc_id: r.n_tokens for r in count_tokens(docs_of(texts), PIECES).collect()}
    assert rows[0] == rows[1] == 0 and rows[4] == 100_000
    assert rows[3] == sum(plain_count(p.encode()) for p in PRE_TOKEN.findall(texts[3]))
    assert rows[5] == plain_count(b"abc") + 20_000 * plain_count(b" cde") + 19_999 * plain_count(b" abc") + plain_count(b" ")
