"""Spelling variants against a comparison of all words with each other."""

import random

from made_documents import docs_of
from orderlife.llm.spelling_variants import count_words, group_variants


def one_edit_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    near = {word: [other for other in counts if one_edit_apart(word, other)] for word in counts}
    best = {word: min(others, key=lambda o: (-counts[o], o), default=None) for word, others in near.items()}
    forms = {word: form if form and counts[form] >= 10 * counts[word] else None for word, form in best.items()}
    rows = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, form, root, counts[word], len(near[word]), counts[form] if form else None))
    return rows


def test_variants_equal_plain_comparison(spark):
    rng = random.Random(8)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices("abcdeé", k=rng.randrange(8, 12)))
        n = 10 ** rng.randrange(5)
        counts[word] = n
        # A chain of made misspellings, each rarer than the one before.
        for _ in range(8):
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            word = word[:at] + ("" if kind == 0 else rng.choice("abcdeéz")) + word[at + (kind < 2) :]
            n = max(1, n // rng.choice((1, 5, 10, 11)))
            if len(word) >= 7:
                counts.setdefault(word, n)
    counts |= {"aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaaaa": 500, "aaaaaaaaaa": 5_000, "aaaaaaaaaaa": 50_000}
    found = group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(row) for row in found.collect()} == plain_variants(counts)
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_documents(docs_of):
    docs = docs_of([None, "", "Straßenbahn STRAßENBAHN straßenbahn", "letters2letters short ÉCLAIRAGE éclairage", "letters " * 10_000])
    assert {tuple(row) for row in count_words(docs).collect()} == {
        ("straßenbahn", 3), ("letters", 10_002), ("Éclairage", 1), ("éclairage", 1)
    }
