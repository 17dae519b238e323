"""N-gram models against plain counts, and scores of texts like and unlike the target."""

import random
from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from made_documents import docs_of
from orderlife.llm.language_model import SMOOTHING, score


@pytest.mark.parametrize("sizes", [{}, {"common_word": 0.2, "common_pair": 0.1, "bucket_words": 4}, {"common_word": 2, "common_pair": 2}])
def test_losses_equal_plain_counts(docs_of, sizes):
    texts = ["a b a b c", "b a b", "c c a", None, "", "A b"]
    target = {0, 2}
    docs = docs_of(texts)
    rows = {r.doc_id: r for r in score(docs, docs["doc_id"].isin(*target), **sizes).collect()}
    split = [(t or "").lower().split() for t in texts]
    for column, members in (("target_loss", target), ("background_loss", range(len(texts)))):
        single = Counter(w for i in members for w in split[i])
        pair = Counter(p for i in members for p in zip(split[i], split[i][1:]))
        every = Counter(w for words in split for w in words)

        def alone(word):
            background = (every[word] + 1) / (every.total() + len(every) + 1)
            return background if column == "background_loss" else (single[word] + SMOOTHING * background) / (single.total() + SMOOTHING)

        for i, words in enumerate(split):
            loss = [
                -log((pair[v, w] + SMOOTHING * alone(w)) / ((single[v] if v else 0) + SMOOTHING)) for v, w in zip([None, *words], words)
            ]
            assert rows[i][column] == (pytest.approx(sum(loss) / len(loss)) if loss else None)
    assert rows[3].score == rows[4].score == 0 and rows[0].n_words == 5


def test_repeated_pairs_count_alike_whether_sent_or_shuffled(docs_of):
    docs = docs_of(["a b c a b d " * 30, "b a d c " * 20, "c d unseen"])
    sent, shuffled = (
        {r.doc_id: r for r in score(docs, docs["doc_id"] == 0, docs["doc_id"] < 2, common_pair=share).collect()} for share in (0.01, 2)
    )
    for i in sent:
        assert sent[i].target_loss == pytest.approx(shuffled[i].target_loss, rel=1e-5)
        assert sent[i].background_loss == pytest.approx(shuffled[i].background_loss, rel=1e-5)


def test_held_out_texts_like_the_target_score_higher(docs_of):
    rng = random.Random(8)
    follow = {kind: {w: rng.sample(range(40), 3) for w in range(40)} for kind in (0, 1)}
    texts = []
    for i in range(200):
        word, words = 0, []
        for _ in range(80):
            word = rng.choice(follow[i % 2][word])
            words.append(f"w{word}")
        texts.append(" ".join(words))
    docs = docs_of(texts)
    scores = {r.doc_id: r.score for r in score(docs, F.col("doc_id") % 2 == 1, counted=F.col("doc_id") < 150).collect()}
    assert min(scores[i] for i in range(151, 200, 2)) > max(scores[i] for i in range(150, 200, 2))


def test_rare_words_and_pairs_count_in_a_large_corpus(docs_of):
    docs = docs_of(["rare words", "odd words", *["a b c d e f g h " * 50_000] * 4])
    scores = {r.doc_id: r.score for r in score(docs, docs["doc_id"] != 1).collect()}
    assert scores[0] > scores[1] + 0.005
