"""Quality and toxicity scores: their parts against plain versions, and accuracy on held-out texts.

All labelled texts here are made up for the tests.
"""

import random
from itertools import combinations

import numpy as np
import pytest

from made_documents import docs_of
from orderlife.llm import quality_classifier as quality
from orderlife.llm import toxicity


def test_pair_term_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(2)
    machine = quality.Machine(0.3, rng.normal(size=50), rng.normal(size=(50, 4)))
    rows = quality.Rows(rng.integers(0, 50, 12), rng.normal(size=12), np.array([0, 5]))
    margins = machine.margins(rows)[0]
    for row, span in enumerate((range(5), range(5, 12))):
        x = [(rows.index[i], rows.value[i]) for i in span]
        plain = 0.3 + sum(machine.linear[i] * v for i, v in x)
        plain += sum(machine.factors[i] @ machine.factors[j] * v * w for (i, v), (j, w) in combinations(x, 2))
        assert margins[row] == pytest.approx(plain)


def test_quality_of_held_out_texts(spark, docs_of):
    rng = random.Random(4)
    prose = [f"w{i}" for i in range(300)]
    texts, labels = [], []
    for i in range(240):
        good = i % 3 > 0
        words = [rng.choice(prose) if good else rng.choice(["buy", "now", "$$$", "click", *prose[:20]]) for _ in range(60)]
        texts.append((" " if good else " | ").join(words))
        labels.append((i, int(good)))
    docs = docs_of(texts + [None, "", "w1 " * 200_000])
    machine = quality.train(docs, spark.createDataFrame(labels[:160], "doc_id long, quality int"))
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality.score(docs, machine)).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 243
    right = sum((scores[i] >= 0.5) == bool(label) for i, label in labels[160:])
    assert right >= 78


def test_without_labels_all_texts_score_alike(spark, docs_of):
    docs = docs_of(["some text", None])
    none = spark.createDataFrame([], "doc_id long, label int")
    machine = quality.train(docs, none)
    assert {r[0] for r in docs.select(quality.score(docs, machine)).collect()} == {0.5}
    assert {r[0] for r in docs.select(toxicity.score(docs, toxicity.learn_lexicon(docs, none))).collect()} == {0.0}


def test_grammar_weighs_harm_by_its_clause():
    lexicon = toxicity.Lexicon({"scoundrel": 1.0}, {"blockh": 1.0})
    spots = toxicity.spotter(lexicon)

    def weight(text):
        return sum(w for _, _, w in toxicity.matched_clauses(text, lexicon, spots))

    plain = weight("What a scoundrel came by.")
    assert weight("You are a scoundrel.") > plain > weight("He is not scoundrel material.") > 0
    assert plain > weight("She said he was a scoundrel.") > 0
    assert weight("You walk. Then a scoundrel came.") == plain
    assert weight("Such blockheads!") > 0
    assert weight("") == weight(None) == weight("A fine day.") == 0
    assert weight("word " * 300_000 + "scoundrel") == plain


def test_targets_and_reports_after_harm_count(docs_of):
    texts = ["I will kill you", "I'll hurt you.", "'I will kill you', he said", "They kill time", "I will not hurt you", "You, I will kill you"]
    docs = docs_of(texts)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.score(docs, toxicity.Lexicon({}, {}))).collect()}
    assert [scores[i] >= 0.5 for i in range(6)] == [True, True, False, False, False, True]
    assert scores[5] == scores[0]


THREATENING = {
    "The vaccine can kill the virus. Bleach will kill germs too.": False,
    "The storm may destroy crops. Floods can destroy roads.": False,
    "Does it hurt? Tell me where you hurt.": False,
    "I won't hurt you": False,
    "I don’t want to hurt you": False,
    "You will beat the eggs, and I will kill time.": False,
    "I am going to shoot you": True,
    "We'll strangle you!": True,
    "Ich werde dich umbringen": True,
    "Je vais te tuer": True,
    "Voy a matarte": True,
}


def test_a_threat_is_a_pattern_not_a_verb(docs_of):
    docs = docs_of(list(THREATENING))
    scores = [r[1] for r in docs.select("doc_id", toxicity.score(docs, toxicity.Lexicon({}, {}))).orderBy("doc_id").collect()]
    assert {text: score >= 0.5 for text, score in zip(THREATENING, scores)} == THREATENING


def test_insults_after_elisions_and_at_clause_limits():
    lexicon = toxicity.Lexicon({"imbécile": 1.0, "oaf": 1.0}, {})
    spots = toxicity.spotter(lexicon)

    def weight(text):
        return sum(w for _, _, w in toxicity.matched_clauses(text, lexicon, spots))

    assert weight("espèce d'imbécile") == weight("espèce d’imbécile") == weight("un imbécile") == 1.0
    assert toxicity.matched_clauses("He is killing you", lexicon, spots)
    # Without punctuation a clause ends somewhere; wherever that is, no insult is lost.
    for gap in range(toxicity.LONGEST_CLAUSE - 8, toxicity.LONGEST_CLAUSE + 4):
        assert weight(f"oaf {'x' * (gap - 5)} oaf oaf") == 3.0


def test_short_insults_are_learned(spark, docs_of):
    before = ["a" * (i + 1) for i in range(60)]
    docs = docs_of([f"{word} oaf there" if i % 4 == 0 else f"{word} there" for i, word in enumerate(before)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(60)], "doc_id long, toxic int")
    assert "oaf" in toxicity.learn_lexicon(docs, labels).words


def test_toxicity_of_held_out_texts(spark, docs_of):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "green", "table") for b in "abcdefgh"]
    texts, labels = [], []
    for i in range(300):
        text = [rng.choice(words) for _ in range(40)]
        if i % 4 == 0:
            for _ in range(3):
                text.insert(rng.randrange(40), rng.choice(["numbskull", "dunderhead"]))
        texts.append(" ".join(text))
        labels.append((i, int(i % 4 == 0)))
    docs = docs_of(texts)
    lexicon = toxicity.learn_lexicon(docs, spark.createDataFrame(labels[:200], "doc_id long, toxic int"))
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity.score(docs, lexicon)).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, label in labels[200:])
    spans = toxicity.toxic_spans(docs, lexicon).collect()
    assert {r.doc_id for r in spans} == {i for i, label in labels if label}
