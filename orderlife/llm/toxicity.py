"""Toxicity by a weighted grammar of finite-state transducers over the words of a clause.

Insults are learned from labelled documents as whole words and word beginnings, each with a weight. A threat is no single word but a
pattern: somebody speaks of harming the person addressed. A transducer of its own finds it, as in "I am going to hurt you"; the same
verb said of germs, crops or time weighs nothing. Three more transducers read a clause word by word: one notes a person
addressed nearby, one a negation just before, one reported speech. Their composition is a single machine whose steps scale the weight
of an insult or threat. Before it, a pass from right to left marks harm that an addressed person or reported speech follows, as in
"'You fool', he said". A document's score follows from the sum over its clauses, so an insult that is denied or only quoted weighs
less than a plain one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import product
from math import exp
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlife.llm.shared import text_of

TRAIN_TOXIC = 1_500
TRAIN_CLEAN = 4_500
"""Most labelled documents of each kind that insults are learned from."""
STEMS = (4, 5, 6, 7, 8)
"""Lengths of word beginnings that can become entries of their own."""
LEAST_DOCUMENTS = 5
"""Toxic documents that must hold an entry; a rare word is in fewer by chance."""
TIMES_CLEAN = 100
"""How many times likelier an entry must be in a toxic document than in a clean one."""
LONGEST_CLAUSE = 1_000
"""Characters read on either side of a match where no punctuation ends the clause."""

# Closed word classes in English, German, French and Spanish.
ADDRESSED = frozenset("you your yours u du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti usted ustedes vosotros".split())
NEGATION = frozenset("not never no cannot nicht kein keine nie pas jamais aucun nunca jamás ningún".split())
REPORTED = frozenset("said says wrote claimed quoted sagte schrieb behauptete dit écrit affirmé dijo escribió afirmó".split())
SPEAKERS = frozenset("i i'm i've we we're ich wir je nous yo".split())
INTENTIONS = frozenset("will going gonna want wanna shall must werde werden will wollen vais veux allons".split())
SPOKEN_INTENTIONS = frozenset("i'll we'll i'd voy vamos quiero".split())
"""Words that tell both who speaks and what is intended."""
HARMING = frozenset(
    "kill killing hurt hurting shoot shooting stab stabbing murder murdering strangle strangling destroy destroying beat beating "
    "töte töten umbringen verletze verletzen schlage schlagen tue tuer frappe frapper blesser matar golpear destruir".split()
)
HARMING_ADDRESSED = frozenset("matarte golpearte destruirte".split())
VICTIMS = frozenset("you u dich euch toi te vous ti usted ustedes".split())
VICTIMS_BEFORE = frozenset("dich euch te".split())
"""Victims that can stand before the verb; elsewhere that is the subject's place."""
ELISION = re.compile(r"(?:[cdjlmnst]|qu)'(?=.)")

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
WORD_END = re.compile(r"[^\w']")
CLAUSE_END = re.compile(r"[.!?;:\n]+")
OTHER, HARM, TARGET, DENIAL, REPORT, HARM_TO_TARGET, HARM_IN_REPORT, HARM_TO_TARGET_IN_REPORT, THREAT, THREAT_IN_REPORT = range(10)
SYMBOLS = range(10)
INSULTS = (HARM, HARM_TO_TARGET, HARM_IN_REPORT, HARM_TO_TARGET_IN_REPORT)
THREATS = (THREAT, THREAT_IN_REPORT)
INSULT_WEIGHT = 1.2
THREAT_WEIGHT = 1.0
UNSPOKEN_WEIGHT = 0.3
"""Weight of harm to the person addressed that the speaker does not announce."""


class Transducer(NamedTuple):
    """States numbered from 0, the start; ``steps[state][symbol]`` is the next state and a factor for harm read there."""

    steps: list[list[tuple[int, float]]]


def _within(symbol: int, reach: int, factor: float, scaled: tuple[int, ...], marked: tuple[int, ...] = ()) -> Transducer:
    """Scale the harm ``scaled`` if read up to ``reach`` words after ``symbol``, or ``marked`` as read before it; both at once count once."""
    return Transducer([
        [(reach if s == symbol else max(0, left - 1), factor if (left and s in scaled) or s in marked else 1.0) for s in SYMBOLS]
        for left in range(reach + 1)
    ])


def compose(parts: list[Transducer]) -> Transducer:
    """One transducer that makes the steps of all ``parts`` at once and multiplies their factors."""
    states = list(product(*[range(len(p.steps)) for p in parts]))
    number = {state: i for i, state in enumerate(states)}
    steps = []
    for state in states:
        row = []
        for symbol in SYMBOLS:
            moves = [part.steps[at][symbol] for part, at in zip(parts, state)]
            factor = 1.0
            for _, f in moves:
                factor *= f
            row.append((number[tuple(at for at, _ in moves)], factor))
        steps.append(row)
    return Transducer(steps)


GRAMMAR = compose([
    _within(TARGET, 4, 2.0, INSULTS, (HARM_TO_TARGET, HARM_TO_TARGET_IN_REPORT)),
    _within(DENIAL, 2, 0.4, INSULTS),
    _within(DENIAL, 4, 0.4, THREATS),
    _within(REPORT, 8, 0.5, INSULTS + THREATS, (HARM_IN_REPORT, HARM_TO_TARGET_IN_REPORT, THREAT_IN_REPORT)),
])
FOLLOWED = compose([_within(TARGET, 4, 2.0, INSULTS), _within(REPORT, 8, 3.0, INSULTS + THREATS)])
"""Reads a clause from right to left; its factors tell what follows harm."""
MARKS = {
    (HARM, 1.0): HARM, (HARM, 2.0): HARM_TO_TARGET, (HARM, 3.0): HARM_IN_REPORT, (HARM, 6.0): HARM_TO_TARGET_IN_REPORT,
    (THREAT, 1.0): THREAT, (THREAT, 3.0): THREAT_IN_REPORT,
}

THREAT_CLASSES = (SPEAKERS, INTENTIONS, SPOKEN_INTENTIONS, HARMING, HARMING_ADDRESSED, VICTIMS_BEFORE, VICTIMS)


def _threat_machine() -> Transducer:
    """Reads the first of ``THREAT_CLASSES`` that each word is in; a step's factor is the weight of the threat that it completes.

    A state counts down how long a speaker, an intention, a harming verb and a victim before it are remembered.
    """
    reach = (3, 5, 2, 3)
    states = list(product(*[range(n + 1) for n in reach]))
    number = {state: i for i, state in enumerate(states)}
    steps = []
    for speaker, intention, verb, victim in states:
        row = []
        for symbol in range(len(THREAT_CLASSES) + 1):
            kind = THREAT_CLASSES[symbol] if symbol < len(THREAT_CLASSES) else None
            intends = kind is SPOKEN_INTENTIONS or (kind is INTENTIONS and speaker > 0)
            harms, suffers = kind is HARMING, kind in (VICTIMS_BEFORE, VICTIMS)
            complete = kind is HARMING_ADDRESSED or (suffers and verb > 0) or (harms and victim > 0)
            memory = (kind is SPEAKERS, intends, harms and not complete, kind is VICTIMS_BEFORE and not complete)
            left = tuple(n if now else max(0, old - 1) for n, now, old in zip(reach, memory, (speaker, intention, 0 if complete else verb, 0 if complete else victim)))
            row.append((number[left], (THREAT_WEIGHT if intention else UNSPOKEN_WEIGHT) if complete else 0.0))
        steps.append(row)
    return Transducer(steps)


THREAT_MACHINE = _threat_machine()
THREAT_SYMBOLS = {word: symbol for symbol, words in reversed(list(enumerate(THREAT_CLASSES))) for word in words}


def threats(words: list[str]) -> list[float]:
    """For each word, the weight of the threat that it completes."""
    state, found = 0, []
    for word in words:
        state, weight = THREAT_MACHINE.steps[state][THREAT_SYMBOLS.get(word, len(THREAT_CLASSES))]
        found.append(weight)
    return found


class Lexicon(NamedTuple):
    """Learned insults with their weights: whole words, and beginnings of words by their length."""

    words: dict[str, float]
    stems: dict[str, float]

    def harm(self, word: str) -> float:
        found = self.words.get(word, 0.0)
        for n in STEMS:
            found = max(found, self.stems.get(word[:n], 0.0))
        return found


def clause_weight(words: Iterable[str], lexicon: Lexicon) -> float:
    """Weight of all harm in one clause."""
    words = [ELISION.sub("", word, count=1) if ELISION.match(word) else word for word in words]
    harms, symbols = [], []
    for word, threat in zip(words, threats(words)):
        harm = lexicon.harm(word)
        denied = word in NEGATION or word.endswith("n't")
        harms.append(harm or threat)
        symbols.append(
            HARM if harm else THREAT if threat else TARGET if word in ADDRESSED else DENIAL if denied else REPORT if word in REPORTED else OTHER
        )
    state = 0
    for at in reversed(range(len(symbols))):
        state, factor = FOLLOWED.steps[state][symbols[at]]
        symbols[at] = MARKS.get((symbols[at], factor), symbols[at])
    state, total = 0, 0.0
    for harm, symbol in zip(harms, symbols):
        state, factor = GRAMMAR.steps[state][symbol]
        total += harm * factor
    return total


def spotter(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Automaton that finds every place in a text where harm may begin."""
    automaton = ahocorasick.Automaton()
    for entry in (*lexicon.words, *lexicon.stems, *HARMING, *HARMING_ADDRESSED):
        automaton.add_word(entry, len(entry))
    automaton.make_automaton()
    return automaton


def matched_clauses(text: str | None, lexicon: Lexicon, spots: ahocorasick.Automaton) -> list[tuple[int, int, float]]:
    """(start, end, weight) of each clause of the lower-cased ``text`` that holds harm; others are not read."""
    text = (text or "").lower().replace("’", "'")
    found, end = [], 0
    for last, length in spots.iter(text):
        start = last + 1 - length
        if start < end or (start and text[start - 1].isalpha()):
            continue
        begin = max(end, start - LONGEST_CLAUSE)
        begin = max((m.end() for m in CLAUSE_END.finditer(text, begin, start)), default=begin)
        # A clause without punctuation ends between words too.
        stop = CLAUSE_END.search(text, last + 1, last + LONGEST_CLAUSE) or WORD_END.search(text, last + LONGEST_CLAUSE)
        end = stop.start() if stop else len(text)
        if weight := clause_weight(WORD.findall(text, begin, end), lexicon):
            found.append((begin, end, weight))
    return found


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
    train_toxic: int = TRAIN_TOXIC, train_clean: int = TRAIN_CLEAN,
) -> Lexicon:
    """Learn insults from ``labels`` (an id and a 0/1 column) of ``docs``.

    An entry must be in several toxic documents and be all but absent from clean ones. A word that follows the same
    word counts for the first document that has both, so that copies of a document count once. Without
    toxic labels the lexicon is empty and only threats are scored.
    """
    known = labels.select(F.col(labels.columns[0]).alias("_id"), (F.col(labels.columns[1]) > 0).alias("_toxic")).dropna()
    take = [known.where(kind).orderBy(F.xxhash64("_id"), "_id").limit(n) for kind, n in (("_toxic", train_toxic), ("NOT _toxic", train_clean))]
    # Two bounded lists of ids, so the join is a broadcast of known size.
    sample = docs.select(doc_id, text).join(F.broadcast(take[0].union(take[1])), docs[doc_id] == F.col("_id"))
    plain = F.regexp_replace(F.translate(F.lower(text_of(sample, text)), "’", "'"), r"(?<![\p{L}'])(?:[cdjlmnst]|qu)'(?=\p{L})", " ")
    words = F.array_remove(F.split(plain, r"[^\p{L}']+"), "")
    stems = [F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS]
    entries = F.array_compact(F.array(F.col("word"), *stems))
    pairs = (
        sample.select("_id", "_toxic", words.alias("w"))
        .select("_id", "_toxic", F.explode(F.transform("w", lambda x, i: F.struct(x.alias("word"), F.get("w", i - 1).alias("before")))).alias("x"))
        .select("_id", "_toxic", "x.word", F.coalesce("x.before", F.lit("")).alias("before"))
        .groupBy("word", "before")
        .agg(F.min(F.when(F.col("_toxic"), F.col("_id"))).alias("toxic"), F.min(F.when(~F.col("_toxic"), F.col("_id"))).alias("clean"))
        .withColumn("entry", F.explode(entries))
        .groupBy("entry")
        .agg(F.count_distinct("toxic").alias("toxic"), F.count_distinct("clean").alias("clean"))
    )
    n_toxic, n_clean = (ids.count() for ids in take)
    least = max(LEAST_DOCUMENTS, n_toxic // 100)
    rare = F.col("clean") * n_toxic * TIMES_CLEAN <= F.col("toxic") * n_clean
    chosen = pairs.where((F.col("toxic") >= least) & rare).select("entry").collect()
    names = {row[0] for row in chosen}
    stems = {name[:-1]: INSULT_WEIGHT for name in names if name.endswith("*")}
    return Lexicon({name: INSULT_WEIGHT for name in names if not name.endswith("*")}, stems)


def score(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> Column:
    """Column with the chance, 0 to 1, that a document is toxic; 0 for null and empty texts.

    The whole text is read; the score is ``1 - exp(-weight of all matched clauses)``.
    """

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        spots = spotter(lexicon)
        return pd.Series([1 - exp(-sum(w for _, _, w in matched_clauses(t, lexicon, spots))) for t in texts], dtype="float64")

    return scores(text_of(docs, text))


def toxic_spans(docs: DataFrame, lexicon: Lexicon, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per matched clause: (doc_id, start, length, weight), in characters of the lower-cased text."""

    @F.pandas_udf("array<struct<start:int,length:int,weight:double>>")
    def spans(texts: pd.Series) -> pd.Series:
        spots = spotter(lexicon)
        return pd.Series([[(a, b - a, w) for a, b, w in matched_clauses(t, lexicon, spots)] for t in texts], dtype=object)

    return docs.select(docs[doc_id].alias("doc_id"), F.explode(spans(text_of(docs, text))).alias("c")).select("doc_id", "c.*")
