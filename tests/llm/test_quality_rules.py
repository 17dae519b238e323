"""Rule measures against plain Python, and verdicts on hosts."""

import random
import re
from collections import Counter

from made_documents import docs_of
from orderlife.llm.quality_rules import judge, keep_good


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_python(docs_of):
    rng = random.Random(5)
    pieces = ["a", "b", "é", "x|y", "##", "\n", "\n\n", " \t", "\x0b", " ", "\r\n", "the end", "\U0001f600"]
    texts = [None, "", " \n ", "a a a a", "a b c a b c"] + ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(n)) for n in range(0, 160, 4)]
    for row in judge(docs_of(texts)).collect():
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == plain_measures(texts[row.doc_id]), texts[row.doc_id]
        assert row.base_failed == (found[0] < 50 or 100 * found[4] > 50 * found[0])


def test_bad_hosts_are_rejected_and_small_ones_are_not_judged_by_one_page(docs_of):
    good = " ".join(f"word{i}" for i in range(80))
    texts = [good] * 40 + ["short"] * 30 + [good] * 3 + ["short", good]
    source = ["fine.org"] * 40 + ["spam.com"] * 33 + ["new.net"] * 2
    docs = docs_of(texts, source=source)
    rows = {r.doc_id: r for r in judge(docs).collect()}
    assert all(rows[i].kept for i in range(40))
    assert not any(rows[i].kept for i in range(40, 73))
    assert rows[74].kept and not rows[73].kept
    assert rows[74].failure_rate < 0.5 < rows[70].failure_rate
    assert sorted(r.doc_id for r in keep_good(docs).collect()) == [*range(40), 74]
