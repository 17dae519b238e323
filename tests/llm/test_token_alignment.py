"""Token groups against a plain walk over both tokenizations of whole texts."""

import os
import random
from collections import Counter
from functools import reduce

from tokenizers import Tokenizer

from made_documents import docs_of
from orderlife.llm.byte_level import read_pieces
from orderlife.llm.jobs import BYTE_LEVEL_FILE, PIECE_FILE
from orderlife.llm.token_alignment import Aligner, Fragment, align, compose

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_FILE, PIECE_FILE)]
EMPTY = (0, 0, 0, 0, 0, 0, "")


def plain_alignment(texts):
    """The expected row of each text."""
    aligner = Aligner({"pieces": read_pieces(FILES[0]), "model": open(FILES[1], "rb").read()})
    byte_level = Tokenizer.from_file(FILES[0])
    byte_level.encode_special_tokens = True
    groups, links = [], []
    for text in texts:
        groups.append([])
        links.append([])
        b = aligner.b.encode(text or "")
        if not text or b"".join(aligner.b_bytes[i] for i in b) != f" {text}".encode():
            continue
        a = iter(byte_level.encode(" " + text, add_special_tokens=False).ids)
        own_a, own_b, end_a, end_b = [], [], 0, 0
        for piece in b:
            own_b.append(piece)
            end_b += len(aligner.b_bytes[piece])
            while end_a < end_b:
                own_a.append(next(a))
                end_a += aligner.a_sizes[own_a[-1]]
            if end_a == end_b:
                groups[-1].append((own_a, own_b))
                links[-1].append((own_a[-1], piece))
                own_a, own_b = [], []
    total = Counter(link for own in links for link in own)
    most = Counter()
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    return [
        (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(pairs), sum(total[p] == most[p[1]] for p in pairs),
            sum(total[p] for p in pairs), ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own),
        )
        for own, pairs in zip(groups, links)
    ]


def test_groups_equal_plain_walk(docs_of):
    rng = random.Random(4)
    words = "the token Übergröße naïve it's 3.14159 \n\n \t  x👩‍🚀y <|endoftext|> <s> <unk> \x00 \x1c 漢字かな".split(" ") + ["antidisestablishmentarianism", ""]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 400))) for _ in range(60)]
    texts += [None, "", " ", "  ", "a", "\n", "x" * 5_000, "▁", "one ▁ two", "word " * 3_000, texts[0]]
    expected = plain_alignment(texts)
    assert expected[67] == expected[68] == EMPTY
    for size in (32_768, 200):
        found = align(docs_of(texts), *FILES, size=size)
        rows = {row.doc_id: tuple(row)[1:] for row in found.documents.collect()}
        assert [rows[i] for i in range(len(texts))] == expected
        assert found.links.groupBy().sum("links").first()[0] == sum(row[3] for row in expected)


def test_fragments_compose_in_any_order():
    rng = random.Random(5)
    parts = [Fragment("1", "2", True, "3|4", "5", ""), Fragment("", "6"), Fragment("7,8", "9", True), Fragment(), Fragment("1", ""), Fragment("2", "3", True, "", "4", "5")]
    for _ in range(50):
        row = rng.choices(parts, k=6)
        from_left = reduce(compose, row)
        assert from_left == reduce(lambda right, left: compose(left, right), reversed(row))
        assert from_left == compose(reduce(compose, row[:3]), reduce(compose, row[3:]))


def test_no_documents(docs_of):
    found = align(docs_of(["x"]).limit(0), *FILES)
    assert found.documents.count() == found.links.count() == 0
