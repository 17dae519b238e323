"""Shared helpers of the text operators' tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def docs_of(spark):
    """Build a documents table from texts; further columns can be given by name.

    The columns ``score``, ``kept``, ``node``, ``_text`` and ``key`` have nothing to do with the operators; they test that names an
    operator may use inside do not clash with those of the input.
    """

    def build(texts, ids=None, source=None, lang=None):
        rows = [
            (
                None if ids and ids[i] is None else (ids[i] if ids else i),
                text,
                lang[i] if lang else "en",
                source[i] if source else f"src{i % 3}",
                None if text is None else len(text),
                0.0, "x", 1, "x", 2,
            )
            for i, text in enumerate(texts)
        ]
        kind = "doc_id long, text string, lang string, source string, n_chars long"
        return spark.createDataFrame(rows, f"{kind}, score double, kept string, node int, _text string, key int")

    return build
