"""Every operator on nulls in all columns, empty and very long texts, repeated rows, clashing names and empty tables."""

import pytest

from made_documents import docs_of
from orderlife.llm import decontamination, language_model, near_duplicates, packing, quality_classifier, quality_rules, sharding, token_counts, toxicity

PIECES = [bytes([b]) for b in range(256)]


def scored_by(module, learn):
    return lambda docs, labels, _: docs.select("doc_id", module.score(docs, learn(docs, labels)).alias("result"))


# Operators with the number of rows they return for the eight rows below; None if it is no fixed number.
OPERATORS = {
    "quality classifier": (scored_by(quality_classifier, quality_classifier.train), 8),
    "toxicity": (scored_by(toxicity, toxicity.learn_lexicon), 8),
    "language model": (lambda docs, *_: language_model.score(docs, docs["lang"] == "en"), 8),
    "near duplicates": (lambda docs, *_: near_duplicates.near_duplicate_groups(docs), 8),
    "deduplication": (lambda docs, *_: near_duplicates.keep_one_per_group(docs), 6),
    "packing": (lambda docs, *_: packing.pack(docs, capacity=100_000), 7),
    "sharding": (lambda docs, *_: sharding.shard(docs, 3), 8),
    "token counts": (lambda docs, *_: token_counts.count_tokens(docs, PIECES), 8),
    "decontamination": (lambda docs, _, benchmark: decontamination.find_passages(docs, benchmark), 2),
    "leaks dropped": (lambda docs, _, benchmark: decontamination.drop_contaminated(docs, benchmark), 6),
    "quality rules": (lambda docs, *_: quality_rules.judge(docs), 8),
    "rule-abiding": (lambda docs, *_: quality_rules.keep_good(docs), None),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(spark, docs_of, name):
    apply, count = OPERATORS[name]
    twice = "one two three four five six seven eight"
    docs = docs_of(
        [None, "", twice, twice, "word " * 250_000, "\x00�\U0001f600", None, "lone line"],
        ids=[1, 2, 3, 3, 4, 5, None, None], source=[None, "a", "b", "b", "a", "a", None, "a"], lang=[None, *["en"] * 7],
    )
    labels = spark.createDataFrame([(3, 1), (4, 0), (None, 1), (5, None), (3, 1)], "doc_id long, label int")
    benchmark = spark.createDataFrame([(1, twice), (2, None), (None, "")], "item_id long, text string")
    rows = apply(docs, labels, benchmark).collect()
    assert count is None or len(rows) == count
    assert apply(docs.limit(0), labels.limit(0), benchmark).count() == 0
