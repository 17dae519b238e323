"""Rule-based quality, judged per document and per host.

Each document is measured by plain rules (length, symbols, repeated lines, repeated word windows). A
document that breaks a base rule is rejected by itself. The failures are also counted per host. A host's failure
rate is shrunk towards the rate of all hosts by a beta prior fitted to them, so a host with few documents is not
judged by one bad page; documents of hosts that are mostly bad are rejected too.

Everything is built-in column functions: the word windows of a text are sorted inside its own row, so no
word is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlife.llm.shared import stored, without

SPACES = r" \t\n\x0B\f\r"
SYMBOLS = r"[#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.5
MAX_DUPLICATE_LINE_SHARE = 0.3
MAX_HOST_RATE = 0.5
SALTS = 16


def measure(docs: DataFrame, text: Column, keep: dict[str, Column]) -> DataFrame:
    """Return the columns in ``keep`` and each text's measures; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines`` (of those, equal to an earlier one) and ``n_repeat_words``: words that lie in a window
    of three words found twice or more in the text.
    """
    words = F.array_remove(F.split("_text", f"[{SPACES}]+"), "")
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    cut = (
        docs.select(*[c.alias(name) for name, c in keep.items()], F.coalesce(text.cast("string"), F.lit("")).alias("_text"))
        .withColumn("_words", words)
        .withColumn("_lines", lines)
    )
    counted = cut.select(
        *keep,
        "_words",
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.char_length("_text") - F.char_length(F.regexp_replace("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    )

    def window(i: Column) -> Column:
        words = [F.get("_words", i + k) for k in range(3)]
        return F.struct(F.xxhash64(*words).alias("h"), i.alias("at"))

    def has_equal(x: Column, i: Column) -> Column:
        before, after = F.get("_sorted", i - 1)["h"], F.get("_sorted", i + 1)["h"]
        return F.coalesce(x["h"] == before, F.lit(False)) | F.coalesce(x["h"] == after, F.lit(False))

    # Sorting (hash, place) brings equal windows together; those with an equal neighbour are repeated.
    places = F.when(F.col("n_words") >= 3, F.sequence(F.lit(0), F.size("_words") - 3)).otherwise(F.array().cast("array<int>"))
    in_order = counted.withColumn("_sorted", F.sort_array(F.transform(places, window))).drop("_words")
    repeated = in_order.withColumn(
        "_at", F.sort_array(F.transform(F.filter("_sorted", has_equal), lambda x: x["at"]))
    ).drop("_sorted")
    # A repeated window covers three words, or those before the next repeated window.
    covered = F.transform("_at", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_at", i + 1) - p, F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda s, x: s + x)
    return repeated.withColumn("n_repeat_words", total).drop("_at")


def host_verdicts(measured: DataFrame, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host of ``measured`` (host, rule_failed): its counts, shrunk failure rate and verdict.

    The beta prior has the mean and variance of the hosts' own failure rates. Where all hosts agree, or there
    is one host only, the prior weighs as much as a single document. A null host is a host like any other.
    """
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("documents"), F.count_if("rule_failed").alias("failures")
    )
    rates = hosts.agg(
        F.avg(F.col("failures") / F.col("documents")).alias("mean"),
        F.coalesce(F.var_samp(F.col("failures") / F.col("documents")), F.lit(0.0)).alias("var"),
    )
    strength = F.when(F.col("var") > 0, F.greatest(F.lit(1.0), F.col("mean") * (1 - F.col("mean")) / F.col("var") - 1))
    prior = rates.select("mean", F.coalesce(strength, F.lit(1.0)).alias("strength"))
    shrunk = (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("documents") + F.col("strength"))
    return (
        hosts.crossJoin(F.broadcast(prior))
        .withColumn("failure_rate", shrunk)
        .select("host", "documents", "failures", "failure_rate", (F.col("failure_rate") > max_host_rate).alias("host_rejected"))
    )


def judge(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", max_host_rate: float = MAX_HOST_RATE
) -> DataFrame:
    """Return one row per document: id, host, measures, ``base_failed``, ``rule_failed``, the host's rate and ``kept``.

    ``base_failed`` means fewer than 50 words, or more than half of them in repeated windows. ``rule_failed`` adds
    many symbols per word and many repeated lines; it counts towards the host's rate. ``kept`` is false for a
    base failure and for every document of a rejected host. Null and empty texts fail. An empty table gives
    no rows; repeated rows are judged alike; columns other than the three named are not read.
    """
    measured = measure(docs, docs[text], {"doc_id": docs[doc_id], "host": docs[host].cast("string")})
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rules = (
        F.col("base_failed")
        | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))
        | (F.col("n_dup_lines") > MAX_DUPLICATE_LINE_SHARE * F.col("n_lines"))
    )
    # One host may hold a large share of all documents, so documents and hosts meet on host and salt.
    judged = stored(
        measured.withColumn("base_failed", base)
        .withColumn("rule_failed", rules)
        .withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    )
    verdicts = (
        host_verdicts(judged, max_host_rate)
        .select(F.col("host").alias("_host"), "failure_rate", "host_rejected")
        .withColumn("_host_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    same = judged["host"].eqNullSafe(verdicts["_host"]) & (judged["_salt"] == verdicts["_host_salt"])
    return (
        judged.join(verdicts, same)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
        .drop("_salt", "_host", "_host_salt")
    )


def keep_good(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """``docs`` without the documents that ``judge`` rejects; rows without an id stay."""
    return without(docs, judge(docs, doc_id, text, host).where("NOT kept").select("doc_id"), doc_id)
