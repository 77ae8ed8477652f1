"""Quality rules kept as a ledger: measure each text once, decide as often as needed.

The ledger holds every text's measurements and one bit per rule that it fails.
A policy is a named set of rules, so a new policy, or a policy without one of
its rules, is decided from the bits alone and never reads a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm.frames import SPACES, read_documents, whole_texts

WINDOW_WORDS = 5

# Each rule's name and when a text fails it. A rule's place is its bit in stored ledgers: append, never reorder.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "10 * n_symbols > n_words",
    "capitals": "100 * n_capitals > 30 * word_chars",
    "words_without_letters": "100 * n_letterless_words > 20 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

# Versioned policies: a changed set of rules gets a new name, so that earlier decisions can be repeated.
POLICIES = {
    "repetition-1": ("few_words", "repeated_windows"),
    "web-text-1": tuple(RULES),
}


def rule_bits(names) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(name) for name in names)


def _count_matches(text: Column, characters: str) -> Column:
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, characters, ""))).cast("bigint")


def measure_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count what the rules need to know about whole texts, all of it inside the row.

    ``n_repeat_words`` counts the words inside windows of five words that occur
    more than once in their text. Windows are compared by 64-bit hashes; only
    texts whose hashes repeat have them sorted to find the places. Null and
    empty texts measure 0 everywhere; repeated rows are measured each time.

    The measurements leave through a generator, since a filter on one of them
    would otherwise be pushed down and measure the text again.
    """
    words, lines, windows, ranked = map(F.col, ("words", "lines", "windows", "ranked"))
    nothing = F.array().cast("array<struct<hash:bigint,place:int>>")
    return whole_texts(documents, id_column, text_column).withColumns({
        "words": F.array_remove(F.split("text", SPACES), ""),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    }).withColumn("windows", F.when(F.size(words) >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)]))).otherwise(
            F.array().cast("array<bigint>"))
    ).withColumn("ranked", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    ).otherwise(nothing)
    ).withColumn("places", F.sort_array(F.transform(F.filter(
        ranked, lambda w, i: (w["hash"] == F.get(ranked, i - 1)["hash"]) | (w["hash"] == F.get(ranked, i + 1)["hash"])
    ), lambda w: w["place"]))).select("doc_id", F.explode(F.array(F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        _count_matches(F.col("text"), r"[#*$%&|<>]").alias("n_symbols"),
        F.size(lines).cast("bigint").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        # Each place adds the words that the window before it has not covered.
        F.aggregate("places", F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW_WORDS).alias("last")),
                    lambda a, p: F.struct((a["covered"] + F.least(p - a["last"], F.lit(WINDOW_WORDS))).alias("covered"),
                                          p.alias("last")))["covered"].cast("bigint").alias("n_repeat_words"),
        _count_matches(F.col("text"), r"\p{Lu}").alias("n_capitals"),
        F.size(F.filter(words, lambda w: ~w.rlike(r"\p{L}"))).cast("bigint").alias("n_letterless_words")
    ))).alias("measured")).select("doc_id", "measured.*")


def quality_ledger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The measurements of each text and, in ``failures``, a bit for each rule that it fails."""
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(0) for bit, fails in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure_texts(documents, id_column, text_column).withColumn("failures", failures.cast("bigint"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails none of a policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``rule, failed, only_this, words_regained``.

    ``failed`` counts the texts that fail the rule, ``only_this`` those that the
    policy would keep without it, and ``words_regained`` their words. Texts are
    first counted by their combination of failed rules, so what is shuffled
    depends on the number of rules and not on the corpus.
    """
    rules = POLICIES[policy]
    combinations = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(rule_bits(rules))).alias("failed_rules")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_words").alias("n_words"))
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_bits([r])).alias("bit")) for r in rules]))
    alone = F.col("failed_rules") == F.col("r.bit")
    return combinations.withColumn("r", each).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("failed_rules").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(alone, F.col("n")).otherwise(0)).alias("only_this"),
        F.sum(F.when(alone, F.col("n_words")).otherwise(0)).alias("words_regained"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, and whether it passes the policy for web text."""
    return quality_ledger(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("repetition-1")).alias("base_failed"), passes("web-text-1").alias("kept"), "failures")
