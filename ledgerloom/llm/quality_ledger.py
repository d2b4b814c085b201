"""Quality rules as a ledger of bits.

Every rule is evaluated once per document. The ledger keeps what was measured
and one bit for each rule that the document fails. A policy is a named set of
rules; applying one, or asking what each of its rules rejects on its own,
only reads the bits and never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import documents, word_list

SYMBOLS = "[#*$%&|<>]"
CAPITALS = "[A-Z]"

#: Rules by bit, from bit 0. New rules go to the end: stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "100 * n_capitals > 30 * word_chars",
}


@dataclass(frozen=True)
class Policy:
    """A version of the rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_phrases"))
PROSE = Policy("prose-1", tuple(RULES))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements that the rules read; a null text has no words.

    Adds n_words, word_chars (characters in words), n_symbols, n_capitals,
    n_lines (lines with a word), n_dup_lines (those equal to an earlier one)
    and n_repeat_words (words inside any three-word window that occurs at
    least twice in the text). Columns of these names are replaced.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumns({
        "_words": word_list(F.col(text)),
        "_lines": F.filter(F.split(own, "\n"), lambda line: F.rlike(line, F.lit(r"[^ \x09-\x0D]"))),
        "n_symbols": F.regexp_count(own, F.lit(SYMBOLS)).cast("long"),
        "n_capitals": F.regexp_count(own, F.lit(CAPITALS)).cast("long"),
    })
    # A window is known by the hash of its words. The last two are shorter and so equal no other.
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.transform("_words", lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2))),
    })
    # Only texts that repeat a window are sorted: equal windows become neighbours and give the places of the repeats.
    out = out.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda window, i: F.struct(window.alias("w"), i.alias("i"))))))
    same = lambda x, i: F.coalesce(F.get("_sorted", i)["w"] == x["w"], F.lit(False))
    out = out.withColumn("_places", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])))
    covered = F.transform("_places", lambda at, i: F.least(F.lit(3), F.get("_places", i + 1) - at))
    return out.withColumn(
        "n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long"),
    ).drop("_words", "_lines", "_windows", "_sorted", "_places")


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measure every document and add ``failed``: the bits of the rules that it fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    return measure(docs, text).withColumn("failed", reduce(Column.bitwiseOR, bits))


def passes(policy: Policy) -> Column:
    """Whether a row of a ledger passes the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of the policy does: rule, n_failed, and n_only, the documents that would stay without it.

    Documents are first counted by their bits, so at most one row for each
    combination of rules is left to add up.
    """
    counts = entries.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(Policy("", (rule,)).mask).cast("long").alias("bit")) for rule in policy.rules])
    each = counts.select("bits", "n", F.explode(rules).alias("r")).select("bits", "n", "r.*")
    failed = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its measurements, its failed rules and whether the prose policy keeps it."""
    return ledger(documents(spark, base_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(PROSE).alias("kept"),
        "n_lines", "n_capitals", "failed", F.lit(PROSE.version).alias("policy"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the prose policy keeps, with their own columns."""
    marked = ledger(docs.select(F.struct("*").alias("doc"), F.col("text").alias("text")))
    # Not a filter: Spark would move it below the ledger and repeat every measurement for each rule that reads it.
    return marked.select(F.inline(F.when(passes(PROSE), F.array("doc"))))
