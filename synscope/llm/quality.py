"""Quality filtering by weak supervision: simple rules vote, a label model weighs them.

Everything that touches a text is a built-in function, so it runs in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from synscope.llm.frames import stored
from synscope.llm.text import SPACE_CLASS, words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
KEEP_FROM = 0.5

# Each rule: its measure, the value up to which it votes for a text, and the one
# from which it votes against it. In between, and where the measure is null, it
# abstains.
RULES: dict[str, tuple[str, float, float]] = {
    "repeated_words": ("n_repeat_words / nullif(n_words, 0)", 0.1, 0.3),
    "repeated_lines": ("n_dup_lines / nullif(n_lines, 0)", 0.1, 0.4),
    "symbols": ("n_symbols / nullif(n_words, 0)", 0.1, 0.3),
    "separators": ("n_bars / nullif(n_words, 0)", 0.05, 0.3),
    "capitals": ("n_capitals / nullif(n_letters, 0)", 0.2, 0.6),
    "exclamations": ("n_exclamations / nullif(n_words, 0)", 0.1, 0.4),
    "letters": ("1 - n_letters / nullif(word_chars, 0)", 0.2, 0.3),
    "word_length": ("abs(word_chars / nullif(n_words, 0) - 6)", 4.0, 8.0),
    "word_count": ("20 / nullif(n_words, 0)", 0.8, 1.0),
}
ROUNDS = 50
ASSUMED_SHARE = 0.1


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_window_words(tokens: Column, n: int = WINDOW) -> Column:
    """How many words lie in an n-word window that the array holds twice or more."""

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - n), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(n)]))

    def repeats(hashes: Column) -> Column:
        """Positions of the windows that occur more than once, in order."""
        in_order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        beside = lambda s, x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        alike = let(in_order, lambda s: F.filter(s, lambda x, k: beside(s, x, k - 1) | beside(s, x, k + 1)))
        return F.array_sort(F.transform(alike, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        """Words that windows at these positions cover; each adds those up to the next."""
        reach = F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(n)), F.lit(n)))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

    count = lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(repeats(hashes), covered))
    hashed = F.transform(tokens, lambda word: F.xxhash64(word))
    return F.when(F.size(tokens) <= n, 0).otherwise(let(let(hashed, windows), count))


def quality_measures(docs: DataFrame) -> DataFrame:
    r"""Counts that the rules use, a row per document: ``doc_id`` and longs.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, those of
    ``#*$%&|<>``; ``n_bars`` and ``n_exclamations``; ``n_letters`` and ``n_capitals``;
    ``n_lines``, lines with a word, and ``n_dup_lines``, those equal to an
    earlier one; ``n_repeat_words``, words in 8-word windows that the text holds
    twice or more. All are 0 for null and blank texts.
    """
    text = F.coalesce("text", F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    counts = let(words(F.col("text")), lambda w: F.struct(F.size(w).alias("n_words"), repeated_window_words(w).alias("n_repeat_words")))
    by_line = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    measured = docs.select(
        "doc_id", counts.alias("counts"), by_line.alias("lines"),
        (F.char_length(text) - count(SPACE_CLASS)).alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        count(r"\|").alias("n_bars"),
        count("!").alias("n_exclamations"),
        count(r"\p{Lu}").alias("n_capitals"),
        count(r"[^\p{L}\x20\x09-\x0D]").alias("others"),
    )
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_bars", "n_exclamations", "n_letters", "n_capitals"]
    return measured.select("*", "counts.*", "lines.*", (F.col("word_chars") - F.col("others")).alias("n_letters")).select(
        "doc_id", *[F.col(n).cast("long").alias(n) for n in names]
    )


def votes() -> dict[str, Column]:
    """1 where a rule is for a text, -1 where it is against it, 0 where it abstains."""
    return {name: F.expr(f"CASE WHEN {x} <= {good} THEN 1 WHEN {x} >= {bad} THEN -1 ELSE 0 END") for name, (x, good, bad) in RULES.items()}


class LabelModel:
    """How often each rule votes for and against good and poor texts, without any labels.

    Expectation-maximisation over the counts of vote patterns, of which there
    are at most three to the power of the number of rules. It starts from a poor
    text being one that some rule is against.
    """

    def __init__(self, patterns: list[Row], rules: list[str], rounds: int = ROUNDS):
        self.prior = 0.0
        self.weights = {name: {1: 0.0, -1: 0.0} for name in rules}
        good = [0.1 if any(p[name] < 0 for name in rules) else 0.95 for p in patterns]
        total = sum(p["n"] for p in patterns)
        assumed = ASSUMED_SHARE * total
        for _ in range(rounds if patterns else 0):
            share = sum(g * p["n"] for g, p in zip(good, patterns)) / total
            self.prior = math.log(max(share, 1e-6) / max(1 - share, 1e-6))
            for name in rules:
                # Each rule is taken to know something: a share of all texts stands for
                # good ones that it accepts and for poor ones of which it catches half.
                of_good, of_poor = {1: 0.99 * assumed, -1: 0.01 * assumed}, {1: 0.5 * assumed, -1: 0.5 * assumed}
                for g, p in zip(good, patterns):
                    if p[name]:
                        of_good[p[name]] += g * p["n"]
                        of_poor[p[name]] += (1 - g) * p["n"]
                for vote in (1, -1):
                    odds = of_good[vote] / sum(of_good.values()) / (of_poor[vote] / sum(of_poor.values()))
                    self.weights[name][vote] = math.log(odds)
            good = [1 / (1 + math.exp(-self.prior - sum(self.weights[name].get(p[name], 0.0) for name in rules))) for p in patterns]

    def probability(self) -> Column:
        """Posterior probability that a text with these vote columns is good."""
        logit = F.lit(self.prior)
        for name, weight in self.weights.items():
            logit = logit + F.when(F.col(name) == 1, weight[1]).when(F.col(name) == -1, weight[-1]).otherwise(0.0)
        return 1 / (1 + F.exp(-logit))


def judge_quality(docs: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Measure all texts, let the rules vote, and keep those that are probably good.

    ``docs`` needs ``doc_id`` and ``text``; every row gives one row, also when
    rows repeat. Returns the measures, the vote of each rule, ``quality`` (the
    posterior probability), ``base_failed`` (fewer than 20 words, or over 30 %
    of the words in repeated windows) and ``kept``, which is false where
    ``base_failed`` is true or ``quality`` is under ``keep_from``.
    """
    voted = stored(quality_measures(docs).select("*", *[vote.alias(name) for name, vote in votes().items()]), "quality_votes")
    patterns = voted.groupBy(*RULES).agg(F.count(F.lit(1)).alias("n")).collect()
    model = LabelModel(sorted(patterns), list(RULES))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return voted.withColumns({"quality": model.probability(), "base_failed": failed}).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from))
