"""Heuristic quality rules, with per-document results stored as a failure bitmask.

Texts are scanned once. The metrics table stores each document's metrics and one bit per failed rule.
Filtering is a separate step: a versioned policy is a pair of masks over those bits, so evaluating
another policy or measuring one rule's impact reads only the metrics table. Everything uses built-in
Spark functions, and only the ablation shuffles, with one row per distinct bitmask.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions import ColumnOrName, as_column
from leadflow.llm.text import NOT_SPACE, text_or_empty, words
from leadflow.scratch import materialize

# Failure condition for each rule. Order determines bit position, so append new rules and never modify existing ones.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "few_real_words": "100 * n_letterless_words > 20 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "no_sentences": "NOT has_sentence_end",
    "damaged_encoding": "100 * n_replacement_chars > word_chars",
}


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Filtering policy that drops documents failing any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def __post_init__(self):
        if unknown := {*self.fatal, *self.minor} - RULES.keys():
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    def keeps(self, failure_bits: ColumnOrName = "failure_bits") -> Column:
        """Return a boolean column that is true for documents that pass this policy."""
        fatal_bits, minor_bits = (
            as_column(failure_bits).bitwiseAND(rule_bitmask(rules))
            for rules in (self.fatal, self.minor)
        )
        return (fatal_bits == 0) & (F.bit_count(minor_bits) <= self.tolerated)

    def without(self, rule: str) -> Policy:
        """Return a copy of this policy with ``rule`` disabled."""
        fatal, minor = (
            tuple(name for name in rules if name != rule)
            for rules in (self.fatal, self.minor)
        )
        return replace(self, version=f"{self.version}-{rule}", fatal=fatal, minor=minor)


BASE_POLICY = Policy("v1", fatal=("too_short", "repeated_phrases"))
CURRENT_POLICY = Policy(
    "v2",
    fatal=(
        *BASE_POLICY.fatal,
        "symbol_heavy",
        "odd_word_length",
        "shouting",
        "few_real_words",
        "damaged_encoding",
    ),
    minor=("repeated_lines", "mostly_bullets", "trailing_off", "no_sentences"),
    tolerated=1,
)


def build_quality_metrics(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Materialize and return ``doc_id``, the quality metrics and ``failure_bits`` for each row of ``docs``.

    Null text is treated as empty and fails ``too_short``. Each row is processed independently and
    in full, in O(n log n) time, so ids may be null or duplicated. Other columns are ignored, and
    empty input produces empty output.
    """
    tokenized_df = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    ).withColumns(
        {
            "words": words("text"),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(NOT_SPACE)
            ),
        }
    )
    text, lines = F.col("text"), F.col("lines")
    metric_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_letterless_words": F.regexp_count(
            F.concat(F.lit(" "), text), F.lit(r"\s[^\s\p{L}]++(?!\S)")
        ),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"\A\s*+[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
        ),
        "n_replacement_chars": F.size(F.split(text, "\ufffd")) - 1,
    }
    metrics_df = tokenized_df.withColumn(
        "windows", _sorted_trigrams(F.col("words"))
    ).select(
        "doc_id",
        *[expr.cast("long").alias(name) for name, expr in metric_exprs.items()],
        text.rlike("[.!?。！？؟।]").alias("has_sentence_end"),
    )
    rule_bits = [
        F.shiftleft(F.expr(condition).cast("long"), position)
        for position, condition in enumerate(RULES.values())
    ]
    return materialize(
        metrics_df.withColumn(
            "failure_bits", reduce(lambda acc, bit: acc.bitwiseOR(bit), rule_bits)
        )
    )


def apply_policy(metrics_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the policy's ``kept`` flag, its ``policy_version`` and a comma-separated list of all ``failed_rules``."""
    failed_rules = F.concat_ws(
        ",", *[F.when(_fails_rule(rule), rule) for rule in RULES]
    )
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": F.lit(policy.version),
            "failed_rules": failed_rules,
        }
    )


def ablate_rules(metrics_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """For each ``rule``, count the documents ``failing`` it and the documents and words regained by disabling it."""
    bitmask_counts = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(column))))

    def compute_rule_impact(rule: str) -> Column:
        is_regained = policy.without(rule).keeps() & ~policy.keeps()
        return F.struct(
            F.lit(rule).alias("rule"),
            sum_if("docs", _fails_rule(rule)).alias("failing"),
            sum_if("docs", is_regained).alias("regained_docs"),
            sum_if("words", is_regained).alias("regained_words"),
        )

    return bitmask_counts.agg(
        F.array(*map(compute_rule_impact, RULES)).alias("effects")
    ).select(F.inline("effects"))


def _fails_rule(rule: str) -> Column:
    return F.col("failure_bits").bitwiseAND(rule_bitmask([rule])) != 0


def _sorted_trigrams(word_array: Column) -> Column:
    """Return word trigrams as ``"<first> <second> <third> <position>"``, sorted so that duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(word_array) - 2, F.lit(0))
    trigrams = F.arrays_zip(
        *[
            F.slice(word_array, start, n_trigrams).alias(name)
            for start, name in enumerate("abc", 1)
        ]
    )
    return F.sort_array(
        F.transform(
            trigrams,
            lambda gram, pos: F.concat_ws(" ", gram["a"], gram["b"], gram["c"], pos),
        )
    )


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the word positions covered by repeated trigrams, given the output of ``_sorted_trigrams``."""

    def positions_if_equal(left: Column, right: Column) -> Column:
        is_duplicate = F.substring_index(left, " ", 3) == F.substring_index(
            right, " ", 3
        )
        return F.when(
            is_duplicate,
            F.array(
                *[
                    F.substring_index(gram, " ", -1).cast("int")
                    for gram in (left, right)
                ]
            ),
        )

    position_pairs = F.zip_with(
        trigrams, F.slice(trigrams, 2, F.size(trigrams)), positions_if_equal
    )
    starts = F.array_distinct(F.flatten(F.array_compact(position_pairs)))
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2)))
        )
    )
