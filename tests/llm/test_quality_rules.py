import pytest

from leadflow.llm import queries, sql
from leadflow.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    Policy,
    ablate_rules,
    apply_policy,
    build_quality_metrics,
)
from tests.helpers import assert_same_rows, rows, values
from tests.llm.corpus import documents, prose, run_sql, stored, with_conflicting_columns

LINES = [prose(seed, 10) for seed in range(10)]

# Synthetic texts, each built to fail exactly the rules named in its key.
TEXTS_BY_FAILED_RULE = {
    "": prose(1),
    "too_short": prose(1, 49),
    "repeated_phrases": " ".join([prose(1, 30)] * 2),
    "repeated_lines": "\n".join(f"{line}\nagain" for line in LINES),
    "symbol_heavy": prose(1).replace(".", "##."),
    "odd_word_length": prose(1).replace(" ", "abcdefghij "),
    "shouting": prose(1).upper(),
    "few_real_words": prose(1) + " " + " ".join(map(str, range(100, 130))),
    "mostly_bullets": "\n".join(f"- {line}" for line in LINES),
    "trailing_off": "\n".join(f"{line}..." for line in LINES),
    "no_sentences": prose(1).replace(".", ""),
    "damaged_encoding": prose(1).replace("k", "�"),
    "mostly_bullets,trailing_off": "\n".join(f"• {line}…" for line in LINES),
}


@pytest.fixture(scope="module")
def ledger(spark):
    return build_quality_metrics(
        documents(spark, enumerate(TEXTS_BY_FAILED_RULE.values()))
    )


def test_metrics_match_sql_and_filter_results_match_labels(
    spark, corpus_dir, sample_dir
):
    result_df = queries.rule_verdicts(spark, corpus_dir)
    expected = run_sql(sql.BASE_MEASUREMENTS, corpus_dir)
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()
    kept_by_id = dict(rows(result_df.filter("NOT base_failed"), "doc_id", "kept"))
    matches = [
        kept_by_id[label["doc_id"]] == label["quality"]
        for label in stored(sample_dir, "labels")
        if label["doc_id"] in kept_by_id
    ]
    assert sum(matches) > 0.98 * len(matches)


def test_each_rule_sets_its_own_bit(ledger):
    assert RULES.keys() <= TEXTS_BY_FAILED_RULE.keys()
    assert rows(apply_policy(ledger), "doc_id", "failed_rules") == list(
        enumerate(TEXTS_BY_FAILED_RULE)
    )


def test_applies_different_policies_without_rereading_text(ledger):
    assert "text" not in ledger.columns
    assert values(apply_policy(ledger).filter("kept"), "failed_rules") == sorted(
        ["", *CURRENT_POLICY.minor]
    )
    rejected_df = apply_policy(ledger, BASE_POLICY).filter("NOT kept")
    assert rows(rejected_df, "failed_rules", "policy_version") == [
        ("repeated_phrases", "v1"),
        ("too_short", "v1"),
    ]


def test_ablation_reports_marginal_impact_of_each_rule(ledger):
    impact_by_rule = {
        rule: tuple(counts) for rule, *counts in rows(ablate_rules(ledger))
    }
    assert impact_by_rule.keys() == RULES.keys()
    assert impact_by_rule["too_short"] == (1, 1, 49)
    assert impact_by_rule["no_sentences"] == (1, 0, 0)
    assert (
        impact_by_rule["mostly_bullets"]
        == impact_by_rule["trailing_off"]
        == (2, 1, 110)
    )


def test_metrics_are_computed_independently_per_row(spark):
    records = [
        (None, None),
        (1, "a b c x a b c"),
        (1, "a b c x a b c"),
        (2, "la " * 100_000),
    ]
    metrics_df = build_quality_metrics(
        with_conflicting_columns(documents(spark, records))
    )
    assert rows(metrics_df, "doc_id", "n_words", "n_repeat_words") == [
        (None, 0, 0),
        (1, 7, 6),
        (1, 7, 6),
        (2, 100_000, 100_000),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = build_quality_metrics(documents(spark, []))
    assert rows(apply_policy(empty_df)) == [] and set(
        values(ablate_rules(empty_df), "failing")
    ) == {0}


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="too_shrot"):
        Policy("v9", fatal=("too_shrot",))
