from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import pytest

from leadflow.llm import queries
from leadflow.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.helpers import rows, settings
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_reference_targets(
    sizes: dict, total_share: Fraction, max_epochs: int
) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    capped = {}
    while True:
        remaining, uncapped = (
            total_share * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_plan_meets_source_targets_with_contiguous_offsets(spark, corpus_dir):
    docs = stored(corpus_dir, "documents")
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += count_words(doc["text"])
    targets = compute_reference_targets(sizes, Fraction(3, 2), 2)
    by_source = defaultdict(list)
    plan = queries.source_mix(spark, corpus_dir).collect()
    assert sorted((row.doc_id, row.size) for row in plan) == sorted(
        (doc["doc_id"], count_words(doc["text"])) for doc in docs
    )
    for row in sorted(plan, key=lambda row: (row.offset, row.size)):
        by_source[row.source].append(row)
    for source, ordered in by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in ordered
        )
        assert [row.offset for row in ordered] == list(
            accumulate((row.size for row in ordered[:-1]), initial=0)
        )
        assert abs(sum(row.taken for row in ordered) - targets[source]) <= 0.5
        epochs = [row.taken / row.size for row in ordered if row.size]
        assert epochs == sorted(epochs, reverse=True) and epochs[0] <= 2


def test_mix_matches_plan_regardless_of_partitioning(spark):
    sources = ["hot", "hot", "B", "a", "é", None]
    docs_df = documents(
        spark, [(i, prose(i, 5 + i % 30), None, sources[i % 6]) for i in range(120)]
    )
    config = MixConfig((5, 2, 1), total_share=1.3, max_epochs=2.5)
    planned_counts = {
        doc_id: count
        for doc_id, count in rows(plan_mix(docs_df, config), "doc_id", "taken")
        if count
    }
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        mixed_rows = rows(mix_sources(docs_df.repartition(5), config), "doc_id", "text")
    actual_counts = Counter()
    for doc_id, text in mixed_rows:
        assert prose(doc_id, 5 + doc_id % 30).startswith(text)
        actual_counts[doc_id] += count_words(text)
    assert actual_counts == planned_counts


def test_truncates_last_copy_at_word_boundary_and_preserves_other_columns(spark):
    records = [
        (None, " a\tb\n c d ", None, "x"),
        (2, None, None, "x"),
        (3, "unlisted source", None, "y"),
    ]
    mixed_df = mix_sources(
        with_conflicting_columns(documents(spark, records)),
        MixConfig({"x": 1}, 7 / 6, max_epochs=3),
    )
    assert rows(mixed_df) == [
        (None, text, None, "x", None, *CONFLICTING_COLUMNS)
        for text in (" a\tb\n c", " a\tb\n c d ")
    ]


def test_duplicate_rows_are_truncated_equally(spark):
    docs_df = documents(spark, [(1, "a b c d")] * 2)
    config = MixConfig({None: 1}, total_share=5 / 8)
    assert (
        rows(plan_mix(with_conflicting_columns(docs_df), config), "target", "taken")
        == [(5.0, 2)] * 2
    )
    assert rows(mix_sources(docs_df, config), "text") == [("a b",)] * 2


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs_df = documents(spark, [(1, "a b", None, "x"), (2, "", None, "y")])
    assert rows(
        plan_mix(docs_df, MixConfig([1], 10, 2)), "doc_id", "target", "taken"
    ) == [(1, 4.0, 4), (2, 0.0, 0)]


def test_empty_input_returns_no_rows(spark):
    assert rows(plan_mix(documents(spark, []), queries.MIX)) == []


@pytest.mark.parametrize("weights", [[], [-1], {"a": float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)
