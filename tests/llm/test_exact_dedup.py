from pyspark.sql import functions as F

from leadflow.llm import queries, selection, sql
from leadflow.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_same_rows, rows, values
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    run_sql,
    with_conflicting_columns,
)


def test_duplicate_groups_match_sql_on_sample_edge_case_and_long_texts(
    spark, corpus_dir
):
    assert_same_rows(
        queries.exact_copies(spark, corpus_dir).toArrow(),
        run_sql(sql.EXACT_COPIES, corpus_dir),
    )


def test_only_texts_with_matching_length_and_prefix_are_fully_hashed(spark):
    texts = ["unique length", "abcd-1", "abcd-2", "abcd-2", "wxyz-1"]
    result_df = find_exact_duplicates(
        documents(spark, enumerate(texts)), prefix_chars=4
    )
    assert rows(result_df, "doc_id", "keep_id", F.isnotnull("text_sha256")) == [
        (0, 0, False),
        (1, 1, True),
        (2, 2, True),
        (3, 2, True),
        (4, 4, False),
    ]


def test_keeps_one_row_per_text_with_duplicate_rows_and_null_or_duplicate_ids(spark):
    records = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (2, "c"),
        (2, "a"),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, records))
    assert rows(
        find_exact_duplicates(docs_df).filter("kept"), "doc_id", "keep_id", "group_size"
    ) == [
        (None, None, 2),
        (1, 1, 4),
        (2, 2, 1),
        (3, 3, 2),
    ]
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df) == [
        (*row, None, None, None, *CONFLICTING_COLUMNS)
        for row in [(None, "b"), (1, "a"), (2, "c"), (3, None)]
    ]


def test_saturated_prefilter_does_not_change_output(spark, monkeypatch):
    monkeypatch.setattr(selection, "_SCREEN_WORDS", 1)
    docs_df = documents(
        spark, [(i, f"text {i // 2 if i < 600 else i}") for i in range(900)]
    )
    assert values(drop_exact_duplicates(docs_df), "doc_id") == [
        *range(0, 600, 2),
        *range(600, 900),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_exact_duplicates(documents(spark, []))) == []
