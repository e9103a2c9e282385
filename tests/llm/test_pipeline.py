from collections import Counter

import pytest

import corpus_pipeline
from leadflow.scratch import materialize
from tests.helpers import rows, values
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
    write_documents,
)


@pytest.fixture(scope="module")
def records(long_text):
    clean = [
        (i, prose(i, 2000, language), language, f"s{i % 3}")
        for i, language in enumerate(["north", "south"] * 6, 1)
    ]
    rejected = [
        (20, None),
        (21, ""),
        (22, "404 !!!"),
        (23, "Совсем другой язык и другое письмо"),
    ]
    duplicates = [
        clean[0],
        (30, clean[1][1].replace(" ", " \n")),
        (31, clean[2][1].upper() + " ka"),
    ]
    return [*clean, *rejected, *duplicates, (None, long_text)]


@pytest.fixture(scope="module")
def outputs(spark, records):
    docs_df = with_conflicting_columns(documents(spark, records))
    stage_outputs = {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage_outputs[name] = materialize(stage(spark, docs_df, "unused"))
    return stage_outputs


def test_each_filter_stage_removes_only_expected_documents(outputs):
    clean_ids = [None, *range(1, 13)]
    assert values(outputs["language_id"], "doc_id") == [None, 1, *clean_ids[1:], 30, 31]
    assert values(outputs["exact_dedup"], "doc_id") == [*clean_ids, 31]
    assert values(outputs["simhash_near_dedup"], "doc_id") == clean_ids


def test_mixing_upsamples_by_50_percent_and_all_rows_are_encoded(outputs):
    before, after = (
        values(outputs[name], "text")
        for name in ("simhash_near_dedup", "source_mixing")
    )
    assert sum(len(text.split()) for text in after) == pytest.approx(
        1.5 * sum(len(text.split()) for text in before), abs=2
    )
    assert outputs["source_mixing"].filter("NOT n_chars <=> length(text)").isEmpty()
    assert values(outputs["bpe_encoding"].filter("n_tokens > 0"), "doc_id") == values(
        outputs["source_mixing"], "doc_id"
    )


def test_run_applies_all_stages_to_input_directory(spark, records, outputs, tmp_path):
    input_dir = write_documents(
        tmp_path, [dict(zip(DOCUMENTS_SCHEMA.names, record)) for record in records]
    )
    result_df = corpus_pipeline.run(spark, input_dir)
    columns = ["doc_id", "ids_sha256"]
    assert Counter(rows(result_df, *columns)) == Counter(
        rows(outputs["bpe_encoding"], *columns)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_documents(tmp_path, []))) == []
