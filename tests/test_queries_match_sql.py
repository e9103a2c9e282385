"""Compare every query that can be expressed in SQL with its reference SQL, run in DuckDB."""

import re
import shutil
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql import DataFrameWriter

from leadflow.catalog import named_queries
from tests.helpers import assert_same_rows, get_physical_plan, run_sql

QUERIES = named_queries()


def get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# One query for each kind of data-dependent control flow, driven by counts, listings or iteration.
EMPTY_INPUT_QUERIES = [
    "ingest_export_files",
    "ingest_restart",
    "sync_new_leads",
    "flatten_all_properties",
    "crm_stage_history",
    "crm_identity_clusters",
    "stream_crm_stage_counts",
]


def assert_scalable(df):
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(df),
    )


def assert_query_matches_sql(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql(get_reference_sql(name), data_dir)
    assert_scalable(result_df)
    assert_same_rows(result_df.toArrow(), expected)
    return expected


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert len(assert_query_matches_sql(spark, name, sample_dir)) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, name, monkeypatch):
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: original_write(self, path) or assert_scalable(self._df),
    )
    assert len(assert_query_matches_sql(spark, name, awkward_dir)) > 0


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize(
    "name, tables",
    [
        ("rebuild_companies", "engagements"),
        ("rebuild_contacts", "engagements post_links"),
        ("compact_contacts", "stored_contacts"),
        ("upsert_contacts", "engagements stored_contacts"),
        ("warehouse_sql_leads", "stored_contacts stored_posts"),
        ("sync_new_leads", "stored_contacts stored_posts crm_pages"),
        ("erase_opted_out", "crm_contacts engagements stored_contacts delivery_log"),
    ],
)
def test_query_reads_only_required_tables(spark, awkward_dir, tmp_path, name, tables):
    for table in tables.split():
        shutil.copy(f"{awkward_dir}/{table}.parquet", tmp_path)
    assert not QUERIES[name](spark, str(tmp_path)).isEmpty()


def test_only_approximate_and_model_queries_lack_reference_sql():
    inexact = {
        name
        for name, query in QUERIES.items()
        if name.startswith("approx_") or ".models." in query.__module__
    }
    assert set(QUERIES) - set(QUERIES_WITH_SQL) == inexact
