"""Test the query plan properties that let jobs scale to large, skewed data."""

import pytest
from pyspark.sql import functions as F
from leadflow.operators.dedupe import first_per_key, top_per_key
from leadflow.operators.joins import (
    absent_from,
    lookup,
    match,
    many_to_many_join,
    present_in,
)
from leadflow.operators.sequences import with_neighbours
from leadflow.plans.queries import incremental_delta
from leadflow.reports.queries import account_rollup
from leadflow.sources.dataset import Dataset
from leadflow.sources.downloads import accepted_records, parse_downloads
from leadflow.sources.organizations import get_latest_organizations
from tests.helpers import get_physical_plan, settings, values


@pytest.fixture
def like_a_cluster(spark):
    """Simulate cluster scale: disable auto-broadcast and partition coalescing, and lower the skew threshold to 8 KB."""
    overrides = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def lopsided(spark, like_a_cluster):
    """Return a skewed DataFrame in which one key accounts for a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 5000).cast("string")
    )
    return spark.range(60_000, numPartitions=16).select(
        "id", key.alias("key"), F.md5(F.hex("id")).alias("padding")
    )


def get_max_partition_share(df) -> float:
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def get_shuffled_columns(df) -> set[tuple[str, str]]:
    """Return the name and type of every column that the plan shuffles."""
    columns = set()
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange":
            columns.update(
                (field.name(), field.dataType().simpleString())
                for field in node.schema().fields()
            )
    return columns


@pytest.mark.parametrize("join", [lookup, match, present_in, absent_from])
def test_skew_join_applies_when_other_side_is_grouped_by_join_key(lopsided, join):
    joined_df = join(lopsided, lopsided.groupBy("key").count(), "key")
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_many_to_many_join_distributes_key_skewed_on_both_sides(spark, like_a_cluster):
    df = spark.range(600).withColumn("key", F.col("id") < 0)
    assert (
        get_max_partition_share(
            many_to_many_join(
                df, df.withColumnRenamed("id", "other"), "key", tile_size=10
            )
        )
        < 0.15
    )


def test_with_neighbours_distributes_hot_key_across_partitions(lopsided):
    def get_max_share(hot_rows):
        return get_max_partition_share(
            with_neighbours(lopsided, ["key"], ["id"], ["id"], hot_rows).filter(
                "position > 0"
            )
        )

    assert get_max_share(hot_rows=1_000) < 0.1 < 0.33 < get_max_share(hot_rows=10**9)


def test_per_key_selection_reduces_rows_before_shuffle(lopsided):
    assert (
        "partial_min_by"
        in get_physical_plan(first_per_key(lopsided, ["key"], "id")).partition(
            "Exchange"
        )[2]
    )
    assert (
        "WindowGroupLimit"
        in get_physical_plan(top_per_key(lopsided, ["key"], ["id"], 100)).partition(
            "Exchange"
        )[2]
    )


def test_incremental_load_reads_only_warehouse_key_columns(spark, sample_dir):
    plan = get_physical_plan(incremental_delta(spark, sample_dir))
    for key in ("profile_link", "company_id", "post_url"):
        assert f"ReadSchema: struct<{key}:string>" in plan


def test_account_rollup_does_not_shuffle_post_url_strings(spark, sample_dir):
    shuffled_columns = get_shuffled_columns(account_rollup(spark, sample_dir))
    assert ("domain", "string") in shuffled_columns
    assert ("post_url", "string") not in shuffled_columns


def test_raw_text_is_parsed_once(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    assert (
        get_physical_plan(
            get_latest_organizations(data["org_responses"]).filter("state = 'Ohio'")
        ).count("parseJson")
        == 1
    )
    # One call each to extract the file's records, the header cells and the record cells.
    assert (
        get_physical_plan(
            accepted_records(parse_downloads(data["export_files"]))
        ).count("regexp_extract_all")
        == 3
    )
