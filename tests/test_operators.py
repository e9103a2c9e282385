"""Test the generic operators against brute-force Python reference implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby, product

import pytest
from pyspark.sql import functions as F

from leadflow.operators import bloom
from leadflow.operators.components import connected_components
from leadflow.operators.dedupe import (
    first_per_key,
    last_per_key,
    nulls_last,
    top_per_key,
)
from leadflow.operators.joins import absent_from, lookup, many_to_many_join, present_in
from leadflow.operators.keys import compact_key
from leadflow.operators.sequences import (
    collapse_runs,
    fill_forward,
    with_global_row_number,
    with_neighbours,
    with_running_total,
)
from leadflow.operators.similarity import jaccard_similarity_join, join_within_one_edit
from leadflow.schemas import INT, LONG, STRING, struct
from tests.helpers import HASH_COLLISION_LINKS, make_df, rows, settings, values


def table(spark, records, **fields):
    return make_df(
        spark, struct(**fields), [dict(zip(fields, record)) for record in records]
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplication_is_independent_of_partitioning(spark, partitions):
    records = [
        (None, 5, "e"),
        ("a", 3, "c"),
        ("a", 1, None),
        (None, 2, "b"),
        ("", 4, "d"),
    ]
    df = table(spark, records, key=STRING, seq=INT, value=STRING).repartition(
        partitions
    )
    assert rows(first_per_key(df, ["key"], "seq")) == [
        (None, 2, "b"),
        ("", 4, "d"),
        ("a", 1, None),
    ]
    assert rows(last_per_key(df, ["key"], "seq", n=F.count("*")), "seq", "n") == [
        (3, 2),
        (4, 1),
        (5, 2),
    ]
    assert values(first_per_key(df, ["key"], nulls_last("value")), "value") == [
        "b",
        "c",
        "d",
    ]


def test_top_per_key_returns_full_result_without_limit_pushdown(spark):
    top_df = top_per_key(
        spark.range(30_000).selectExpr("id % 2 AS key", "id"),
        ["key"],
        [F.desc("id")],
        1500,
    )
    assert rows(top_df.filter("key = 1"), "place", "id") == [
        (rank, 30_001 - 2 * rank) for rank in range(1, 1501)
    ]


def test_rows_are_numbered_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert rows(with_global_row_number(spark.range(500), F.desc("id"))) == [
            (i, 500 - i) for i in range(500)
        ]


def test_null_keys_match_only_in_null_safe_joins(spark):
    left = table(spark, [(None,), ("",), ("a",)], key=STRING)
    right = table(spark, [(None, 1), ("a", 2)], key=STRING, value=INT)
    assert rows(lookup(left, right, "key")) == [(None, None), ("", None), ("a", 2)]
    assert rows(lookup(left, right, "key", null_is_key=True)) == [
        (None, 1),
        ("", None),
        ("a", 2),
    ]
    assert values(absent_from(left, right, "key"), "key") == [None, ""]
    assert values(absent_from(left, right, "key", null_is_key=True), "key") == [""]


def test_int_and_long_join_keys_match(spark):
    int_df = table(spark, [(1,), (2,)], key=INT)
    long_df = table(spark, [(1,), (2**40,)], key=LONG)
    assert (
        values(present_in(int_df, long_df, "key"), "key")
        == values(present_in(long_df, int_df, "key"), "key")
        == [1]
    )


def test_many_to_many_join_does_not_drop_or_duplicate_pairs(spark):
    left = [
        (key, n)
        for key, count in (("hot", 12), ("cold", 2), ("left", 1), (None, 2))
        for n in range(count)
    ]
    right = [
        (key, n // 2)
        for key, count in (("hot", 40), ("cold", 3), (None, 9))
        for n in range(count)
    ]
    joined_df = many_to_many_join(
        table(spark, left, key=STRING, a=INT),
        table(spark, right, key=STRING, b=INT),
        "key",
        tile_size=4,
    )
    assert rows(joined_df) == sorted(
        (key, a, b)
        for (key, a), (right_key, b) in product(left, right)
        if key and key == right_key
    )


@pytest.fixture(
    params=[0, 62, 1000], ids=["all keys hot", "two keys hot", "no key hot"]
)
def hot_rows(request):
    return request.param


@pytest.fixture
def timeline(spark):
    """Yield the values per key and a matching DataFrame whose hot keys will span many range partitions."""
    rng = random.Random(3)
    by_key = {
        "hot": [rng.choice(["a", "a", "b", None]) for _ in range(150)],
        None: ["a", None],
        "one": [None],
    }
    by_key |= {"steady": ["a"] * 60, "sparse": [None] * 5 + ["z"] + [None] * 60}
    records = [
        (key, i, value)
        for key, series in by_key.items()
        for i, value in enumerate(series)
    ]
    rng.shuffle(records)
    partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "23",
    }
    with settings(spark, partition_conf):
        yield by_key, table(spark, records, key=STRING, at=INT, value=STRING)


def test_with_neighbours_across_range_partitions(timeline, hot_rows):
    by_key, events_df = timeline
    result_df = with_neighbours(events_df, ["key"], ["at"], ["at"], hot_rows)
    assert set(
        rows(result_df, "key", "position", "total", "previous.at", "following.at")
    ) == {
        (
            key,
            i + 1,
            len(series),
            i - 1 if i else None,
            i + 1 if i + 1 < len(series) else None,
        )
        for key, series in by_key.items()
        for i in range(len(series))
    }


def test_collapse_runs_across_range_partitions(timeline, hot_rows):
    by_key, events_df = timeline
    expected = Counter()
    for key, series in by_key.items():
        runs = [(value, len(list(run))) for value, run in groupby(series)]
        padded_values = [None, *[value for value, _ in runs], None]
        expected.update(
            (key, i + 1, *run, padded_values[i], padded_values[i + 2])
            for i, run in enumerate(runs)
        )
    result_df = collapse_runs(events_df, ["key"], ["at"], "value", ["value"], hot_rows)
    actual = rows(
        result_df,
        "key",
        "run_no",
        "value",
        "run_length",
        "previous.value",
        "following.value",
    )
    assert Counter(actual) == expected


def test_fill_forward_across_all_null_range_partitions(timeline, hot_rows):
    by_key, events_df = timeline
    assert set(rows(fill_forward(events_df, ["key"], ["at"], "value", hot_rows))) == {
        (key, i, next(filter(None, reversed(series[: i + 1])), None))
        for key, series in by_key.items()
        for i in range(len(series))
    }


def test_running_total_across_range_partitions(timeline, hot_rows):
    by_key, events_df = timeline
    totals = rows(
        with_running_total(events_df, ["key"], ["at"], "at", hot_rows),
        "at",
        "running_total",
    )
    assert totals == sorted(
        (i, sum(range(i + 1))) for series in by_key.values() for i in range(len(series))
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = random.Random(5).sample(range(1000), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    cycle = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star[1:]],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    result_df = connected_components(
        table(spark, [(max(edge), min(edge)) for edge in edges * 2], high=INT, low=INT)
    )
    assert rows(result_df) == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 4), Fraction(3, 5), Fraction(1)])
def test_jaccard_join_finds_all_pairs_meeting_threshold(spark, threshold):
    rng = random.Random(11)
    token_sets = {
        f"s{n:03}": set(rng.sample("abcdefghijkl", rng.randint(1, 10)))
        for n in range(200)
    }
    df = table(
        spark,
        [(name, " ".join(tokens)) for name, tokens in token_sets.items()],
        name=STRING,
        tokens=STRING,
    )
    assert rows(
        jaccard_similarity_join(
            df.withColumn("tokens", F.split("tokens", " ")), threshold
        )
    ) == [
        (a, b, len(tokens_a & tokens_b) / len(tokens_a | tokens_b))
        for (a, tokens_a), (b, tokens_b) in combinations(token_sets.items(), 2)
        if Fraction(len(tokens_a & tokens_b), len(tokens_a | tokens_b)) >= threshold
    ]


def test_join_within_one_edit_matches_insertions_deletions_and_substitutions(spark):
    alphabet = "aé\U0001f600"
    texts = [
        "".join(letters)
        for length in range(4)
        for letters in product(alphabet, repeat=length)
    ]

    def generate_edits(text):
        return {
            text[:i] + inserted + text[i + n_deleted :]
            for i in range(4)
            for n_deleted in (0, 1)
            for inserted in ["", *alphabet]
        }

    df = table(spark, [(text,) for text in texts * 2], text=STRING)
    expected = sorted(
        (text, other, int(text != other))
        for text in texts
        for other in generate_edits(text)
        if other in texts
    )
    assert rows(join_within_one_edit(df, df.toDF("other"))) == expected


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    keys_df = spark.range(200_000).select(
        "id", F.concat(F.lit("in/"), "id").alias("key")
    )
    bloom.build_bloom_filter(
        keys_df.filter("id < 100000").union(keys_df.filter("id < 500")), "key"
    ).write.parquet(f"{tmp_path}/filter")
    probed_df = bloom.probe_bloom_filter(
        keys_df, "key", spark.read.parquet(f"{tmp_path}/filter"), "maybe"
    )
    hits = dict(rows(probed_df.groupBy(F.col("id") < 100_000).agg(F.count_if("maybe"))))
    assert hits[True] == 100_000
    assert hits[False] < 500
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("filter/*.parquet"))
        < 3 * 100_000
    )


def test_empty_bloom_filter_matches_no_keys(spark):
    keys_df = table(spark, [("",), ("a",)], key=STRING)
    assert values(
        bloom.probe_bloom_filter(
            keys_df, "key", bloom.build_bloom_filter(keys_df.limit(0), "key"), "maybe"
        ),
        "maybe",
    ) == [False, False]
    assert values(
        bloom.probe_bloom_filter(
            keys_df, "key", bloom.build_bloom_filter(keys_df, "key"), "maybe"
        ),
        "maybe",
    ) == [True, True]


@pytest.mark.parametrize(
    "texts, kind", [(("a", "A", "a "), "bigint"), (HASH_COLLISION_LINKS, "string")]
)
def test_compact_key_uses_hash_only_when_collision_free(spark, texts, kind):
    duplicated_df = table(
        spark, [(text,) for text in [None, "", *texts] * 2], text=STRING
    )
    keyed_df = duplicated_df.select(
        "text", compact_key(duplicated_df, "text").alias("key")
    ).distinct()
    assert dict(keyed_df.dtypes)["key"] == kind
    null_key, *keys = [key for _, key in rows(keyed_df)]
    assert null_key is None
    assert len(keys) == len(set(keys) - {None}) == len(texts) + 1
