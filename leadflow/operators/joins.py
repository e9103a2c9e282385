"""Equi-joins that tolerate key skew on the left side.

Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both sides
read directly from a shuffle. A side that was just grouped by the join key does not, which would
leave the hot key in one task. These joins therefore match on a hash of the key as well as the key
itself. This forces a separate shuffle on each side and makes sorting long, similar URLs cheap.

No broadcast hints are used. Spark broadcasts the right side when its measured size is small enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.session import get_shuffle_partitions

Keys = str | Sequence[str]


def lookup(
    rows: DataFrame, details: DataFrame, on: Keys, *, null_is_key: bool = False
) -> DataFrame:
    """Left join ``rows`` to ``details``, using null-safe equality if ``null_is_key`` is set."""
    return _join(rows, details, on, "left", null_is_key)


def match(rows: DataFrame, details: DataFrame, on: Keys) -> DataFrame:
    """Inner join ``rows`` to ``details``."""
    return _join(rows, details, on, "inner", False)


def present_in(rows: DataFrame, known: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key exists in ``known`` (left semi join)."""
    return _join(rows, known.select(*_key_names(on)).distinct(), on, "left_semi", False)


def absent_from(
    rows: DataFrame, known: DataFrame, on: Keys, *, null_is_key: bool = False
) -> DataFrame:
    """Return the rows whose key is not in ``known`` (left anti join). Nulls match only if ``null_is_key``."""
    return _join(
        rows, known.select(*_key_names(on)).distinct(), on, "left_anti", null_is_key
    )


def many_to_many_join(
    rows: DataFrame, other_df: DataFrame, key: str, tile_size: int = 500
) -> DataFrame:
    """Run a salted inner join on a key that has duplicates on both sides.

    Such a join can fan out far beyond its input size, which AQE cannot predict. Each key's rows in
    ``other_df`` are therefore salted into tiles of about ``tile_size`` rows that are joined separately.
    """
    tile_counts = (
        other_df.groupBy(key)
        .agg(F.ceil(F.count("*") / tile_size).alias("_tiles"))
        .filter("_tiles > 1")
    )
    num_tiles = F.coalesce("_tiles", F.lit(1))
    salted = lookup(other_df, tile_counts, key).withColumn(
        "_tile", F.pmod(F.xxhash64(*other_df.columns), num_tiles)
    )
    replicated = lookup(rows, tile_counts, key).withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    # An explicit partition count stops AQE from coalescing partitions based on their small input size.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    left, right = (
        side.drop("_tiles").repartition(num_partitions, key, "_tile")
        for side in (replicated, salted)
    )
    return left.join(right.hint("merge"), [key, "_tile"]).drop("_tile")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(source_col: str, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``union_by_name``, prepending a ``source_col`` column with each row's source name."""
    return union_by_name(
        *[df.select(F.lit(name).alias(source_col), "*") for name, df in sources.items()]
    )


def _key_names(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _join(
    left: DataFrame, right: DataFrame, on: Keys, how: str, null_is_key: bool
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in _key_names(on)}
    right = right.withColumnsRenamed(right_aliases)
    conditions = [_hash(left, right_aliases) == _hash(right, right_aliases.values())]
    for key, alias in right_aliases.items():
        conditions.append(
            F.col(key).eqNullSafe(F.col(alias))
            if null_is_key
            else F.col(key) == F.col(alias)
        )
    return left.join(right, conditions, how).drop(*right_aliases.values())


def _hash(rows: DataFrame, keys: Iterable[str]) -> Column:
    """Hash the join keys, casting integers to bigint first because the hash depends on integer width."""
    dtypes = dict(rows.dtypes)
    return F.xxhash64(
        *[
            F.col(key).cast("bigint") if dtypes[key].endswith("int") else key
            for key in keys
        ]
    )
