"""Deduplication and top-N per key by explicit ordering, since ``dropDuplicates`` keeps an arbitrary row."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions import ColumnOrName, as_column
from leadflow.session import get_shuffle_partitions


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName, **totals: Column
) -> DataFrame:
    """Return the row with the minimum ``order`` for each key, grouping null keys together.

    ``totals`` are additional aggregates over all rows of the key. Partial aggregation runs before
    the shuffle, so a hot key shuffles only one row per task.
    """
    return _one_per_key(rows, keys, F.min_by, order, totals)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName, **totals: Column
) -> DataFrame:
    """Return the row with the maximum ``order`` for each key. See ``first_per_key``."""
    return _one_per_key(rows, keys, F.max_by, order, totals)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order: ColumnOrName,
    totals: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    aggregated = aggregate_by(
        rows, keys, _row=agg_func(F.struct(*value_cols), order), **totals
    )
    return aggregated.select(*keys, "_row.*", *totals)


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, optimized for string or struct aggregates that force a sort.

    Spark sorts on an eight-byte prefix of the first key before comparing full values. URLs share a
    common prefix, so grouping by their hash first avoids nearly all full comparisons.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        rows.groupBy(F.xxhash64(*keys), *keys)
        .agg(*agg_exprs)
        .select(*keys, *aggregates)
    )


def last_non_null(column: str, order: ColumnOrName) -> Column:
    """Return an aggregate that selects the non-null value of ``column`` with the maximum ``order``."""
    return F.max_by(column, F.when(F.isnotnull(column), as_column(order)))


def nulls_last(*columns: ColumnOrName) -> Column:
    """Build a sort key for ``first_per_key`` that orders by each column ascending, nulls last."""
    return F.struct(
        *[field for column in columns for field in (F.isnull(column), column)]
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows for each key, with a 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles only ``limit`` rows
    per task. This only holds up to ``spark.sql.optimizer.windowGroupLimitThreshold``. Larger limits
    get the same effect from a first pass over salted keys, with one salt value per shuffle partition.
    """

    def top_n(candidates: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("place", row_number).filter(
            F.col("place") <= limit
        )

    spark = rows.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = top_n(
            rows,
            *keys,
            F.pmod(F.xxhash64(*rows.columns), F.lit(get_shuffle_partitions(spark))),
        )
    return top_n(rows, *keys)
