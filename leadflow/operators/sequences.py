"""Skew-tolerant window operations: lag/lead, run-length encoding, forward fill and running totals.

A window partitioned by key processes all of a key's rows in one task, which is a problem only for
hot keys (those with more than ``hot_rows`` rows). Hot keys are range-partitioned into ranges of
similar size, and windows are evaluated per key and range. The boundary state passed between ranges
(``seams``) is computed from one summary row per key and range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadflow.functions import ColumnOrName
from leadflow.operators.dedupe import last_non_null
from leadflow.operators.joins import lookup, union_by_name
from leadflow.scratch import materialize

HOT_KEY_THRESHOLD = 1_000_000


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, the key's ``total`` row count, and adjacent rows.

    ``previous`` and ``following`` hold the lag and lead of ``columns`` as structs, and are null for a
    key's first and last row respectively. ``order`` must be unique within each key.
    """
    return _apply_with_skew_handling(
        lambda ranged: _with_neighbours(ranged, columns), df, keys, order, hot_rows
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    run_col: str,
    columns: Sequence[str],
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return the first row of each run of equal ``run_col`` values within a key, treating nulls as equal.

    Adds a 1-based ``run_no``, ``run_length``, and ``previous`` and ``following`` structs that hold
    ``columns`` from the first row of the adjacent runs.
    """
    return _apply_with_skew_handling(
        lambda ranged: _collapse_runs(ranged, run_col, columns),
        df,
        keys,
        order,
        hot_rows,
    )


def fill_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Forward-fill nulls in ``column`` with the key's last preceding non-null value, if any."""
    return _apply_with_skew_handling(
        lambda ranged: _fill_forward(ranged, column), df, keys, order, hot_rows
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum per key. ``column`` must not contain nulls."""
    return _apply_with_skew_handling(
        lambda ranged: _with_running_total(ranged, column), df, keys, order, hot_rows
    )


def with_global_row_number(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Add ``place``, a global 1-based row number by ``order``. Only per-partition counts go through a single task."""
    id_cols = {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    ordered = materialize(df.orderBy(*order).withColumns(id_cols))
    counts = ordered.groupBy("_part").agg(
        F.count("*").alias("_rows"), F.max("_row").alias("_last")
    )
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_last")).alias("_shift"),
    )
    return ordered.join(F.broadcast(offsets), "_part").select(
        *df.columns, F.expr("_row + _shift").alias("place")
    )


@dataclass(frozen=True)
class _RangedRows:
    """Rows tagged with a key ``_hash`` and a ``_range`` ID. Keys can span ranges only if ``is_cut`` is true."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool

    def in_order(self) -> WindowSpec:
        return Window.partitionBy("_hash", *self.keys, "_range").orderBy(*self.order)

    def so_far(self) -> WindowSpec:
        return self.in_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def with_seams(self, boundaries: DataFrame) -> DataFrame:
        # Only the first and last key of a range can span other ranges, so the broadcast has at most two
        # rows per shuffle partition. Unsplit keys have no boundary state, and Spark optimizes the join away.
        lookup_df = F.broadcast(boundaries) if self.is_cut else boundaries.limit(0)
        return lookup(self.rows, lookup_df, [*self.keys, "_range"], null_is_key=True)


def _apply_with_skew_handling(
    operator: Callable[[_RangedRows], DataFrame],
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_rows: int,
) -> DataFrame:
    # Hot keys are detected by hash. Collisions are harmless: the colliding key is just range-partitioned too.
    df = df.withColumn("_hash", F.xxhash64(F.lit(0), *keys))
    hot_keys = (
        df.groupBy("_hash").agg((F.count("*") > hot_rows).alias("_hot")).filter("_hot")
    )
    subsets = []
    if not hot_keys.isEmpty():
        flagged = lookup(df, materialize(hot_keys), "_hash")
        df = flagged.filter(F.isnull("_hot"))
        # Range boundaries are sampled, so materialize the result to keep them stable for downstream steps.
        hot_df = (
            flagged.filter("_hot")
            .repartitionByRange(*keys, *order)
            .withColumn("_range", F.spark_partition_id())
        )
        subsets.append(_RangedRows(materialize(hot_df), keys, order, is_cut=True))
    subsets.append(
        _RangedRows(df.withColumn("_range", F.lit(0)), keys, order, is_cut=False)
    )
    return union_by_name(*map(operator, subsets)).drop("_hash", "_hot", "_range")


def _with_neighbours(ranged: _RangedRows, columns: Sequence[str]) -> DataFrame:
    values = F.struct(*columns)
    sort_key = F.struct(*ranged.order)
    key_window = Window.partitionBy(*ranged.keys)
    cross_range_window = key_window.orderBy("_range")
    boundaries = (
        ranged.rows.groupBy(*ranged.keys, "_range")
        .agg(
            F.count("*").alias("_rows"),
            F.min_by(values, sort_key).alias("_first"),
            F.max_by(values, sort_key).alias("_last"),
        )
        .select(
            *ranged.keys,
            "_range",
            "_rows",
            (F.sum("_rows").over(cross_range_window) - F.col("_rows")).alias("_offset"),
            F.sum("_rows").over(key_window).alias("_total"),
            F.lag("_last").over(cross_range_window).alias("_before"),
            F.lead("_first").over(cross_range_window).alias("_after"),
        )
        .filter(F.col("_total") > F.col("_rows"))
    )
    range_window = ranged.in_order()
    full_range_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return ranged.with_seams(boundaries).select(
        *ranged.rows.columns,
        (F.row_number().over(range_window) + F.zeroifnull("_offset")).alias("position"),
        F.coalesce("_total", F.count("*").over(full_range_window)).alias("total"),
        F.coalesce(F.lag(values).over(range_window), "_before").alias("previous"),
        F.coalesce(F.lead(values).over(range_window), "_after").alias("following"),
    )


def _collapse_runs(
    ranged: _RangedRows, run_col: str, columns: Sequence[str]
) -> DataFrame:
    is_run_start = F.isnull("previous") | ~F.col(run_col).eqNullSafe(
        F.col("previous")[run_col]
    )
    starts = (
        _with_neighbours(ranged, [run_col])
        .filter(is_run_start)
        .select(
            *ranged.rows.columns,
            F.col("position").alias("_start"),
            (F.col("total") + 1).alias("_end"),
        )
    )
    runs = _with_neighbours(
        replace(ranged, rows=materialize(starts) if ranged.is_cut else starts),
        [*columns, "_start"],
    )
    return runs.select(
        *ranged.rows.columns,
        F.col("position").alias("run_no"),
        (F.coalesce("following._start", "_end") - F.col("_start")).alias("run_length"),
        F.col("previous").dropFields("_start").alias("previous"),
        F.col("following").dropFields("_start").alias("following"),
    )


def _fill_forward(ranged: _RangedRows, column: str) -> DataFrame:
    df = _with_carry_over(
        ranged,
        last_non_null(column, F.struct(*ranged.order)),
        F.last("_summary", ignorenulls=True),
    )
    filled = F.coalesce(
        F.last(column, ignorenulls=True).over(ranged.so_far()), "_inherited"
    )
    return df.withColumn(column, filled).drop("_inherited")


def _with_running_total(ranged: _RangedRows, column: str) -> DataFrame:
    df = _with_carry_over(ranged, F.sum(column), F.sum("_summary"))
    total = F.sum(column).over(ranged.so_far()) + F.zeroifnull("_inherited")
    return df.withColumn("running_total", total).drop("_inherited")


def _with_carry_over(
    ranged: _RangedRows, range_agg: Column, merge_agg: Column
) -> DataFrame:
    """Add ``_inherited`` by applying ``merge_agg`` to the ``_summary`` values of the key's preceding ranges."""
    preceding_ranges = (
        Window.partitionBy(*ranged.keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundaries = (
        ranged.rows.groupBy(*ranged.keys, "_range")
        .agg(range_agg.alias("_summary"))
        .select(
            *ranged.keys, "_range", merge_agg.over(preceding_ranges).alias("_inherited")
        )
    )
    return ranged.with_seams(boundaries.filter(F.isnotnull("_inherited")))
