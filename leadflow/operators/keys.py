"""Compact surrogate keys for long values that a job compares but never outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compact_key(df: DataFrame, column: str) -> Column:
    """Return a collision-free, null-preserving key expression for the values of ``column`` in ``df``.

    Uses a 64-bit hash, falling back to the column itself if any values collide. The collision check
    eagerly scans the column and shuffles its distinct values, so it is best suited to long values
    that repeat often.
    """
    hashed = F.when(F.isnotnull(column), F.xxhash64(column))
    values_per_hash = F.count("*").over(Window.partitionBy(hashed))
    collisions = (
        df.select(column)
        .distinct()
        .select(values_per_hash.alias("alike"))
        .filter("alike > 1")
    )
    return hashed if collisions.isEmpty() else F.col(column)
