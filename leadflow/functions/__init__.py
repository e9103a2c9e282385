"""Column expressions. All of them use Spark's built-in functions and run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column or field name so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def with_optimizer_barrier(expr: Column) -> Column:
    """Prevent Spark from inlining an expensive expression into downstream filters and projections.

    The result is a generator expression, so use it as a top-level column, one per ``select``.
    """
    return F.explode_outer(F.array(expr))
