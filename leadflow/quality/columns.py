"""Column profiling for any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions import quoted


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of profile statistics per column.

    Each row has ``column_name``, ``position``, ``data_type``, the non-null count ``filled``
    and the exact distinct count ``distinct_values``.
    """
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count(quoted(name)).alias("filled"),
            F.count_distinct(quoted(name)).alias("distinct_values"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, 1)
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
