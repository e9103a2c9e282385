"""Stream partition rows through a Python generator using size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadflow.session import apply_defaults

_BATCH_CHARS = 4 << 20
_ROW_OVERHEAD = 256


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows, passed in order as tuples. Its output must match ``schema_ddl``."""
    apply_defaults(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*[column.to_pylist() for column in batch.columns])
        )
        for chunk in _batch_by_size(func(input_rows)):
            yield pa.record_batch(
                [
                    pa.array(values, dtype)
                    for values, dtype in zip(zip(*chunk), schema.types)
                ],
                schema,
            )

    return df.mapInArrow(process_partition, schema_ddl)


def _batch_by_size(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, batch_chars = [], 0
    for row in rows:
        batch.append(row)
        batch_chars += _ROW_OVERHEAD + sum(
            len(value) for value in row if isinstance(value, str)
        )
        if batch_chars >= _BATCH_CHARS:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch
