"""Helpers for building small test tables and comparing results."""

import json
import math
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from leadflow.sources.dataset import TABLES

# Two synthetic links with the same ``xxhash64`` value.
HASH_COLLISION_LINKS = ("in/made-up-twins", "in/sfuit6ytJ5I8g")


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema, records) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(spark, schema, records):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def rows(df, *columns) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, nulls first."""
    return sorted(
        arrow_to_tuples(df.select(*(columns or ["*"])).toArrow()), key=_sort_key
    )


def values(df, column) -> list:
    return [value for (value,) in rows(df, column)]


def _sort_key(row):
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def get_physical_plan(df) -> str:
    """Return the physical plan as text; after ``collect``, this includes the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, folder) -> pa.Table:
    """Run SQL in DuckDB over a dataset directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(folder) / f"{name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual_counts = Counter(arrow_to_tuples(actual.select(exact_cols)))
    expected_counts = Counter(arrow_to_tuples(expected.select(exact_cols)))
    if actual_counts != expected_counts:
        raise AssertionError(
            f"unexpected: {list(actual_counts - expected_counts)[:3]}; missing: {list(expected_counts - actual_counts)[:3]}"
        )
    sort_keys = [(name, "ascending") for name in exact_cols]
    for name in set(actual.column_names) - set(exact_cols):
        for left, right in zip(
            actual.sort_by(sort_keys)[name].to_pylist(),
            expected.sort_by(sort_keys)[name].to_pylist(),
        ):
            assert left == right or math.isclose(left, right, rel_tol=1e-9), (
                name,
                left,
                right,
            )


@contextmanager
def settings(spark, changes: dict):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class CallRecorder:
    """Record the arguments of every call that executors make to a function."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.folder = folder

    def around(self, func):
        folder = self.folder

        def wrapper(*args):
            (folder / uuid.uuid4().hex).write_text(json.dumps(args))
            return func(*args)

        return wrapper

    def calls(self) -> list[list]:
        return [json.loads(file.read_text()) for file in self.folder.iterdir()]
