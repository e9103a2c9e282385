"""Run user-supplied SQL against stored tables without rewriting the query."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from leadflow.functions import quoted
from leadflow.scratch import new_scratch_path
from leadflow.sinks.table import Table, empty_dataframe

Tables = Mapping[str, Table]


def run_sql(
    spark: SparkSession, query: str, tables: Tables, datasets: Mapping[str, Tables]
) -> DataFrame:
    """Run SQL that references ``tables`` by unqualified name, or tables in ``datasets`` as ``<dataset>.<name>``.

    Both are exposed as read-only views. Unqualified views are registered in an isolated session, so
    the caller's views are unaffected. Qualified views need a schema in Spark's catalog, which is shared
    across sessions. They exist only while the query is resolved, and a name collision raises an error.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value and spark.conf.isModifiable(key):
            session.conf.set(key, value)
    for name, table in _tables_to_register(tables, query).items():
        _bind_to_session(session, table.read()).createTempView(quoted(name))
    with ExitStack() as cleanup:
        for dataset, dataset_tables in datasets.items():
            if not session.catalog.databaseExists(quoted(dataset)):
                session.sql(
                    f"CREATE SCHEMA {quoted(dataset)} LOCATION {{folder}}",
                    folder=new_scratch_path(spark, "schema"),
                )
                cleanup.callback(session.sql, f"DROP SCHEMA {quoted(dataset)}")
            for name, table in _tables_to_register(dataset_tables, query).items():
                view = f"{quoted(dataset)}.{quoted(name)}"
                session.sql(f"CREATE VIEW {view} AS {_select_all(table)}")
                cleanup.callback(session.sql, f"DROP VIEW IF EXISTS {view}")
        return _bind_to_session(spark, session.sql(query))


def _tables_to_register(tables: Tables, query: str) -> Tables:
    """Return the tables that have been written or may be referenced by the query. The rest are not opened."""
    return {
        name: table
        for name, table in tables.items()
        if name.lower() in query.lower() or table.is_written
    }


def _bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``spark``. This works because a union inherits the session of its left input."""
    return empty_dataframe(spark, df.schema).union(df)


def _select_all(table: Table) -> str:
    if table.is_working_copy:
        raise ValueError(
            f"{table.path} is a working copy, which can be named only plainly"
        )
    if table.is_written:
        return f"SELECT {', '.join(map(quoted, table.schema.names))} FROM parquet.{quoted(table.location)}"
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in table.schema
    ]
    return f"SELECT {', '.join(null_columns)} WHERE false"
