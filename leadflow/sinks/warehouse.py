"""The warehouse: a folder of named tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from leadflow import files, schemas
from leadflow.functions import ColumnOrName, with_optimizer_barrier
from leadflow.functions.text import canonical_link
from leadflow.operators.joins import absent_from
from leadflow.session import apply_defaults
from leadflow.sinks.table import Table
from leadflow.sinks.views import run_sql

# Target tables in load order, each mapped to the key used to detect new rows.
LOAD_KEYS = {"contacts": "profile_link", "companies": "company_id", "posts": "post_url"}

_SCHEMAS = {
    "contacts": schemas.CONTACTS,
    "companies": schemas.COMPANIES,
    "posts": schemas.POSTS,
    "people": schemas.PEOPLE,
    "reactions": schemas.REACTIONS,
    "quarantine": schemas.QUARANTINE,
    "erased": schemas.ERASED,
}
_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


class TableFolder:
    """Tables under ``path``, accessed by name: ``folder["visits"].read()``. Each schema is inferred on first append."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = apply_defaults(spark)
        self.path = path.rstrip("/")
        self._declared: dict[str, Table] = {}

    def __getitem__(self, name: str) -> Table:
        if not _NAME.fullmatch(name):
            raise ValueError(
                f"{name!r} is not a table name: use letters, digits and underscores"
            )
        return self._declared.get(name) or Table(self.spark, f"{self.path}/{name}")

    def tables(self) -> dict[str, Table]:
        """Return all declared or written tables, keyed by name."""
        discovered = {
            name: self[name]
            for name in files.list_matching_names(self.spark, self.path, "*")
            if _NAME.fullmatch(name)
        }
        return {
            name: table for name, table in discovered.items() if table.is_written
        } | self._declared

    def append(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Append to each named table, creating it if needed, and return the rows written per table."""
        targets = {name: self[name] for name in tables}
        return {name: targets[name].append(df) for name, df in tables.items()}

    def sql(self, query: str, dataset: str | None = None) -> DataFrame:
        """Run Spark SQL that references these tables by unqualified name or as ``<dataset>.<name>``. See ``run_sql``."""
        tables = self.tables()
        return run_sql(self.spark, query, tables, {dataset: tables} if dataset else {})


class Warehouse(TableFolder):
    """A ``TableFolder`` with declared schemas for the lead pipeline's tables, so they read as empty until written.

    ``originals`` maps table names to loader functions. Those tables become working copies of the loaded data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        originals: Mapping[str, Callable[[], DataFrame]] | None = None,
    ):
        super().__init__(spark, path)
        for name, schema in _SCHEMAS.items():
            self._declared[name] = Table(
                spark, f"{self.path}/{name}", schema, (originals or {}).get(name)
            )

    @classmethod
    def at(cls, spark: SparkSession, location: Warehouse | str) -> Warehouse:
        """Open the warehouse at a path, or return ``location`` if it is already a warehouse."""
        return location if isinstance(location, cls) else cls(spark, location)

    def without_erased(
        self, df: DataFrame, link_col: ColumnOrName = "profile_link"
    ) -> DataFrame:
        """Filter out rows for erased people, since any new scrape can reintroduce them."""
        if not self["erased"].is_written:
            return df
        keyed_df = df.select(
            "*",
            with_optimizer_barrier(canonical_link(link_col)).alias("canonical_link"),
        )
        return absent_from(keyed_df, self["erased"].read(), "canonical_link").drop(
            "canonical_link"
        )


def query_datasets(
    spark: SparkSession, query: str, datasets: Mapping[str, TableFolder]
) -> DataFrame:
    """Run Spark SQL that references tables as ``<dataset>.<name>``."""
    return run_sql(
        spark, query, {}, {name: folder.tables() for name, folder in datasets.items()}
    )
