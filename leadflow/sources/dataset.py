"""A folder that holds the project's tables as ``<name>.parquet``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadflow import schemas
from leadflow.scratch import new_scratch_path
from leadflow.session import apply_defaults
from leadflow.sinks.table import Table, read_current
from leadflow.sinks.warehouse import LOAD_KEYS, Warehouse

TABLES = {
    "engagements": schemas.ENGAGEMENTS,
    "export_files": schemas.EXPORT_FILES,
    "post_links": schemas.POST_LINKS,
    "stored_contacts": schemas.CONTACTS,
    "stored_companies": schemas.COMPANIES,
    "stored_posts": schemas.POSTS,
    "crm_pages": schemas.CRM_PAGES,
    "crm_contacts": schemas.CRM_CONTACTS,
    "crm_changes": schemas.CRM_CHANGES,
    "org_responses": schemas.ORG_RESPONSES,
    "delivery_log": schemas.DELIVERY_LOG,
}


class Dataset:
    """Read-only access by table name: ``data["engagements"]``. Jobs that write use working copies."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_current(self.spark, self.path(name), TABLES[name])

    def working_copy(self, name: str) -> Table:
        """Return a writable working copy of the named table in the shared scratch folder."""
        return Table(
            self.spark,
            new_scratch_path(self.spark, name),
            TABLES[name],
            original=self[name],
        )

    def working_warehouse(self) -> Warehouse:
        """Return a writable warehouse in the shared scratch folder, lazily seeded from the three ``stored_*`` tables."""
        loaders = {
            name: partial(self.__getitem__, f"stored_{name}") for name in LOAD_KEYS
        }
        return Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"), loaders)

    def empty_warehouse(self) -> Warehouse:
        """Return a new, empty warehouse in the shared scratch folder."""
        return Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
