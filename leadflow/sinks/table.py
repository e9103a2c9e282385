"""A Parquet table that supports appends and non-destructive, snapshot-based rewrites."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow import files
from leadflow.functions import quoted
from leadflow.operators.joins import Keys, absent_from

_SNAPSHOT_PREFIX = "snapshot-"


class Table:
    """A Parquet table at ``path``. With a declared schema, it reads as empty until first written.

    A rewrite goes to a new ``snapshot-<n>`` subfolder, which becomes current once the write
    commits. Existing data is never overwritten or deleted. Concurrent writers are not supported.

    Without a ``schema``, column names, order and types are taken from the first appended DataFrame,
    even if it is empty. Later writes must have the same columns, in any order.

    With ``original``, the table is a working copy: it starts with those rows without copying them
    and never writes to their source. If ``original`` is a callable, it is evaluated lazily.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        original: DataFrame | Callable[[], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._declared = schema
        self._original = original

    @property
    def schema(self) -> StructType:
        """The declared schema, falling back to the schema of the stored data."""
        if self._declared is not None:
            return self._declared
        if not self.is_written:
            raise ValueError(f"there is no table at {self.path}")
        return self.spark.read.parquet(self.location).schema

    @property
    def is_written(self) -> bool:
        """Whether the table has been written, by this library or an external writer."""
        folder = self.location
        return files.exists(self.spark, f"{folder}/_SUCCESS") or bool(
            files.list_matching_names(self.spark, folder, "*.parquet")
        )

    @property
    def is_working_copy(self) -> bool:
        """Whether the table still depends on ``original`` rows stored outside ``location``."""
        return self._original is not None and not self.snapshot

    @property
    def snapshot(self) -> int:
        """The latest committed snapshot number, or 0 if the table has never been rewritten."""
        committed = (
            n
            for n in reversed(self._snapshots())
            if files.exists(self.spark, f"{self._folder(n)}/_SUCCESS")
        )
        return next(committed, 0)

    @property
    def location(self) -> str:
        """The folder containing the current data, for external readers."""
        return self._folder(self.snapshot)

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        location = self.location
        original = self._original if location == self.path else None
        original = original() if callable(original) else original
        if not files.exists(self.spark, location):
            return (
                empty_dataframe(self.spark, self.schema)
                if original is None
                else original
            )
        stored_df = self.spark.read.schema(self.schema).parquet(location)
        return stored_df if original is None else original.unionByName(stored_df)

    def append(self, rows: DataFrame) -> int:
        """Append ``rows``, conformed to the table schema, and return the number of rows written."""
        location = self.location
        observation = Observation()
        if files.is_stream_output(self.spark, location):
            raise ValueError(
                f"{location} belongs to a stream, and would not show rows that are appended otherwise"
            )
        _write(
            self._conform(rows).observe(observation, F.count("*").alias("rows")),
            location,
        )
        return observation.get["rows"]

    def append_new(self, rows: DataFrame, keys: Keys) -> int:
        """Append rows whose key is not already in the table, using null-safe key comparison."""
        return self.append(absent_from(rows, self.read(), keys, null_is_key=True))

    def replace(self, rows: DataFrame, notes: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` as a new snapshot and read it back. ``rows`` may be derived from this table.

        ``notes`` names extra audit columns describing how the rewrite affected each row. They are
        stored in the snapshot and returned here, but excluded from ``read``.
        """
        if files.is_file(self.spark, self.path):
            raise ValueError(
                f"{self.path} is a single file; a table that is rewritten must be a folder"
            )
        folder = self._folder(max(self._snapshots(), default=0) + 1)
        rows = self._conform(rows, notes)
        _write(rows, folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def _snapshots(self) -> list[int]:
        names = files.list_matching_names(
            self.spark, self.path, _SNAPSHOT_PREFIX + "[0-9]" * 8
        )
        return [int(name.removeprefix(_SNAPSHOT_PREFIX)) for name in names]

    def _folder(self, snapshot: int) -> str:
        return (
            f"{self.path}/{_SNAPSHOT_PREFIX}{snapshot:08d}" if snapshot else self.path
        )

    def _conform(self, rows: DataFrame, notes: Sequence[str] = ()) -> DataFrame:
        if self._declared is None and not self.is_written:
            return rows
        schema = self.schema
        if self._declared is None:
            stored_dtypes = {
                (field.name, field.dataType.simpleString()) for field in schema
            }
            if mismatched_columns := sorted(
                {name for name, _ in stored_dtypes ^ set(rows.dtypes)}
            ):
                raise ValueError(
                    f"the columns {', '.join(mismatched_columns)} do not match those of {self.path}"
                )
        return rows.select(
            *[F.col(quoted(field.name)).cast(field.dataType) for field in schema],
            *notes,
        )


def read_current(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the Parquet input at ``path``, which must exist, using its latest committed snapshot if any."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(Table(spark, path).location)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def _write(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(folder)
