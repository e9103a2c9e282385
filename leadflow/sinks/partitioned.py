"""A copy-on-write table whose updates rewrite only the affected partitions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow import files, schemas
from leadflow.sinks.table import Table, empty_dataframe


class PartitionedTable:
    """A table at ``path``, partitioned by ``partition_expr``: a low-cardinality integer expression, such as a day.

    A small manifest tracks the current directory of each partition. An update writes new
    directories and takes effect atomically when the manifest's next snapshot commits. Nothing is
    overwritten or deleted. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_expr: Column
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.part = partition_expr.cast("long")
        self._manifest = Table(
            spark, f"{self.path}/manifest", schemas.struct(folder=schemas.STRING)
        )

    @property
    def snapshot(self) -> int:
        """The current snapshot number, which increases with each update."""
        return self._manifest.snapshot

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._read(self._folders().values())

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in ``df``."""
        return [partition for (partition,) in df.select(self.part).distinct().collect()]

    def update(
        self, partitions: Collection[int], transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite ``partitions`` by applying ``transform`` to their rows, and return the whole table."""
        dirs = self._folders()
        output_dir = f"rows-{uuid.uuid4().hex}"
        transformed = transform(
            self._read(
                [dirs.pop(partition) for partition in partitions if partition in dirs]
            )
        )
        df = transformed.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema],
            self.part.alias("part"),
        )
        df.hint("rebalance", "part").write.partitionBy("part").parquet(
            f"{self.path}/{output_dir}"
        )
        new_dirs = _folders_by_partition(
            f"{output_dir}/{name}"
            for name in files.list_matching_names(
                self.spark, f"{self.path}/{output_dir}", "part=*"
            )
        )
        if not new_dirs.keys() <= set(partitions):
            raise ValueError(
                "the change made rows outside the partitions that it was given"
            )
        current_dirs = list((dirs | new_dirs).values())
        dir_array = F.array_remove(F.split(F.lit(" ".join(current_dirs)), " "), "")
        self._manifest.replace(
            self.spark.range(1, numPartitions=1).select(
                F.explode(dir_array).alias("folder")
            )
        )
        return self._read(current_dirs)

    def _folders(self) -> dict[int, str]:
        return _folders_by_partition(
            row.folder for row in self._manifest.read().collect()
        )

    def _read(self, dirs: Collection[str]) -> DataFrame:
        if not dirs:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/{directory}" for directory in dirs]
        )


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Return the key's hash bucket, for use as the partition expression of a table without a date column."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def _folders_by_partition(dirs: Iterable[str]) -> dict[int, str]:
    return {int(directory.rpartition("=")[2]): directory for directory in dirs}
