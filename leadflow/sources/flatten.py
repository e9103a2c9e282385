"""Flatten CRM entries into wide tables with one string column per property."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions import quoted
from leadflow.functions.dates import integer_divide
from leadflow.operators.joins import union_by_name
from leadflow.operators.sequences import with_global_row_number
from leadflow.scratch import materialize_with_metrics, materialize_partitions
from leadflow.sources.crm_pages import ENTRY_KEY, entry_property

# Contact properties shown in the sales team's standard view.
STANDARD_PROPERTIES = [
    "firstname",
    "lastname",
    "email",
    "company",
    "createdate",
    "social_stage",
    "social_outreached",
    "linkedin_profile_url",
    "latest_funding_date",
    "latest_funding_stage",
    "total_funding",
    "post_id",
    "post",
]

COLUMNS_PER_GROUP = 1000


def write_wide(
    entries: DataFrame, folder: str, columns_per_group: int = COLUMNS_PER_GROUP
) -> list[DataFrame]:
    """Flatten all observed properties, write them to a new folder and read back one DataFrame per column group.

    The set of properties is unbounded but table width is limited, so columns are sorted by name
    and stored in groups (``columns-0``, ``columns-1``, ...). Every group has one row per entry,
    and only the first includes ``vid``.
    """
    group_dfs = []
    for group_index, names in enumerate(
        iter_property_name_groups(entries, columns_per_group)
    ):
        wide = flatten(entries, names)
        (wide.drop("vid") if group_index else wide).write.parquet(
            f"{folder}/columns-{group_index}"
        )
        group_dfs.append(
            entries.sparkSession.read.parquet(f"{folder}/columns-{group_index}")
        )
    return group_dfs


def iter_property_name_groups(
    entries: DataFrame, group_size: int
) -> Iterator[list[str]]:
    """Iterate over sorted property names, collecting one group at a time. Always yields at least one group."""
    distinct_names = (
        entries.select(F.explode(F.map_keys("properties")).alias("name"))
        .filter("name != 'vid'")
        .distinct()
    )
    names_df, metrics = materialize_with_metrics(distinct_names, names=F.count("*"))
    groups = [names_df]
    if metrics["names"] > group_size:
        grouped_df = with_global_row_number(names_df, "name").withColumn(
            "group", integer_divide(F.col("place") - 1, group_size)
        )
        groups = materialize_partitions(
            grouped_df, "group", -(-metrics["names"] // group_size)
        )
    return (sorted(row.name for row in group.collect()) for group in groups)


def flatten(entries: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Select ``ENTRY_KEY``, ``vid`` and one column per property. The entry's vid overrides a property named ``vid``.

    Spark column names are case-insensitive, so names that collide when case is ignored get trailing
    underscores. The original name is stored in the column metadata under ``property``.
    """
    columns = [F.col("vid").alias("vid", metadata={"property": "vid"})]
    used_names = {"", "vid", *ENTRY_KEY}
    for name in properties:
        if name == "vid":
            continue
        column_name = name
        while column_name.casefold() in used_names:
            column_name += "_"
        used_names.add(column_name.casefold())
        columns.append(
            entry_property(name).alias(column_name, metadata={"property": name})
        )
    return entries.select(*ENTRY_KEY, *columns)


def unpivot_non_null(*group_dfs: DataFrame) -> DataFrame:
    """Unpivot ``flatten`` tables into ``column_name`` (the original property name) and ``value``, dropping nulls."""
    return union_by_name(*map(_unpivot_table, group_dfs))


def _unpivot_table(wide: DataFrame) -> DataFrame:
    stack_args = []
    for field in wide.schema:
        if "property" in field.metadata:
            stack_args += [
                F.lit(field.metadata["property"]),
                F.col(quoted(field.name)).cast("string"),
            ]
    stack_expr = F.stack(F.lit(len(stack_args) // 2), *stack_args).alias(
        "column_name", "value"
    )
    return wide.select(*ENTRY_KEY, stack_expr).filter(F.isnotnull("value"))
