"""Parse and serialize the JSON exchanged with external services."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions import ColumnOrName, with_optimizer_barrier

# Randomized so that it cannot collide with a key sent by an external service.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"


def parse_object(body: ColumnOrName, fields: str) -> Column:
    """Parse the body into a struct of ``fields`` (DDL); null unless it is exactly one complete JSON object.

    A value of the wrong type becomes null without affecting other values. A field declared as ``variant``
    is null only when it is absent. The result is wrapped in ``with_optimizer_barrier``.
    """
    # The parser ignores content after the first value, so wrap the body in an array followed by a sentinel.
    # The sentinel is the second element only if the body is exactly one value.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
    )
    values = F.try_variant_get(
        wrapped, "$", f"array<struct<{fields}, {_END_SENTINEL}: boolean>>"
    )
    validated = F.transform(
        F.array(values),
        lambda pair: F.when(
            F.get(pair, 1)[_END_SENTINEL], pair[0].dropFields(_END_SENTINEL)
        ),
    )
    return with_optimizer_barrier(validated[0])


def json_text(value: ColumnOrName) -> Column:
    """Cast a variant to a string; null for JSON null."""
    return F.try_variant_get(value, "$", "string")


def json_number(value: ColumnOrName, data_type: str) -> Column:
    """Cast a variant to ``data_type``; null unless it is a JSON number that fits. Decimals round half up."""
    is_number = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(is_number, F.try_variant_get(value, "$", data_type))


def json_is_true(value: ColumnOrName) -> Column:
    """Check whether a variant is the JSON value ``true``; never null."""
    return F.to_json(value).eqNullSafe("true")


def property_map(properties: Mapping[str, ColumnOrName]) -> Column:
    """Build a map column from property names to the given values."""
    return F.create_map(
        *[expr for name, value in properties.items() for expr in (F.lit(name), value)]
    )


def drop_null_entries(properties: ColumnOrName) -> Column:
    """Drop map entries whose value is null."""
    return F.map_filter(properties, lambda _, value: value.isNotNull())


def payload(properties: Column) -> Column:
    """Serialize a map as a CRM request body, ``{"properties": {...}}``. Null values become JSON null."""
    return F.to_json(F.struct(properties.alias("properties")))


def payload_properties(body: ColumnOrName) -> Column:
    """Extract the properties map from a request body built by ``payload``."""
    return F.from_json(body, "properties map<string, string>")["properties"]
