"""Parse raw responses from the enrichment service, which looks up organizations by email domain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.documents import json_number, json_text, parse_object
from leadflow.operators.dedupe import last_per_key
from leadflow.operators.partitioning import repartition_for_parsing

_AMOUNT_TYPE = "decimal(38,2)"

# Output column name -> (source field in the organization object, data type).
_DETAILS = {
    "company_name": ("name", "string"),
    "crunchbase_url": ("crunchbase_url", "string"),
    "total_funding": ("total_funding", _AMOUNT_TYPE),
    "latest_funding_stage": ("latest_funding_stage", "string"),
    "annual_revenue": ("annual_revenue", _AMOUNT_TYPE),
    "latest_funding_date": ("latest_funding_round_date", "string"),
    "state": ("state", "string"),
    "industry": ("industry", "string"),
    "founded_year": ("founded_year", "double"),
    "employees": ("estimated_num_employees", "double"),
    "unrounded_revenue": ("annual_revenue", "double"),
}

# The detail columns used by the enrichment job.
FUNDING_DETAILS = [
    "company_name",
    "crunchbase_url",
    "total_funding",
    "latest_funding_stage",
    "annual_revenue",
    "latest_funding_date",
    "state",
]


def parse_responses(
    responses: DataFrame, details: Sequence[str] = FUNDING_DETAILS
) -> DataFrame:
    """Parse each response into ``response_id``, ``domain``, ``fetched_at``, ``outcome`` and ``details``.

    The outcome is ``unreadable``, ``found``, ``error`` or ``empty``; a malformed body never fails the
    job. Non-numeric amounts become null. ``absent`` lists the details whose field is missing from the
    response, as opposed to explicitly null. ``has_error`` flags an error even if an organization is present.
    """
    fields = sorted({"name", *(_DETAILS[name][0] for name in details)})
    body_schema = f"organization: struct<{', '.join(f'{field}: variant' for field in fields)}>, error: string"
    outcome = (
        F.when(F.isnull("reply"), "unreadable")
        .when(F.isnotnull("reply.organization"), "found")
        .when(F.isnotnull("reply.error"), "error")
        .otherwise("empty")
    )
    detail_cols, absent_cols = [], []
    for name in details:
        field, data_type = _DETAILS[name]
        raw = F.col("reply.organization")[field]
        detail_cols.append(
            (
                json_text(raw) if data_type == "string" else json_number(raw, data_type)
            ).alias(name)
        )
        absent_cols.append(F.when(raw.isNull(), name))
    return (
        repartition_for_parsing(responses, "response_id")
        .withColumn("reply", parse_object("body", body_schema))
        .select(
            "response_id",
            "domain",
            "fetched_at",
            outcome.alias("outcome"),
            F.isnotnull("reply.error").alias("has_error"),
            *detail_cols,
            F.array_compact(F.array(*absent_cols).cast("array<string>")).alias(
                "absent"
            ),
        )
    )


def get_latest_organizations(
    responses: DataFrame,
    details: Sequence[str] = FUNDING_DETAILS,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return the details from each domain's latest response that contains an organization.

    ``also`` lists additional ``parse_responses`` columns to include.
    """
    found = parse_responses(responses.filter(F.isnotnull("domain")), details).filter(
        F.col("outcome") == "found"
    )
    latest = last_per_key(
        found.select("domain", "response_id", *details, *also),
        ["domain"],
        "response_id",
    )
    return latest.drop("response_id")
