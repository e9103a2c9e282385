"""Models for scoring, estimation, segmentation and matching. Each job is evaluated on held-out rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.sinks.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelResult:
    """A model's output ``rows`` and its ``quality`` metrics. Undefined metrics are None."""

    rows: DataFrame
    quality: dict[str, float | None]


def report_metrics(
    rows: DataFrame, folder: str, **quality: float | None
) -> ModelResult:
    """Log the evaluation metrics and write them to the ``quality`` table in the model's folder."""
    log.info("quality of the model in %s: %s", folder, quality)
    spark = rows.sparkSession
    metrics_df = spark.range(1, numPartitions=1).withColumns(
        {name: F.lit(value) for name, value in quality.items()}
    )
    Table(
        spark,
        f"{folder}/quality",
        schemas.struct(**dict.fromkeys(quality, schemas.DOUBLE)),
    ).replace(metrics_df)
    return ModelResult(rows, quality)
