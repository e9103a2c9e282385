"""Estimate annual revenue where the enrichment service does not provide it."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.models import ModelResult, report_metrics
from leadflow.models.features import split_by_time, with_hashed_features
from leadflow.scratch import materialize_with_metrics
from leadflow.sources.organizations import get_latest_organizations

_NUMERIC_FEATURES = ["employees", "total_funding"]
_CATEGORICAL_FEATURES = ["industry", "latest_funding_stage"]
_NUM_HASH_FEATURES = 256


def estimate_revenue(
    responses: DataFrame, train_before: datetime, folder: str
) -> ModelResult:
    """Return the ``split``, reported ``annual_revenue`` and ``estimate`` for each domain with an organization.

    Log revenue is regressed on employee count, funding, industry and funding stage, using responses
    fetched before ``train_before``. Estimates are clipped to the training revenue range, and are 1 if
    there is no training data. Reports the mean absolute log error on later responses, alongside that
    of a baseline that always predicts the median.
    """
    latest_orgs = get_latest_organizations(
        responses,
        ["unrounded_revenue", *_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES],
        also=["fetched_at"],
    )
    labeled = latest_orgs.withColumn(
        "annual_revenue", _positive_or_null("unrounded_revenue")
    ).withColumns(
        {
            "label": F.log("annual_revenue"),
            "split": split_by_time("annual_revenue", "fetched_at", train_before),
        }
    )
    is_train = F.col("split") == "train"
    train_label = F.when(is_train, F.col("label"))
    organizations, label_stats = materialize_with_metrics(
        _with_features(labeled).select(
            "domain", "split", "annual_revenue", "label", "features"
        ),
        least=F.min(train_label),
        median=F.percentile_approx(train_label, 0.5),
        greatest=F.max(train_label),
    )
    if label_stats["least"] == label_stats["greatest"]:
        predictions = organizations.withColumn(
            "prediction", F.lit(label_stats["least"] or 0.0)
        )
    else:
        model = LinearRegression(solver="normal", regParam=0.02).fit(
            organizations.filter(is_train)
        )
        clipped = F.least(
            F.greatest("prediction", F.lit(label_stats["least"])),
            F.lit(label_stats["greatest"]),
        )
        predictions = model.transform(organizations).withColumn("prediction", clipped)

    metrics_df = predictions.filter(F.col("split") == "test").select(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.col("label") - F.col("prediction"))).alias("log_error"),
        F.avg(F.abs(F.col("label") - F.lit(label_stats["median"]))).alias(
            "log_error_of_median"
        ),
    )
    estimates = predictions.select(
        "domain", "split", "annual_revenue", F.exp("prediction").alias("estimate")
    )
    return report_metrics(estimates, folder, **metrics_df.first().asDict())


def _positive_or_null(column: str) -> Column:
    value = F.col(column).cast("double")
    return F.when((value > 0) & (value < float("inf")), value)


def _with_features(organizations: DataFrame) -> DataFrame:
    """Add ``features`` from log-scaled numeric columns, missing-value indicators and hashed categories.

    Interaction terms let employee count or funding carry more weight when the other is missing.
    """
    log_employees, log_funding = (
        F.log(_positive_or_null(name)) for name in _NUMERIC_FEATURES
    )
    numeric_features = {
        "staff": log_employees,
        "funding": log_funding,
        "no_staff": log_employees.isNull(),
        "no_funding": log_funding.isNull(),
        "no_size": log_employees.isNull() & log_funding.isNull(),
        "staff_alone": F.when(log_funding.isNull(), log_employees),
        "funding_alone": F.when(log_employees.isNull(), log_funding),
    }
    with_numeric = organizations.withColumns(
        {
            name: F.zeroifnull(value.cast("double"))
            for name, value in numeric_features.items()
        }
    )
    category_tokens = F.array(
        *[F.concat_ws("=", F.lit(column), column) for column in _CATEGORICAL_FEATURES]
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "kinds"], outputCol="features"
    )
    return assembler.transform(
        with_hashed_features(with_numeric, category_tokens, _NUM_HASH_FEATURES, "kinds")
    )
