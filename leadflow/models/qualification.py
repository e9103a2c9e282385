"""Lead qualification classifier trained on the sales team's decisions."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.rules import crm_profile_link, is_qualified
from leadflow.functions.text import words
from leadflow.models import ModelResult, report_metrics
from leadflow.models.features import (
    split_by_time,
    add_prior_examples,
    with_hashed_features,
)
from leadflow.operators.joins import lookup
from leadflow.scratch import materialize_with_metrics

_DEGREES = ["1st", "2nd", "3rd"]
_POST_COUNTS = [1, 2, 4, 8]
_NUM_HASH_FEATURES = 1 << 14


def train_and_score(
    crm_contacts: DataFrame, reactions: DataFrame, train_before: datetime, folder: str
) -> ModelResult:
    """Train the classifier and return each contact's ``score`` from 0 to 1, with its ``split`` and ``label``.

    The model is trained on labeled contacts created before ``train_before``, saved as ``model``
    in a new ``folder``, and evaluated by area under the ROC curve on those created later.
    """
    label = F.when(is_qualified(), 1).when(F.col("social_stage") == "Unqualified", 0)
    split = split_by_time("label", "created_at", train_before)
    labeled = crm_contacts.withColumn("label", label).withColumn("split", split)
    is_test = F.col("split") == "test"
    contacts, counts = materialize_with_metrics(
        _with_tokens(labeled, reactions).select("vid", "split", "label", "tokens"),
        train=F.count_if(F.col("split") == "train"),
        qualified=F.count_if(is_test & (F.col("label") == 1)),
        unqualified=F.count_if(is_test & (F.col("label") == 0)),
    )
    # Without standardization, regularization penalizes rare words, such as employer names, the most.
    estimator = LogisticRegression(
        regParam=2 / (counts["train"] + 2), standardization=False, maxIter=40, tol=1e-4
    )
    estimator.fit(
        _with_features(add_prior_examples(contacts.filter(F.col("split") == "train")))
    ).save(f"{folder}/model")

    scored = _score_contacts(contacts, folder).select("vid", "split", "label", "score")
    auc = None
    if counts["qualified"] and counts["unqualified"]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            scored.filter(is_test)
        )
    return report_metrics(
        scored,
        folder,
        test_rows=counts["qualified"] + counts["unqualified"],
        area_under_roc=auc,
    )


def score(crm_contacts: DataFrame, reactions: DataFrame, folder: str) -> DataFrame:
    """Return each contact's ``vid`` and ``score`` using the model saved in ``folder``."""
    return _score_contacts(_with_tokens(crm_contacts, reactions), folder).select(
        "vid", "score"
    )


def _score_contacts(contacts: DataFrame, folder: str) -> DataFrame:
    predictions = LogisticRegressionModel.load(f"{folder}/model").transform(
        _with_features(contacts)
    )
    return predictions.withColumn("score", vector_to_array(F.col("probability"))[1])


def _with_features(contacts: DataFrame) -> DataFrame:
    return with_hashed_features(
        contacts, F.coalesce("tokens", F.array()), _NUM_HASH_FEATURES, "features"
    )


def _with_tokens(crm_contacts: DataFrame, reactions: DataFrame) -> DataFrame:
    """Add ``tokens`` from the job title and reaction activity. Omits fields set by sales to avoid label leakage."""
    post_count = F.count_distinct("post_url")
    indicators = {
        **{f"posts:{threshold}": post_count >= threshold for threshold in _POST_COUNTS},
        **{
            f"degree:{degree}": F.bool_or(F.col("degree") == degree)
            for degree in _DEGREES
        },
        "reaction:warm": F.bool_or(F.lower("reaction_type") != "like"),
    }
    activity_tokens = F.array_compact(
        F.array(*[F.when(condition, token) for token, condition in indicators.items()])
    )
    activity = reactions.groupBy("profile_link").agg(activity_tokens.alias("traits"))
    contacts = lookup(
        crm_contacts.select("*", crm_profile_link()), activity, "profile_link"
    )
    return contacts.withColumn(
        "tokens", F.concat(words("jobtitle"), F.coalesce("traits", F.array()))
    )
