"""Feature engineering and training data helpers shared by the models."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.operators.joins import union_by_name


def split_by_time(label_col: str, time_col: str, train_before: datetime) -> Column:
    """Return ``unlabeled`` for null labels, ``train`` for rows before the cutoff, and ``test`` otherwise."""
    return (
        F.when(F.isnull(label_col), "unlabeled")
        .when(F.col(time_col) < F.lit(train_before), "train")
        .otherwise("test")
    )


def with_hashed_features(
    df: DataFrame, tokens: Column, num_features: int, output_col: str
) -> DataFrame:
    """Add ``output_col``, a binary vector of size ``num_features`` that encodes an array of tokens.

    Feature hashing needs no vocabulary, so model size does not grow with the data.
    """
    hasher = HashingTF(
        inputCol="_tokens", outputCol=output_col, numFeatures=num_features, binary=True
    )
    return hasher.transform(df.withColumn("_tokens", tokens)).drop("_tokens")


def add_prior_examples(examples: DataFrame) -> DataFrame:
    """Append one example with null features for each ``label``, 0 and 1.

    This weak prior lets a classifier be fitted on any number of examples and keeps its predicted
    probabilities away from 0 and 1.
    """
    return union_by_name(
        examples, examples.sparkSession.range(2, numPartitions=1).toDF("label")
    )
