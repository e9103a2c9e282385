"""Queries that run the corpus operators on a dataset directory with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.bpe import Tokenizer
from leadflow.llm.exact_dedup import find_exact_duplicates
from leadflow.llm.html_extraction import extract_articles
from leadflow.llm.language import train_language_profiles
from leadflow.llm.licenses import scan_licenses
from leadflow.llm.mixing import MixConfig, plan_mix
from leadflow.llm.quality_classifier import train_classifier
from leadflow.llm.quality_rules import BASE_POLICY, apply_policy, build_quality_metrics
from leadflow.llm.simhash import find_near_duplicates
from leadflow.operators.partitioning import repartition_for_parsing
from leadflow.session import apply_defaults

MIX = MixConfig(weights=(5, 2, 1), total_share=1.5, max_epochs=2)
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
QUALITY_THRESHOLD = 0.3
VOCABULARY = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the dataset directory."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization and flag the document to keep in each group."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), digest_all=True
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and evaluate them against the base and current policies."""
    evaluated_df = apply_policy(
        build_quality_metrics(_documents(spark, data_dir))
    ).withColumn("base_failed", ~BASE_POLICY.keeps())
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated_df.select(*leading_cols, *evaluated_df.drop(*leading_cols).columns)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document declares and what the most restrictive one permits."""
    return scan_licenses(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    return plan_mix(_documents(spark, data_dir), MIX)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate cluster."""
    clusters_df = find_near_duplicates(
        _documents(spark, data_dir),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels of 80% of the documents and score every document."""
    docs = _documents(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    model = train_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on 75% of the documents and predict every document's language."""
    docs = _documents(spark, data_dir)
    is_held_out = _in_fold(2, of=4)
    model = train_language_profiles(docs.filter(~is_held_out))
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.predict("text").alias("guess")
    )
    return predictions_df.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return tokenized(_documents(spark, data_dir), ["doc_id"], tokenizer_dir).drop(
        "token_ids"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an extraction wrapper from each host's pages and use it to extract the article from every page."""
    return extract_articles(
        repartition_for_parsing(read_table(spark, data_dir, "pages"), "page_id")
    )


def tokenized(
    docs: DataFrame, columns: list[str], tokenizer_dir: str | None = None
) -> DataFrame:
    """Return ``columns`` plus each text's ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``token_ids``.

    The digests are computed over the space-separated decimal token ids and the decoded text. The
    vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer = Tokenizer(
        docs.sparkSession,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY),
    )
    return docs.select(*columns, tokenizer.round_trip("text").alias("tokens")).select(
        *columns,
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        F.col("tokens.ids").alias("token_ids"),
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, data_dir, "documents"), "doc_id")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo ``of``, equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
