"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve their input columns, including extra columns of any name. Every column is
nullable, texts of any length are processed in full, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.exact_dedup import drop_exact_duplicates
from leadflow.llm.language import filter_known_languages, train_language_profiles
from leadflow.llm.mixing import mix_sources
from leadflow.llm.queries import (
    MAX_BIT_DISTANCE,
    MIX,
    SHINGLE_WORDS,
    read_table,
    tokenized,
)
from leadflow.llm.simhash import drop_near_duplicates
from leadflow.operators.partitioning import repartition_for_parsing
from leadflow.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language profiles on the labelled documents and drop documents that match no profile.

    Null texts and texts without letters are dropped. A missing ``lang`` is filled in, and duplicate rows are kept.
    """
    docs = repartition_for_parsing(docs, "doc_id")
    return filter_known_languages(docs, train_language_profiles(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the lowest ``doc_id`` (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts with similar SimHash fingerprints, keeping the lowest ``doc_id`` per group (nulls last)."""
    return drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of the words.

    Repeated documents keep their ``doc_id``. Each source's last document is truncated to the budget, so
    ``n_chars`` is recomputed. Null is treated as a separate source, and texts without words are dropped.
    """
    return mix_sources(docs, MIX).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null texts have no tokens."""
    return tokenized(docs, ["doc_id", "lang", "source"])


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table, materializing intermediate results as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
