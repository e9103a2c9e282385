import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadflow import schemas
from leadflow.llm import queries
from leadflow.llm.quality_classifier import TrainingConfig, features, train_classifier
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)

SMALL_TRAINING_CONFIG = TrainingConfig(shard_examples=20, steps=300, bucket_bits=12)
# Odd IDs are clean prose; even IDs are the same kind of prose, deliberately corrupted.
EXAMPLES = [(i, prose(i) if i % 2 else prose(i).replace(" ", "$$ ")) for i in range(40)]
LABELS = [(i, i % 2) for i in range(40)]


def labels(spark, records):
    schema = schemas.struct(doc_id=schemas.LONG, quality=schemas.INT)
    return make_df(
        spark, schema, [dict(zip(schema.names, record)) for record in records]
    )


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(b"%d" % doc_id) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    return train_classifier(
        documents(spark, EXAMPLES), labels(spark, LABELS), SMALL_TRAINING_CONFIG
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scored = rows(queries.quality_scores(spark, sample_dir))
    label_rows = stored(sample_dir, "labels")
    assert [doc_id for doc_id, *_ in scored] == sorted(
        doc["doc_id"] for doc in stored(sample_dir, "documents")
    )
    assert all(
        held_out == is_held_out(doc_id) and label == (score >= 0.3)
        for doc_id, held_out, score, label in scored
    )
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in label_rows
        if is_held_out(row["doc_id"])
    }
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    label == quality
                    for doc_id, *_, label in scored
                    if true_labels.get(doc_id) == quality
                ]
            )
            > 0.8
        )

    flipped = [
        {**row, "quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    shutil.copyfile(f"{sample_dir}/documents.parquet", tmp_path / "documents.parquet")
    assert rows(queries.quality_scores(spark, str(tmp_path))) == scored


def test_score_is_softmax_of_projected_mean_embedding(spark, model, long_text):
    def compute_reference_score(text: str | None) -> float:
        buckets = np.concatenate(
            list(features((text or "").encode(), SMALL_TRAINING_CONFIG.bucket_bits))
        )
        exp_logits = np.exp(
            model.output @ model.embeddings[buckets].mean(axis=0, dtype=np.float64)
        )
        return exp_logits[1] / exp_logits.sum()

    texts = [
        *EDGE_CASE_TEXTS,
        long_text[:300_000],
        prose(99) + long_text[:300_000].replace(" ", "$$ "),
    ]
    scores = [
        score
        for _, score in rows(
            documents(spark, enumerate(texts)), "doc_id", model.score("text")
        )
    ]
    assert scores == pytest.approx(list(map(compute_reference_score, texts)), abs=1e-5)
    assert scores[-1] < 0.1 < 0.9 < scores[-2]


@pytest.mark.parametrize("stretch_bytes", [1, 7, 100])
def test_features_are_independent_of_chunk_size(monkeypatch, stretch_bytes):
    def get_sorted_buckets(data: bytes) -> list[int]:
        return sorted(np.concatenate(list(features(data, 30))).tolist())

    # Synthetic inputs: a repeated passage, consecutive whitespace and invalid UTF-8.
    texts = [
        " ".join(map(prose, [1, 2, 1, 3, 1])).encode(),
        b" a \t\n b   a b a b a ",
        b"x\xc3 \xa9y \xff z",
    ]
    texts += [(text or "").encode()[:2000] for text in EDGE_CASE_TEXTS]
    expected = list(map(get_sorted_buckets, texts))
    monkeypatch.setattr("leadflow.llm.text._STRETCH_BYTES", stretch_bytes)
    assert list(map(get_sorted_buckets, texts)) == expected


def test_training_is_unaffected_by_duplicates_nulls_conflicting_columns_and_partitioning(
    spark, model
):
    docs_df = documents(
        spark, [*EXAMPLES, *EXAMPLES, (None, "x"), (50, "y"), (51, None)]
    ).repartition(3)
    labels_df = labels(
        spark, [*LABELS, *LABELS, (None, 1), (50, None), (51, 7), (52, 1)]
    )
    retrained = train_classifier(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(labels_df),
        SMALL_TRAINING_CONFIG,
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_trains_with_capped_sample_size(spark):
    config = TrainingConfig(max_examples=5, shard_examples=5, steps=10, bucket_bits=8)
    assert train_classifier(
        documents(spark, EXAMPLES), labels(spark, LABELS), config
    ).embeddings.shape == (256, 8)


def test_empty_training_set_yields_neutral_scores(spark):
    model = train_classifier(
        documents(spark, []), labels(spark, []), SMALL_TRAINING_CONFIG
    )
    assert rows(documents(spark, [(1, None), (2, "text")]), model.score("text")) == [
        (0.5,),
        (0.5,),
    ]
    assert rows(documents(spark, []), model.score("text")) == []
