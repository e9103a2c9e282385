import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, stored, write_documents


@pytest.fixture(scope="session")
def long_text() -> str:
    return prose(0, 150_000)


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, sample_dir, long_text) -> str:
    """Write the sample documents plus edge-case texts, a very long text and a chain of near-duplicates."""
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        *[prose(7, n_words) for n_words in range(1500, 1530, 2)],
    ]
    extra_docs = [{"doc_id": -1 - i, "text": text} for i, text in enumerate(texts)]
    return write_documents(
        tmp_path_factory.mktemp("corpus"), stored(sample_dir, "documents") + extra_docs
    )
