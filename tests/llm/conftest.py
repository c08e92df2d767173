import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, write_corpus
from tests.support import stored


@pytest.fixture(scope="session")
def texts(sample_dir):
    """Sample texts, then edge cases and one very long text. The list index is the document id."""
    sample_docs = sorted(stored(sample_dir, "documents"), key=lambda row: row["doc_id"])
    return [
        *(row["text"] for row in sample_docs),
        *EDGE_CASE_TEXTS,
        generate_text("long", 120_000),
    ]


@pytest.fixture(scope="session")
def corpus_dir(spark, sample_dir, texts, tmp_path_factory):
    other_tables = {
        name: stored(sample_dir, name) for name in ("labels", "benchmark", "pages")
    }
    documents = [
        (doc_id, text, "en", f"host{doc_id % 3}") for doc_id, text in enumerate(texts)
    ]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), documents=documents, **other_tables
    )
