from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from dockmart.llm.jobs import load_document_vocabulary
from dockmart.llm.vocabulary import Vocabulary
from tests.llm.corpus import Doc


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_document_vocabulary()


@pytest.fixture(scope="session")
def sample_docs(sample: str) -> list[Doc]:
    """Return the sample documents sorted by ascending ``doc_id``."""
    table = pq.read_table(f"{sample}/documents.parquet", columns=list(Doc._fields))
    return [Doc(**row) for row in table.sort_by("doc_id").to_pylist()]


@pytest.fixture(scope="session")
def sample_labels(sample: str) -> dict[int, int]:
    """Return the quality label of each labeled sample document, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample}/labels.parquet").to_pylist()
    }
