"""Shared fixtures for the corpus operator tests."""

import random
from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row_key size count number row label score block host path spans hash window votes digest "
    "group lane first start length site"
).split()


@pytest.fixture(scope="session")
def documents(frame) -> Callable[[Sequence[tuple]], DataFrame]:
    """Build a three-partition DataFrame from (id, text) rows, adding conflicting column names."""

    def create_documents(rows: Sequence[tuple]) -> DataFrame:
        docs = frame(rows, "doc_id long, text string").repartition(3)
        return docs.withColumns(
            {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
        )

    return create_documents


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)
