"""Shared by the tests of the corpus operators."""

from __future__ import annotations

import pytest

from encore.llm import jobs


@pytest.fixture(autouse=True)
def importable(spark, small_dir):
    """Let tasks import the package, as reading a table does."""
    jobs.table(spark, small_dir, "documents")


@pytest.fixture
def docs(spark):
    """Build documents from texts; other columns are there to clash with names inside the operators."""
    def build(texts, sites=None):
        rows = [(i, t, sites[i] if sites else f"s{i}", "x", 7) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, value string, start int")
    return build
