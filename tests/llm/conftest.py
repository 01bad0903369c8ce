"""Fixtures: an edge-case corpus with conflicting columns, an empty corpus and a low task limit."""

import pytest

from footfall.llm import tasks
from tests.llm.support import (
    make_documents_df,
    edge_case_records,
    with_conflicting_columns,
)


@pytest.fixture
def odd(spark):
    return with_conflicting_columns(make_documents_df(spark, edge_case_records()))


@pytest.fixture
def empty(spark):
    return make_documents_df(spark, [])


@pytest.fixture
def two_tasks(monkeypatch):
    """Limit the task count so each task processes many shards, as on a very large corpus."""
    monkeypatch.setattr(tasks, "MAX_TASKS", 2)
