"""Fixtures for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.llm import components, joins
from tests.llm.corpus import COLLIDING_COLUMNS, DOCUMENTS_SCHEMA


@pytest.fixture
def with_clashes(table: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Return a factory for multi-partition DataFrames that include ``COLLIDING_COLUMNS``, each set to its own name."""
    return (
        lambda schema, rows: table(schema, rows)
        .withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})
        .repartition(3)
    )


@pytest.fixture
def documents(with_clashes: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Return a factory that builds a ``with_clashes`` DataFrame from ``(doc_id, text)`` pairs."""
    return lambda rows: with_clashes(DOCUMENTS_SCHEMA, rows)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test with broadcast joins, then with the salted joins used for large tables with skewed keys."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
        monkeypatch.setattr(components, "MAX_BROADCAST_ROWS", -1)
