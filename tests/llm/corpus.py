"""Synthetic text data and helpers for checking test results."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Column names that operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "count",
    "digest",
    "size",
    "salt",
    "lines",
    "key",
    "draw",
    "rank",
    "root",
    "input_0",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\x0b\x0c\r ",
    "x",
    "Ünï çödé 語 🙂\x00\x1c\x85\xa0\u3000end",
]


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a string of random, space-separated words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sample(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(
                Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def collect_checking_passthrough(df: DataFrame) -> list[Row]:
    """Collect the rows, asserting that column names are unique and passthrough columns are unchanged."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return rows


def to_multiset(rows: Iterable[Row], *columns: str) -> Counter:
    """Return the given columns as a multiset of tuples, ignoring row order but counting duplicates."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def smallest_reachable(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}
