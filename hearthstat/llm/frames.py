"""Helpers for preserving input columns through an operator, and for hashing and deduplicating texts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ID = 2**63 - 1


class AliasedInput:
    """An input DataFrame with positional column aliases, to avoid collisions with an operator's intermediate columns.

    Only the columns listed in ``unaliased`` keep their original names in ``rows``.
    """

    def __init__(self, df: DataFrame, unaliased: Collection[str] = ()):
        self._names = {
            name if name in unaliased else f"input_{index}": name
            for index, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def __contains__(self, name: str) -> bool:
        return name in self._names.values()

    def __getitem__(self, name: str) -> Column:
        """Look up an input column by its original name, ignoring case."""
        for alias, original in self._names.items():
            if original.lower() == name.lower():
                return F.col(alias)
        raise KeyError(f"the input has no column {name}")

    def restore(self, rows: DataFrame, /, **results: Column | str) -> DataFrame:
        """Restore the original column names and append ``results``, replacing same-named input columns in place."""
        result_columns = {
            name: F.col(value) if isinstance(value, str) else value
            for name, value in results.items()
        }
        columns = [
            (
                result_columns.pop(name.lower()).alias(name.lower())
                if name.lower() in result_columns
                else F.col(alias).alias(name)
            )
            for alias, name in self._names.items()
        ]
        return rows.select(
            *columns, *(value.alias(name) for name, value in result_columns.items())
        )


def null_to_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text, for use as a join key. Null is treated as empty."""
    return F.unhex(F.sha2(null_to_empty(text), 256))


def id_sort_key(doc_id: Column) -> Column:
    """Return a sort key that orders null ids last."""
    return F.coalesce(doc_id.cast("bigint"), F.lit(MAX_ID))


def deduplicate_texts(docs: AliasedInput) -> DataFrame:
    """Return one row per distinct ``text``, with its ``digest``, number of ``copies``, minimum doc_id as ``first_id``,
    and a surrogate key ``text_id``. Materialize the result before use so that the text ids are stable.
    """
    texts = docs.rows.groupBy(null_to_empty(docs["text"]).alias("text")).agg(
        F.min(docs["doc_id"]).alias("first_id"), F.count("*").alias("copies")
    )
    return texts.withColumns(
        {"digest": digest(F.col("text")), "text_id": F.monotonically_increasing_id()}
    )


def filter_unique_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the non-key columns of rows whose ``key`` occurs exactly once. Hot keys are pre-aggregated map-side."""
    value_columns = [name for name in rows.columns if name != key]
    groups = rows.groupBy(key).agg(
        F.count("*").alias("occurrences"),
        *(F.min(name).alias(name) for name in value_columns),
    )
    return groups.filter("occurrences = 1").select(value_columns)
