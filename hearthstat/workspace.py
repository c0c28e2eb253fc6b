"""Access to a job's input tables and stored outputs."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from hearthstat.runtime import run_concurrently, new_scratch_path
from hearthstat.sources.file_system import FileSystem
from hearthstat.sources.inputs import input_path, read_input
from hearthstat.sources.store import TableStore

_AREA_INPUTS = (
    "demographic",
    "report_cells",
    "housing_files",
    "unemployment_rate",
    "childcare_centers",
)

# Maps each stored table that downstream jobs reuse to the raw tables it is derived from.
RAW_INPUTS = {
    "family_income_exp": ("report_cells",),
    "fertility_rate": ("report_cells",),
    "home_ownership_rate": ("report_cells",),
    "kindergarten_data": ("report_cells",),
    "labor_force_participation_rate": ("report_cells",),
    "house_burden_data": ("housing_files",),
    "postal_code": ("postal_files",),
    "kindergarten_info": ("directory_pages", "postal_files"),
    "town_features": _AREA_INPUTS,
    "person_features": ("simulation", *_AREA_INPUTS),
}


@dataclass
class Workspace:
    """A job's input and output directories. Without ``output_dir``, results go to a new shared scratch directory."""

    spark: SparkSession
    data_dir: str
    output_dir: str | None = None
    _fingerprints: dict[str, str | None] = field(
        default_factory=dict, init=False, repr=False
    )

    @cached_property
    def store(self) -> TableStore:
        """The table store that holds the job's outputs."""
        if self.output_dir is None:
            return TableStore(self.spark, new_scratch_path(self.spark))
        return TableStore(self.spark, self.output_dir, self._origin)

    @property
    def journal_dir(self) -> str | None:
        """The directory where searches save completed scores. None without ``output_dir``, as no run could resume."""
        return self.output_dir and f"{self.store.root}/searches"

    def input(self, table: str) -> DataFrame:
        """Read a raw input table."""
        if self.output_dir is not None:
            self.fingerprint(table)
        return read_input(self.spark, self.data_dir, table)

    def fingerprint(self, table: str) -> str | None:
        """Return a hash of a raw table's file names, size and modification time, or None if the table is missing.

        The result is cached on first access.
        """
        if table not in self._fingerprints:
            path = input_path(self.data_dir, table)
            file_stats = FileSystem(self.spark, path).stamp(path)
            input_files = file_stats and sorted(
                read_input(self.spark, self.data_dir, table).inputFiles()
            )
            self._fingerprints[table] = (
                file_stats
                and hashlib.sha256(repr((input_files, file_stats)).encode()).hexdigest()
            )
        return self._fingerprints[table]

    def has_stored(self, table: str) -> bool:
        """Return whether the table is stored and its raw inputs are unchanged since then. Missing inputs are ignored."""
        if self.output_dir is None or not self.store.has(table):
            return False
        return self._origin(table).items() <= self.store.origin(table).items()

    def stored_or(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table if it is up to date, otherwise the result of ``build``."""
        return self.store.read(table) if self.has_stored(table) else build()

    def stored_once(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Like ``stored_or``, but also store a newly built table for the next run."""
        return self.stored_or(table, lambda: self.store.replace(table, build()))

    def store_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently and return them read back from storage."""
        writes = [partial(self.store.replace, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def _origin(self, table: str) -> dict[str, str]:
        return {
            raw_table: digest
            for raw_table in RAW_INPUTS.get(table, ())
            if (digest := self.fingerprint(raw_table))
        }
