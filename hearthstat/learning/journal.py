"""Checkpointing of grid search scores, so that a restarted search reruns only the unfinished fits."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import SparkSession

from hearthstat.sources.file_system import FileSystem

# A validation metric for one fold: either a single value or one value per round.
Score = float | Sequence[float]


class ScoreJournal:
    """Stores scores by grid point and fold. If ``folder`` is set, each completed fit writes one small file to it.

    The folder name must identify every other input that affects the scores. Files are written atomically, so
    concurrent searches can share a folder.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        self._folder, self._scores = folder, {}
        if folder is not None:
            self._files = FileSystem(spark, folder)
            for file_name in self._files.names(f"{folder}/*.json"):
                self._remember(
                    json.loads(self._files.read_text(f"{folder}/{file_name}"))
                )

    def unfinished(self, points: Iterable[Mapping], folds: Sequence[int]) -> list:
        """Return the grid points that are missing a score for at least one fold."""
        return [
            point
            for point in points
            if any(_key(point, fold) not in self._scores for fold in folds)
        ]

    def record(self, entries: Iterable[tuple[Mapping, int, Score]]) -> None:
        """Save the ``(point, fold, score)`` entries of a completed fit."""
        entries = list(entries)
        if self._folder is not None:
            self._files.create_atomically(
                f"{self._folder}/{uuid.uuid4().hex}.json",
                json.dumps(entries, default=float),
            )
        self._remember(entries)

    def scores(
        self, points: Iterable[Mapping], folds: Sequence[int]
    ) -> list[list[Score]]:
        """Return the scores of completed grid points, indexed by point and then by fold."""
        return [[self._scores[_key(point, fold)] for fold in folds] for point in points]

    def _remember(self, entries: Iterable[Sequence]) -> None:
        self._scores.update(
            {_key(point, fold): score for point, fold, score in entries}
        )


def _key(point: Mapping, fold: int) -> tuple:
    return frozenset(point.items()), fold
