"""A versioned store of named datasets with atomic commits.

Every write goes to a new subdirectory of ``<root>/<name>/`` and becomes visible only once a numbered JSON
manifest under ``_versions/`` references it. Readers therefore see either the old or the new version, even if
a writer fails, and a job can read a table while overwriting it. The store never deletes data; see
``superseded``. Each name supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthstat.runtime import run_concurrently
from hearthstat.sources.csv_files import read_csv, write_csv
from hearthstat.sources.file_system import FileSystem

MAX_PENDING_UPSERTS = 16


class TableStore:
    """Stores tables, CSV exports and bundles under a root directory on any file system that Spark can write to.

    ``describe_origin`` returns the lineage metadata for a dataset name, which is saved with each version.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        describe_origin: Callable[[str], dict] = lambda _: {},
    ):
        self._describe_origin = describe_origin
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)

    def has(self, name: str) -> bool:
        """Return whether a committed version of ``name`` exists."""
        return self._version_number(name) > 0

    def origin(self, name: str) -> dict:
        """Return the lineage metadata of the current version of ``name``."""
        return self._current(name).get("origin", {})

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the Parquet table ``name`` with ``rows`` and return the table read back from storage."""
        return self._load(
            name, self._commit(name, self._write_part(name, rows, [], partition_by))
        )

    def append(self, name: str, rows: DataFrame, batch_no: int) -> None:
        """Append a batch to a table. Replaying the latest batch overwrites it instead of duplicating its rows."""
        current_version = self._current(name) if self.has(name) else {"folders": []}
        existing_dirs = (
            current_version["folders"][:-1]
            if current_version.get("batch_no") == batch_no
            else current_version["folders"]
        )
        self._commit(
            name, self._write_part(name, rows, existing_dirs) | {"batch_no": batch_no}
        )

    def export_csv(self, name: str, rows: DataFrame, bom: bool) -> DataFrame:
        """Write ``rows`` as UTF-8 CSV with a header and return them read back with the original schema."""
        dir_name = _new_data_dir_name()
        write_csv(rows, self._path(name, dir_name), bom)
        version = {
            "format": "csv",
            "folders": [dir_name],
            "schema": rows.schema.jsonValue(),
        }
        return self._load(name, self._commit(name, version))

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with the same ``keys``.

        If ``newest_by`` is given, stored rows that are newer by those columns are kept instead. Only the
        incoming rows are written; they are merged on read and periodically compacted into the table. Upserts
        are idempotent, which makes this a safe sink for replayed micro-batches.
        """
        existing_dirs = self._current(name)["folders"] if self.has(name) else []
        if len(existing_dirs) > MAX_PENDING_UPSERTS:
            self.replace(name, self.read(name))
            existing_dirs = self._current(name)["folders"]
        self._commit(
            name,
            self._write_part(name, rows, existing_dirs)
            | {"keys": list(keys), "newest_by": list(newest_by)},
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table or CSV export."""
        return self._load(name, self._current(name))

    def publish_bundle(self, name: str, members: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables in one atomic commit, so readers never see a mix of different runs."""
        dir_name = _new_data_dir_name()
        path = self._path(name, dir_name)
        run_concurrently(
            self.spark,
            [
                partial(df.write.parquet, f"{path}/{member}")
                for member, df in members.items()
            ],
        )
        schemas = {member: df.schema.jsonValue() for member, df in members.items()}
        self._commit(
            name, {"format": "bundle", "folders": [dir_name], "members": schemas}
        )

    def read_bundle(self, name: str) -> dict[str, DataFrame]:
        """Read all tables in the current version of a bundle."""
        version = self._current(name)
        path = self._path(name, version["folders"][0])
        return {
            member: self._parquet(schema, f"{path}/{member}")
            for member, schema in version["members"].items()
        }

    def set_note(self, name: str, text: str) -> None:
        """Store a short string, such as a job completion marker."""
        self._commit(name, {"format": "note", "folders": [], "text": text})

    def note(self, name: str) -> str | None:
        """Return the latest note stored under ``name``, or None if there is none."""
        return self._current(name)["text"] if self.has(name) else None

    def location(self, name: str) -> str:
        """Return the latest data directory of ``name``, for tools that read the files directly."""
        return self._path(name, self._current(name)["folders"][-1])

    def superseded(self, name: str) -> list[str]:
        """List data directories the current version does not reference. They can be deleted while no job is running."""
        unreferenced_dirs = set(self._files.names(self._path(name, "data-*"))) - set(
            self._current(name)["folders"]
        )
        return [self._path(name, dir_name) for dir_name in sorted(unreferenced_dirs)]

    def _path(self, name: str, relative_path: str) -> str:
        return f"{self.root}/{name}/{relative_path}"

    def _version_path(self, name: str, number: int) -> str:
        return self._path(name, f"_versions/{number:010d}.json")

    def _version_number(self, name: str) -> int:
        latest_manifest = self._files.last_name(self._path(name, "_versions/*.json"))
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0

    def _current(self, name: str) -> dict:
        version_number = self._version_number(name)
        if not version_number:
            raise FileNotFoundError(f"nothing named {name} is stored under {self.root}")
        return json.loads(
            self._files.read_text(self._version_path(name, version_number))
        )

    def _commit(self, name: str, version: dict) -> dict:
        version = version | {"origin": self._describe_origin(name)}
        self._files.create_atomically(
            self._version_path(name, self._version_number(name) + 1),
            json.dumps(version),
        )
        return version

    def _write_part(
        self,
        name: str,
        rows: DataFrame,
        earlier: list[str],
        partition_by: Sequence[str] = (),
    ) -> dict:
        """Write ``rows`` to a new directory and return a manifest that lists it after the ``earlier`` directories."""
        dir_name = _new_data_dir_name()
        rows.write.partitionBy(*partition_by).parquet(self._path(name, dir_name))
        return {
            "format": "parquet",
            "folders": [*earlier, dir_name],
            "schema": rows.schema.jsonValue(),
        }

    def _parquet(self, schema: dict, *paths: str) -> DataFrame:
        struct_type = StructType.fromJson(schema)
        df = self.spark.read.schema(struct_type).parquet(*paths)
        return df if df.columns == struct_type.names else df.select(*struct_type.names)

    def _load(self, name: str, version: dict) -> DataFrame:
        paths = [self._path(name, dir_name) for dir_name in version["folders"]]
        if version["format"] == "csv":
            return read_csv(
                self.spark, paths[0], StructType.fromJson(version["schema"])
            )
        if len(paths) == 1 or "keys" not in version:
            return self._parquet(version["schema"], *paths)
        part_dfs = [self._parquet(version["schema"], path) for path in paths]
        return _merge_upserts(part_dfs, version["keys"], version["newest_by"])


def _new_data_dir_name() -> str:
    return f"data-{uuid.uuid4().hex}"


def _merge_upserts(
    part_dfs: Iterable[DataFrame], keys: list[str], newest_by: list[str]
) -> DataFrame:
    """Return the latest rows for each key. Each part holds one version of a key, so window partitions stay small."""
    indexed_dfs = (df.withColumn("_part", F.lit(i)) for i, df in enumerate(part_dfs))
    recency_window = Window.partitionBy(*keys).orderBy(
        *map(F.desc, [*newest_by, "_part"])
    )
    ranked_df = reduce(DataFrame.unionByName, indexed_dfs).withColumn(
        "_rank", F.rank().over(recency_window)
    )
    return ranked_df.filter("_rank = 1").drop("_part", "_rank")
