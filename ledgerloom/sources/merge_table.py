"""Keyed merge-on-read Parquet tables that apply each load or micro-batch exactly once.

Parquet files are immutable, so a merge appends its inserted, updated and deleted rows as one
numbered commit, and readers filter out rows superseded by a later commit. A merge writes only
the changed rows and never rewrites existing ones.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when
from pyspark.sql.types import StructType

from ledgerloom.operators.joins import KeyFilter
from ledgerloom.sources.storage import glob_paths, read_json, get_size_bytes, write_note
from ledgerloom.sources.warehouse import IncompleteTableError, Warehouse

CHANGE_COLUMN = "change"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_SNAPSHOT = "snapshot"


def with_change_type(df: DataFrame, change_type: Column | str) -> DataFrame:
    """Mark rows as ``INSERT`` (new keys only), ``UPDATE`` (upsert) or ``DELETE`` (only the key is required)."""
    return df.withColumn(CHANGE_COLUMN, lit(change_type))


def upsert_change_type(key_exists: Column) -> Column:
    """Return ``UPDATE`` if the key already exists, otherwise ``INSERT``."""
    return when(key_exists, UPDATE).otherwise(INSERT)


class _Commit(NamedTuple):
    """Commit metadata encoded in a marker file name: base snapshot (0 for none), commit number and label."""

    snapshot: int
    number: int
    label: str


class MergeTable:
    """A merge-on-read warehouse table that supports one writer at a time.

    A commit becomes visible once its marker file is written, after its data. Every ``snapshot_every``
    commits, the table is compacted if its size has doubled since the last compaction, so compaction
    costs about as much as the merges did. Prefer scheduled compaction for slowly growing tables.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        key: Sequence[str],
        snapshot_every: int = 100,
    ) -> None:
        self.warehouse, self.name = warehouse, name
        self.spark = warehouse.spark
        self.path = warehouse.location(name)
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def labels(self) -> list[str]:
        """Return the labels of all merges in commit order."""
        return [commit.label for commit in self._commits() if commit.label != _SNAPSHOT]

    def has_merged(self, label: str) -> bool:
        """Check whether this label has already been merged."""
        return bool(self._commits(label=label))

    def merge(
        self,
        label: str,
        build_changes: Callable[[DataFrame | None], DataFrame],
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        """Commit the result of ``build_changes`` unless this label was already merged; return the label's changes.

        ``build_changes`` receives the current rows from ``read(key_filter)``, or None on the first merge.
        """
        if label == _SNAPSHOT or not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(f"{label!r} cannot label a merge")
        commit = next(iter(self._commits(label=label)), None)
        if commit is None:
            live_commits = self._live_commits()
            if self._is_snapshot_due(live_commits):
                self.compact()
            commit = self._commit(
                label, build_changes(self.read(key_filter) if live_commits else None)
            )
        return self._scan(commit, self._change_folders([commit])).drop("commit")

    def append(self, label: str, df: DataFrame) -> DataFrame:
        """Insert rows with new keys, unless this label was already merged."""
        return self.merge(label, lambda _: with_change_type(df, INSERT))

    def compact(self) -> None:
        """Write the current rows as a snapshot commit, range-partitioned by key. Later reads start from it."""
        self._commit(
            _SNAPSHOT,
            with_change_type(self.read().repartitionByRange(*self.key), INSERT),
        )

    def read(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Return the current rows. The optional ``key_filter`` must use a key that never changes for a row."""
        live_commits = self._live_commits()
        if not live_commits:
            raise IncompleteTableError(f"Nothing has been merged into {self.path}")
        folders = self._change_folders(live_commits)
        df = self._scan(
            live_commits[-1],
            [folder for folder in folders if not folder.endswith(DELETE)],
            key_filter,
        )
        # A separate scan gives updates and deletes their own size estimate, so Spark broadcasts them when small.
        superseding_folders = [
            folder for folder in folders if not folder.endswith(INSERT)
        ]
        if superseding_folders:
            superseding_rows = self._scan(
                live_commits[-1], superseding_folders, key_filter
            )
            key_conditions = [
                df[name].eqNullSafe(superseding_rows[name]) for name in self.key
            ]
            df = df.join(
                superseding_rows,
                [*key_conditions, superseding_rows["commit"] > df["commit"]],
                "left_anti",
            )
        return df.drop("commit", CHANGE_COLUMN)

    def _commits(self, snapshot: int | str = "*", label: str = "*") -> list[_Commit]:
        markers = glob_paths(
            self.spark, f"{self.path}/_commits/{snapshot}~*~{label}.json"
        )
        marker_parts = (
            path.rsplit("/", 1)[1].removesuffix(".json").split("~") for path in markers
        )
        return sorted(
            _Commit(int(parts[0]), int(parts[1]), parts[2]) for parts in marker_parts
        )

    def _live_commits(self) -> list[_Commit]:
        """Return the latest snapshot and all subsequent commits."""
        return self._commits(
            max((commit.number for commit in self._commits(label=_SNAPSHOT)), default=0)
        )

    def _is_snapshot_due(self, live_commits: list[_Commit]) -> bool:
        if not live_commits or len(live_commits) % self.snapshot_every:
            return False
        base_size, *delta_sizes = (
            get_size_bytes(self.spark, self._folder(commit)) for commit in live_commits
        )
        return sum(delta_sizes) >= base_size

    def _commit(self, label: str, changes: DataFrame) -> _Commit:
        self.warehouse.claim(self.name)
        latest = max(self._live_commits(), default=_Commit(0, 0, ""))
        commit = _Commit(
            latest.number + 1 if label == _SNAPSHOT else latest.snapshot,
            latest.number + 1,
            label,
        )
        folder = self._folder(commit)
        writer = changes.sortWithinPartitions(CHANGE_COLUMN, *self.key).write.mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "static").partitionBy(
            CHANGE_COLUMN
        ).parquet(folder)
        write_note(
            self.spark,
            f"{folder}/_schema.json",
            changes.drop(CHANGE_COLUMN).schema.jsonValue(),
        )
        write_note(
            self.spark,
            f"{self.path}/_commits/{commit.snapshot}~{commit.number}~{label}.json",
            {},
        )
        return commit

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/commit={commit.number}"

    def _change_folders(self, commits: list[_Commit]) -> list[str]:
        commit_numbers = ",".join(str(commit.number) for commit in commits)
        return glob_paths(
            self.spark, f"{self.path}/commit={{{commit_numbers}}}/{CHANGE_COLUMN}=*"
        )

    def _scan(
        self, commit: _Commit, folders: list[str], key_filter: KeyFilter | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(
            read_json(self.spark, f"{self._folder(commit)}/_schema.json")
        )
        reader = self.spark.read.schema(
            schema.add("commit", "integer").add(CHANGE_COLUMN, "string")
        )
        df = reader.option("basePath", self.path).parquet(*folders)
        return key_filter(df) if key_filter else df
