"""A directory of Parquet tables, each written by full overwrite and committed with a completion marker."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.sources.storage import (
    exists,
    glob_paths,
    qualify_path,
    read_json,
    new_work_dir,
    write_note,
)


class IncompleteTableError(RuntimeError):
    """Raised when a table was never written or its write did not complete."""


class Warehouse:
    """Named tables under a root path, which defaults to a new working directory.

    A table's completion marker is written after its data, inside the table directory. An overwrite
    therefore deletes the marker first, so a partially written table never has one.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path) if path else new_work_dir(spark, "warehouse")

    def location(self, table: str) -> str:
        """Return the table's directory."""
        return f"{self.path}/{table}"

    def claim(self, table: str) -> None:
        """Mark a table as owned by this warehouse. Raise if its path already exists without an ownership marker."""
        ownership_path = f"{self.path}/_tables/{table}.json"
        if not exists(self.spark, ownership_path):
            if exists(self.spark, self.location(table)):
                raise FileExistsError(
                    f"{self.location(table)} is not a table of this warehouse, so it is left alone"
                )
            write_note(self.spark, ownership_path, {})

    def records(self) -> dict[str, dict[str, Any]]:
        """Return the metadata of all complete tables, sorted by table name."""
        ownership_paths = glob_paths(self.spark, f"{self.path}/_tables/*.json")
        names = sorted(
            path.rsplit("/", 1)[1].removesuffix(".json") for path in ownership_paths
        )
        return {name: metadata for name in names if (metadata := self.record(name))}

    def write(
        self,
        table: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **metadata: Any,
    ) -> DataFrame:
        """Overwrite the table, write its completion marker with the given metadata, and return the stored data."""
        self.claim(table)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(self.location(table), partitionBy=partition_by)
        write_note(
            self.spark,
            self._record_path(table),
            {**metadata, "schema": rows.schema.jsonValue()},
        )
        return self.spark.read.schema(rows.schema).parquet(self.location(table))

    def record(self, table: str) -> dict[str, Any]:
        """Return the metadata in the table's completion marker, or an empty dict if the table is incomplete."""
        return read_json(self.spark, self._record_path(table)) or {}

    def read(self, table: str) -> DataFrame:
        """Read a complete table."""
        metadata = self.record(table)
        if not metadata:
            raise IncompleteTableError(
                f"{self.location(table)} is not a complete table"
            )
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            self.location(table)
        )

    def register(self, table: str, database: str) -> None:
        """Register the table as a catalog view for SQL clients. Dropping the view never deletes data."""
        escaped_path = qualify_path(self.spark, self.location(table)).replace("`", "``")
        view = ".".join(
            f"`{part.replace('`', '``')}`" for part in (*database.split("."), table)
        )
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)",
            {"database": database},
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{escaped_path}`"
        )

    def has_log(self) -> bool:
        """Return whether a refresh has ever been started in this warehouse."""
        return exists(self.spark, f"{self.path}/_refresh.json")

    def read_log(self) -> dict[str, Any]:
        """Return the state of the latest refresh, or an empty dict if there is none."""
        return read_json(self.spark, f"{self.path}/_refresh.json") or {}

    def write_log(self, log: dict[str, Any]) -> None:
        """Record the state of the current refresh."""
        write_note(self.spark, f"{self.path}/_refresh.json", log)

    def edition(self, refresh_id: str) -> Warehouse:
        """Return a refresh's snapshot. Each has its own directory, isolating readers from other refreshes."""
        return Warehouse(self.spark, self.location(f"refreshes/{refresh_id}"))

    def publish(self, refresh_id: str) -> None:
        """Publish a snapshot for reporting. Write a new pointer file so a crash cannot corrupt the previous one."""
        version = len(self._publications()) + 1
        write_note(
            self.spark,
            f"{self.path}/_published/{version:09}.json",
            {"refresh_id": refresh_id},
        )

    def published(self) -> Warehouse | None:
        """Return the latest published snapshot, or None if nothing has been published."""
        pointers = (
            read_json(self.spark, path) for path in reversed(self._publications())
        )
        return next(
            (self.edition(pointer["refresh_id"]) for pointer in pointers if pointer),
            None,
        )

    def _publications(self) -> list[str]:
        return sorted(glob_paths(self.spark, f"{self.path}/_published/*.json"))

    def _record_path(self, table: str) -> str:
        return f"{self.location(table)}/_complete.json"
