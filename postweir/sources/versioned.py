"""A versioned Parquet table that stays readable during writes.

Each change is written to a new folder, then committed by writing a small numbered manifest that
lists the active folders. A job that fails before writing the manifest leaves the table unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from postweir.schema import FLAG
from postweir.sources import files
from postweir.sources.store import empty_dataframe

DELETED_COLUMN = "is_deleted"

# Maximum number of folders to merge on read. Exceeding it triggers compaction of the newest ones.
MAX_FOLDERS = 16


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data folders (oldest first), schema and commit metadata (``notes``)."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict[str, Any] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table. If ``keys`` is set, it holds one row per key.

    Files are sorted by ``sort_by``, so filters on those columns can skip most of them.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def version(self) -> Version:
        """Return the latest committed version, or version 0 if there are no commits yet."""
        manifest_names = files.list_folder(self.spark, f"{self.path}/versions")
        if not manifest_names:
            return Version()
        manifest_json = files.read_text(
            self.spark, f"{self.path}/versions/{manifest_names[-1]}"
        )
        return Version(**json.loads(manifest_json))

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally only those whose key columns occur in ``matching``.

        ``where`` is pushed down to the scans. If a row satisfies it, all later rows with the same
        key must satisfy it too.
        """
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        if not version.folders:
            return empty_dataframe(self.spark, StructType.fromJson(version.schema))
        df = self._newest(version, version.folders, matching, where)
        return df.filter(f"{DELETED_COLUMN} IS NOT TRUE").drop(DELETED_COLUMN)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if one does not already exist."""
        if not self.version().number:
            self._announce(Version(1, schema=_stored_schema(schema)))

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(df, notes, kept=[])

    def upsert(self, changes: DataFrame, **notes: Any) -> None:
        """Insert or replace one row per key, and delete the keys marked ``is_deleted``.

        Only the changes are written, and ``notes`` are committed atomically with them.
        """
        if not self.keys:
            raise ValueError("a table without keys can only be replaced")
        version = self._commit(changes, notes, kept=self.version().folders)
        if len(version.folders) > MAX_FOLDERS:
            self._merge_newest(version)

    def superseded_folders(self) -> list[str]:
        """List the folders not referenced by the current version, for the owner's retention job."""
        unused = set(files.list_folder(self.spark, f"{self.path}/data"))
        unused -= set(self.version().folders)
        return [f"{self.path}/data/{folder}" for folder in sorted(unused)]

    def _newest(
        self,
        version: Version,
        folders: Sequence[str],
        matching: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the latest row for each key in ``folders``, including tombstones."""
        schema = StructType.fromJson(version.schema).add(DELETED_COLUMN, FLAG)
        reader = self.spark.read.schema(schema)
        layers = (
            reader.parquet(f"{self.path}/data/{folder}").withColumn("layer", lit(layer))
            for layer, folder in enumerate(folders)
        )
        df = reduce(DataFrame.unionByName, layers)
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        if len(folders) > 1:
            value_columns = [name for name in schema.names if name not in self.keys]
            latest_values = max_by(struct(*value_columns), "layer").alias("newest")
            df = (
                df.groupBy(*self.keys).agg(latest_values).select(*self.keys, "newest.*")
            )
        return df.selectExpr(*schema.names)

    def _merge_newest(self, version: Version) -> None:
        """Compact the newest folders, stopping at one that is larger than all newer ones combined.

        A row is therefore rewritten about once each time the data compacted with it doubles.
        """
        sizes = [
            files.total_size(self.spark, f"{self.path}/data/{f}")
            for f in version.folders
        ]
        start = len(sizes) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        df = self._newest(version, version.folders[start:]) if start else self.read()
        if self.sort_by:
            df = df.repartitionByRange(*self.sort_by)
        self._commit(df, {}, kept=version.folders[:start])

    def _commit(
        self, df: DataFrame, notes: dict[str, Any], kept: Sequence[str]
    ) -> Version:
        previous_version = self.version()
        folder = uuid4().hex
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.partitionBy(*self.partition_by).parquet(f"{self.path}/data/{folder}")
        version = Version(
            number=previous_version.number + 1,
            folders=[*kept, folder],
            schema=_stored_schema(df.schema),
            notes=previous_version.notes | notes,
        )
        self._announce(version)
        return version

    def _announce(self, version: Version) -> None:
        manifest_path = f"{self.path}/versions/{version.number:012d}.json"
        files.write_text_atomically(
            self.spark, manifest_path, json.dumps(asdict(version))
        )


def _stored_schema(schema: StructType) -> dict[str, Any]:
    return StructType(
        [column for column in schema if column.name != DELETED_COLUMN]
    ).jsonValue()
