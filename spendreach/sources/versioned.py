"""A Parquet table with atomic, crash-safe commits that can be updated from its own rows.

Spark cannot safely overwrite a directory that it is reading. Each commit therefore writes new data
files and then publishes a small manifest listing the table's active files. Readers see either the
old snapshot or the new one, never a mix. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from posixpath import basename
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendreach.sources import files

SMALL_FILE_BYTES = 4 * 2**20
MOST_SMALL_FILES = 100

# Retain superseded files for this many further commits, so in-flight readers can finish.
RETAINED_VERSIONS = 10


class VersionedTable:
    """A versioned table at ``path``. The schema is optional when reading a non-empty table.

    If ``ranged_by`` names a non-null integer column, the manifest also records its min and max
    for each new file, so that updates can skip files outside the affected range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        ranged_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.ranged_by = ranged_by
        self._head = {"version": 0, "batch_id": -1, "files": {}, "ranges": {}}
        versions = files.list_file_sizes(spark, f"{path}/versions", ".json")
        if versions:
            self._head |= json.loads(
                files.read_text(spark, f"{path}/versions/{max(versions)}")
            )
        # Maps each file written by this instance to the last version that referenced it.
        self._own_files: dict[str, int] = {}

    @property
    def version(self) -> int:
        """The number of commits; 0 for a new table."""
        return self._head["version"]

    @property
    def files(self) -> list[str]:
        """The active file paths. Other files under ``data/`` are superseded and may be deleted."""
        return [f"{self.path}/{file}" for file in self._head["files"]]

    @property
    def file_names(self) -> set[str]:
        """The base names of the active files."""
        return set(map(basename, self._head["files"]))

    @property
    def ranges(self) -> dict[str, list[int]]:
        """The min and max ``ranged_by`` value per file name, where recorded."""
        return self._head["ranges"]

    def holds(self, batch_id: int) -> bool:
        """Return whether the given micro-batch has already been committed to this table."""
        return batch_id <= self._head["batch_id"]

    def read(self, file_names: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the named files."""
        paths = [
            path
            for path in self.files
            if file_names is None or basename(path) in file_names
        ]
        if self.schema is None:
            return self.spark.read.parquet(*paths)
        if not paths:
            nulls = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(1).select(*nulls).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def commit(
        self,
        df: DataFrame,
        replacing: Collection[str] = (),
        batch_id: int | None = None,
    ) -> None:
        """Atomically add ``df``, drop the files named in ``replacing`` and record the batch ID."""
        commit_dir = f"data/{uuid4().hex}"
        df.write.parquet(f"{self.path}/{commit_dir}")
        sizes_by_name = files.list_file_sizes(
            self.spark, f"{self.path}/{commit_dir}", ".parquet"
        )
        new_files = {
            f"{commit_dir}/{name}": size for name, size in sizes_by_name.items()
        }
        sizes = self._head["files"] | new_files
        ranges = self.ranges | self._ranges_in(commit_dir)
        manifest = {
            "version": self.version + 1,
            "batch_id": self._head["batch_id"] if batch_id is None else batch_id,
            "files": {
                file: size
                for file, size in sizes.items()
                if basename(file) not in replacing
            },
            "ranges": {
                name: bounds for name, bounds in ranges.items() if name not in replacing
            },
        }
        manifest_path = f"{self.path}/versions/{manifest['version']:012d}.json"
        files.create_text(self.spark, manifest_path, json.dumps(manifest))
        self._head = manifest
        active_own_files = (self._own_files.keys() | new_files) & manifest[
            "files"
        ].keys()
        self._own_files |= dict.fromkeys(active_own_files, self.version)

    def _ranges_in(self, commit_dir: str) -> dict[str, list[int]]:
        if not self.ranged_by:
            return {}
        df = self.spark.read.schema(self.schema).parquet(f"{self.path}/{commit_dir}")
        bounds = F.array(F.min(self.ranged_by), F.max(self.ranged_by))
        return dict(df.groupBy("_metadata.file_name").agg(bounds).collect())

    def compact(self) -> None:
        """Compact the small files left by frequent commits once there are too many."""
        sizes = self._head["files"]
        small_files = {
            basename(file) for file, size in sizes.items() if size < SMALL_FILE_BYTES
        }
        if len(small_files) > MOST_SMALL_FILES:
            df, key = self.read(small_files), self.ranged_by
            self.commit(
                df.repartitionByRange(key) if key else df.hint("rebalance"), small_files
            )

    def retire(self, grace: int = RETAINED_VERSIONS) -> None:
        """Delete files written by this instance and superseded at least ``grace`` commits ago.

        This bounds a running stream's storage use. Files from earlier runs are never deleted.
        """
        for file, last_version in list(self._own_files.items()):
            if self.version - last_version > grace:
                file_system, path = files.resolve_path(
                    self.spark, f"{self.path}/{file}"
                )
                file_system.delete(path, False)
                del self._own_files[file]
