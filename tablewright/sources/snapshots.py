"""Tables kept as numbered snapshots.

Plain Parquet has no in-place update, so a table that is merged into again
and again is kept as a folder of complete snapshots, ``v=00000001``,
``v=00000002``, ... Its content is the highest-numbered snapshot that Spark
finished writing (it has the ``_SUCCESS`` marker). A merge reads the
current snapshot, combines it with new rows and writes the next number.

A stop during a write leaves the previous snapshot as the content, and a
batch that is replayed under the same number rewrites only its own
snapshot, so restarts neither lose nor double rows. Old snapshots are kept;
removing them is left to the table's owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.sinks import is_complete, list_subfolders, write_table

_PREFIX = "v="


class SnapshotTable:
    """A table at ``path`` made of numbered full snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def snapshot_path(self, version: int) -> str:
        return f"{self.path}/{_PREFIX}{version:08d}"

    def versions(self) -> list[int]:
        """Numbers of the complete snapshots, ascending."""
        found = []
        for name in list_subfolders(self.spark, self.path):
            if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                v = int(name[len(_PREFIX):])
                if is_complete(self.spark, self.snapshot_path(v)):
                    found.append(v)
        return sorted(found)

    def current_version(self, before: int | None = None) -> int | None:
        """The newest complete snapshot, or the newest below ``before``."""
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, version: int | None = None, before: int | None = None) -> DataFrame | None:
        """Rows of snapshot ``version`` (default: the current one, or the
        newest below ``before``); None when there is none."""
        v = version if version is not None else self.current_version(before)
        if v is None:
            return None
        return self.spark.read.parquet(self.snapshot_path(v))

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as snapshot ``version`` (default: the next number)
        and return it read back."""
        if version is None:
            current = self.current_version()
            version = 1 if current is None else current + 1
        path = self.snapshot_path(version)
        write_table(df, path)
        return self.spark.read.parquet(path)
