"""Writing result tables.

Tables are Parquet folders. A folder counts as complete once Spark's output
committer has written its ``_SUCCESS`` marker, which happens only after every
task's files were moved into place; a job stopped half-way leaves no marker,
so a restart can tell finished tables from unfinished ones.

Writes replace earlier content instead of appending, so running a job twice
gives the same tables. Nothing here deletes folders on its own: replacing a
table is Spark's overwrite of the folder the caller named for that table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table folder was written to the end (has its marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty if it is missing)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the Parquet table at ``path``, replacing earlier content."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from there.

    Later queries on the returned DataFrame read the written files instead of
    recomputing ``df``; this also cuts the plan's lineage.
    """
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def row_counts(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """(report, row_count) for each named table folder, counted by Spark from
    the written files."""
    counts = [
        spark.read.parquet(path)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("report"), "row_count")
        for name, path in tables.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_folder(out_dir: str, run_id: str | None = None) -> str:
    """The folder of a run: of the one named, or of a new one."""
    return f"{out_dir.rstrip('/')}/{run_id or uuid.uuid4().hex}"


def write_reports(
    spark: SparkSession,
    reports: Mapping[str, Callable[[], DataFrame]],
    folder: str,
) -> DataFrame:
    """Write every report to ``folder/<name>`` and return (report, row_count).

    ``folder`` belongs to one run (:func:`run_folder`). Reports whose table is
    already complete there are kept, so a run stopped part-way finishes the
    missing ones. Each report is built only when it is about to be written.
    The counts are read from the written tables.
    """
    paths = {name: f"{folder}/{name}" for name in reports}
    for name, build in reports.items():
        if is_complete(spark, paths[name]):
            continue
        write_table(build(), paths[name])
    return row_counts(spark, paths)
