"""Micro-batch output logs and file streams.

A :class:`BatchLog` is an append-only Parquet table with one folder per
micro-batch, ``batch_id=<n>``. Writing a batch replaces only its own folder,
so when Spark replays a batch after a failure (same id, same input files, as
its offset log guarantees) the output is written again rather than added a
second time. Readers reduce the log to the current table, usually with an
aggregate that combines on the map side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.sources.sinks import list_subfolders, write_table

BATCH_COLUMN = "batch_id"


class BatchLog:
    """Outputs of the micro-batches of a stream, kept per batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def write(self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        """Write one batch's rows. With ``partition_by`` the rows are first
        clustered by those columns, so each folder gets one file instead of
        one per task."""
        if partition_by:
            df = df.repartition(*partition_by)
        write_table(df, self.batch_path(batch_id), partition_by)

    def partition_values(self, batch_id: int, column: str) -> list[str]:
        """Values of a partition column written by one batch, read from its
        folder names without scanning data."""
        prefix = f"{column}="
        names = list_subfolders(self.spark, self.batch_path(batch_id))
        return [n[len(prefix):] for n in names if n.startswith(prefix)]

    def is_empty(self) -> bool:
        return not any(n.startswith(f"{BATCH_COLUMN}=") for n in list_subfolders(self.spark, self.path))

    def read(self, schema: T.StructType, up_to: int | None = None) -> DataFrame:
        """All logged rows with their ``batch_id``; batches after ``up_to``
        are left out. An empty log gives no rows with ``schema``."""
        if self.is_empty():
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn(BATCH_COLUMN, F.lit(None).cast("bigint"))
        rows = self.spark.read.option("basePath", self.path).parquet(self.path)
        rows = rows.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("bigint"))
        for f in schema.fields:
            if f.name in rows.columns:
                rows = rows.withColumn(f.name, F.col(f.name).cast(f.dataType))
        if up_to is not None:
            rows = rows.filter(F.col(BATCH_COLUMN) <= up_to)
        return rows


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def file_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of the Parquet files arriving in folder ``path``.

    The schema is taken from the files present now and fixed for the stream.
    A file stream watches folders; a single file is named through a glob
    that matches only that file, so a one-file table can be streamed too.
    """
    schema = spark.read.parquet(path).schema
    source = path
    if _is_file(spark, path):
        source = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_end(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process everything available in the stream's source, batch by batch,
    then stop.

    Progress is kept in ``checkpoint``: a restart with the same checkpoint
    continues after the last committed batch, and a batch that did not
    commit is replayed with the same id and input.
    """
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
