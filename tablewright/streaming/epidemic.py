"""Epidemic series kept current while rows arrive as a stream.

Running vaccinations: vaccination rows stream in and are joined with the
static deaths table. Each micro-batch logs its joined pairs and, per
(location, date), the sum of their doses. Sums add up in any order, so a
late row simply adds to its day; the running totals are taken over the
summed days when the table is read, which updates every later date too.

Global daily totals: deaths rows stream in; Spark's state store keeps the
latest version of each location-day. Each micro-batch logs the versions it
changed, partitioned by month, then recomputes the totals of the dates
those versions fall on from the logged versions of only those dates (the
month folders are pruned, so other months are never read again) and logs
them. The current totals of a date are the
ones logged last. A date that no longer has a country row gets a marker
row, so it drops out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.numeric import text_to_double
from tablewright.operators.versions import latest_per_key
from tablewright.plans.epidemic import (
    DAY_KEY,
    DEATHS,
    JOIN_KEY,
    VACCINATIONS,
    country_rows,
    daily_country_totals,
)
from tablewright.session import input_work_path
from tablewright.sources.tables import read_table, table_path
from tablewright.streaming.batchlog import BATCH_COLUMN, BatchLog, file_stream, run_to_end

PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("new_vaccinations", T.StringType()),
    ]
)
STEPS_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("dose_sum", T.DoubleType()),
    ]
)
# Partition column of the version log: the calendar month of the date.
_MONTH = "month"
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("new_cases", T.DoubleType()),
        T.StructField("new_deaths", T.DoubleType()),
        T.StructField("reporting_locations", T.LongType()),
        T.StructField("has_countries", T.BooleanType()),
    ]
)


def stream_running_vaccinations(
    deaths: DataFrame, vaccinations: DataFrame, work_dir: str, checkpoint: str
) -> None:
    """Run the vaccination stream ``vaccinations`` to its end against the
    static ``deaths`` table, logging pairs and per-day dose sums under
    ``work_dir``."""
    spark = deaths.sparkSession
    pairs_log = BatchLog(spark, f"{work_dir}/pairs")
    steps_log = BatchLog(spark, f"{work_dir}/steps")
    countries = country_rows(deaths).select(*JOIN_KEY, "population")
    pairs = vaccinations.select(*JOIN_KEY, "new_vaccinations").join(countries, JOIN_KEY, "inner")

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("location", "date", "population", "new_vaccinations")
        pairs_log.write(rows, batch_id)
        steps = rows.groupBy("location", "date").agg(
            F.sum(text_to_double("new_vaccinations")).alias("dose_sum")
        )
        steps_log.write(steps, batch_id)

    run_to_end(pairs, log_batch, checkpoint)


def read_running_vaccinations(spark: SparkSession, work_dir: str) -> DataFrame:
    """One row per logged pair with the running dose total of its location
    up to its date; equal dates share one total, NULL until a number."""
    pairs = BatchLog(spark, f"{work_dir}/pairs").read(PAIRS_SCHEMA).drop(BATCH_COLUMN)
    steps = (
        BatchLog(spark, f"{work_dir}/steps")
        .read(STEPS_SCHEMA)
        .groupBy("location", "date")
        .agg(F.sum("dose_sum").alias("dose_sum"))
    )
    w = (
        Window.partitionBy("location")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = steps.select(
        "location", "date", F.sum("dose_sum").over(w).alias("rolling_people_vaccinated")
    )
    return pairs.join(totals, ["location", "date"], "inner").select(
        "location", "date", "population", "new_vaccinations", "rolling_people_vaccinated"
    )


def stream_global_daily_totals(deaths: DataFrame, work_dir: str, checkpoint: str) -> None:
    """Run the deaths stream ``deaths`` to its end, keeping the latest
    version of each location-day and the country totals of every date."""
    spark = deaths.sparkSession
    schema = deaths.schema
    versions_log = BatchLog(spark, f"{work_dir}/versions")
    totals_log = BatchLog(spark, f"{work_dir}/totals")
    columns = deaths.columns
    rest = [c for c in columns if c not in DAY_KEY and c != "loaded_at"]
    latest = deaths.groupBy(*DAY_KEY).agg(
        F.max(F.struct("loaded_at", *rest)).alias("__latest")
    )

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            *[F.col(c) if c in DAY_KEY else F.col(f"__latest.{c}").alias(c) for c in columns]
        )
        month = F.date_format("date", "yyyy-MM").alias(_MONTH)
        versions_log.write(changed.select("*", month), batch_id, partition_by=[_MONTH])
        # The batch's months are its folder names; a batch spans the months
        # it delivers, so the list stays short.
        months = versions_log.partition_values(batch_id, _MONTH)
        if not months:
            totals_log.write(spark.createDataFrame([], TOTALS_SCHEMA), batch_id)
            return
        touched = spark.read.parquet(versions_log.batch_path(batch_id)).select("date").distinct()
        logged = (
            versions_log.read(schema, up_to=batch_id)
            .filter(F.col(_MONTH).isin(months))
            .join(touched, "date", "left_semi")
            .select(*schema.fieldNames())
        )
        current = latest_per_key(logged, DAY_KEY, ["loaded_at"])
        sums = daily_country_totals(current).withColumn("has_rows", F.lit(True))
        totals = touched.join(sums, "date", "left").select(
            "date",
            "new_cases",
            "new_deaths",
            F.coalesce("reporting_locations", F.lit(0)).cast("bigint").alias("reporting_locations"),
            F.col("has_rows").isNotNull().alias("has_countries"),
        )
        totals_log.write(totals, batch_id)

    run_to_end(latest, log_batch, checkpoint, output_mode="update")


def read_global_daily_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    """The totals of each date as logged last; dates without country rows
    are left out."""
    logged = BatchLog(spark, f"{work_dir}/totals").read(TOTALS_SCHEMA)
    last = logged.groupBy("date").agg(
        F.max(F.struct(BATCH_COLUMN, "new_cases", "new_deaths", "reporting_locations", "has_countries")).alias("t")
    )
    return last.filter(F.col("t.has_countries")).select(
        "date",
        F.col("t.new_cases").alias("new_cases"),
        F.col("t.new_deaths").alias("new_deaths"),
        F.col("t.reporting_locations").alias("reporting_locations"),
    )


def _stream_dirs(spark: SparkSession, name: str, *inputs: str) -> tuple[str, str]:
    base = input_work_path(spark, ["streams", name], *inputs)
    return f"{base}/tables", f"{base}/checkpoint"


def stream_running_vaccinations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    deaths_path = table_path(tables_dir, DEATHS)
    vaccinations_path = table_path(tables_dir, VACCINATIONS)
    work_dir, checkpoint = _stream_dirs(spark, "running_vaccinations", deaths_path, vaccinations_path)
    stream_running_vaccinations(
        read_table(spark, tables_dir, DEATHS), file_stream(spark, vaccinations_path), work_dir, checkpoint
    )
    return read_running_vaccinations(spark, work_dir)


def stream_global_daily_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    deaths_path = table_path(tables_dir, DEATHS)
    work_dir, checkpoint = _stream_dirs(spark, "global_daily_totals", deaths_path)
    stream_global_daily_totals(file_stream(spark, deaths_path), work_dir, checkpoint)
    return read_global_daily_totals(spark, work_dir)
