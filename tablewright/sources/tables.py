"""Reading the input tables.

Tables are Parquet files or folders named ``<name>.parquet`` inside a tables
folder. Column names are trimmed on load, since exports sometimes carry a
trailing space in a header. Nothing is read eagerly: every function returns a
lazy DataFrame, so filters and column selections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.numeric import nan_to_null

# Name pandas gives the unnamed row-label column of a CSV export.
EXPORT_INDEX_COLUMN = "Unnamed: 0"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def trim_column_names(df: DataFrame) -> DataFrame:
    """Rename columns to their names without surrounding spaces."""
    renames = {c: c.strip() for c in df.columns if c != c.strip()}
    return df.withColumnsRenamed(renames) if renames else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the tables folder, with trimmed column names."""
    return trim_column_names(spark.read.parquet(table_path(tables_dir, name)))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column."""
    floats = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    ]
    if not floats:
        return df
    return df.withColumns({c: nan_to_null(F.col(c)) for c in floats})


def clean_export(df: DataFrame) -> DataFrame:
    """Tidy a spreadsheet-style export: trimmed names, no leftover row-label
    column, NaN as NULL."""
    df = trim_column_names(df)
    df = df.drop(EXPORT_INDEX_COLUMN)
    return nan_as_null(df)


def read_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job postings table, cleaned as :func:`clean_export` describes."""
    return clean_export(spark.read.parquet(table_path(tables_dir, "job_postings")))


# Declared schema of the postings export, for reading it from CSV.
POSTINGS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("job_id", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("min_salary", T.DoubleType()),
        T.StructField("max_salary", T.DoubleType()),
        T.StructField("experience_required", T.DoubleType()),
        T.StructField("job_specializations", T.StringType()),
        T.StructField("qualification", T.StringType()),
        T.StructField("skills_required", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("posted_date", T.DateType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
        T.StructField("job_description", T.StringType()),
    ]
)


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types; a missing column is NULL,
    a value that does not convert is NULL, other columns are left out."""
    return df.select(
        *[
            (
                F.col(f.name).try_cast(f.dataType).alias(f.name)
                if f.name in df.columns
                else F.lit(None).cast(f.dataType).alias(f.name)
            )
            for f in schema.fields
        ]
    )


def load_postings_export(raw: DataFrame) -> DataFrame:
    """The postings export as a clean typed table: trimmed column names, no
    leftover row-label column, the declared schema, NaN as NULL."""
    return nan_as_null(conform_to_schema(clean_export(raw), POSTINGS_SCHEMA))


# Field texts that pandas' CSV reader takes as a missing value by default, in
# any column.
MISSING_MARKERS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]


def null_missing_markers(df: DataFrame) -> DataFrame:
    """Turn the missing-value markers of a spreadsheet export into NULL in
    every text column."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    markers = F.array(*[F.lit(m) for m in MISSING_MARKERS])
    return df.withColumns(
        {c: F.when(~F.array_contains(markers, F.col(c)), F.col(c)) for c in texts}
    )


def read_postings_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a postings CSV export with a header and its declared schema.

    Doubled quotes inside quoted fields are unescaped and the markers pandas
    reads as missing (``NaN``, ``NA``, empty and others) become NULL in every
    column. ``multi_line``
    allows line breaks inside quoted descriptions; it makes each file one
    split, so large exports should come as many files.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .csv(path)
    )
    return load_postings_export(null_missing_markers(raw))
