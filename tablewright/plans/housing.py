"""Property-sales cleanup and reports.

``housing_sales`` holds one row per recorded sale. The cleanup turns the sale
timestamp into a date, fills missing property addresses from other sales of
the same parcel, splits the property and owner addresses, recodes the
sold-as-vacant flag, removes duplicate sales and drops the raw columns. Each
step is a DataFrame function; :func:`clean` chains them into one lazy plan
that leaves its input untouched.

The SQL constants state each result for DuckDB over a view named
``housing_sales``; the tests compare the Spark results with them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.text import part_from_right, recode_yes_no, split_at_first_comma
from tablewright.operators.fill import fill_from_group, group_donors
from tablewright.operators.graph import connected_components
from tablewright.operators.profile import describe_numeric, profile_columns
from tablewright.operators.versions import first_per_key, number_within_key
from tablewright.session import input_work_path, work_path
from tablewright.sources.sinks import is_complete, list_subfolders, write_and_read
from tablewright.sources.tables import read_table, table_path
from tablewright.streaming.batchlog import BATCH_COLUMN, BatchLog, file_stream
from tablewright.streaming.keyed import keep_per_key_stream, read_kept

SALES = "housing_sales"
# Columns that identify a likely duplicate sale; the sale date is not one.
DUPLICATE_KEY = ["ParcelID", "PropertyAddress", "SalePrice", "LegalReference"]
# Raw columns the cleanup drops once their content has been split or recoded.
DROPPED_COLUMNS = ["OwnerAddress", "TaxDistrict", "PropertyAddress", "SoldAsVacant"]
# Numeric columns of the sales summary.
NUMERIC_COLUMNS = [
    "SalePrice",
    "Acreage",
    "LandValue",
    "BuildingValue",
    "TotalValue",
    "YearBuilt",
    "Bedrooms",
    "FullBath",
    "HalfBath",
]


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SALES)


# SQL fragments for the split and recode steps, shared by several statements.
_PROPERTY_SPLIT_SQL = """
CASE WHEN strpos(PropertyAddress, ',') > 0
     THEN trim(substr(PropertyAddress, 1, strpos(PropertyAddress, ',') - 1))
     ELSE trim(PropertyAddress) END AS PropertySplitAddress,
CASE WHEN strpos(PropertyAddress, ',') > 0
     THEN trim(substr(PropertyAddress, strpos(PropertyAddress, ',') + 2)) END AS PropertySplitCity"""

_OWNER_PARTS_SQL = "string_split(replace(OwnerAddress, ',', '.'), '.')"


def _owner_part_sql(n: int) -> str:
    parts = _OWNER_PARTS_SQL
    part = f"CASE WHEN len({parts}) >= {n} THEN {parts}[len({parts}) - {n - 1}] END"
    return f"CASE WHEN len({parts}) <= 4 AND length({part}) > 0 THEN trim({part}) END"


_OWNER_SPLIT_SQL = f"""
{_owner_part_sql(3)} AS OwnerSplitAddress,
{_owner_part_sql(2)} AS OwnerSplitCity,
{_owner_part_sql(1)} AS OwnerSplitState"""

_RECODE_SQL = """
CASE WHEN lower(rtrim(SoldAsVacant)) = 'y' THEN 'Yes'
     WHEN lower(rtrim(SoldAsVacant)) = 'n' THEN 'No'
     ELSE SoldAsVacant END"""


# ---------------------------------------------------------------- review

BY_PARCEL_SQL = "SELECT * FROM housing_sales ORDER BY ParcelID NULLS FIRST"


def by_parcel(sales: DataFrame) -> DataFrame:
    """All sales in parcel order (NULL parcels first) for review. Sales of one
    parcel are ordered by id, so a large parcel is sorted by many tasks."""
    return sales.orderBy(F.col("ParcelID").asc_nulls_first(), "UniqueID")


def by_parcel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return by_parcel(_sales(spark, tables_dir))


# ---------------------------------------------------------------- cleanup steps

SALE_DATE_SQL = "SELECT * REPLACE (CAST(SaleDate AS DATE) AS SaleDate) FROM housing_sales"


def sale_date(sales: DataFrame) -> DataFrame:
    """The sale timestamp as a plain calendar date (no time-zone shift)."""
    return sales.withColumn("SaleDate", F.to_date("SaleDate"))


def sale_date_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sale_date(_sales(spark, tables_dir))


FILL_CANDIDATES_SQL = """
SELECT a.UniqueID AS unique_id, a.ParcelID AS parcel_id, a.PropertyAddress AS address,
       b.UniqueID AS donor_unique_id, b.PropertyAddress AS donor_address,
       coalesce(a.PropertyAddress, b.PropertyAddress) AS filled_address
FROM housing_sales a JOIN housing_sales b
  ON a.ParcelID = b.ParcelID AND a.UniqueID <> b.UniqueID
WHERE a.PropertyAddress IS NULL
"""


def fill_candidates(sales: DataFrame) -> DataFrame:
    """Every pair of a sale lacking a property address and another sale of
    the same parcel, with the address that would fill it.

    The output can be quadratic in a parcel's sales; only sales lacking an
    address form the left side, so the rest of the table is never paired.
    """
    a = sales.filter(F.col("PropertyAddress").isNull() & F.col("ParcelID").isNotNull()).select(
        F.col("UniqueID").alias("unique_id"),
        F.col("ParcelID").alias("parcel_id"),
        F.col("PropertyAddress").alias("address"),
    )
    b = sales.filter(F.col("ParcelID").isNotNull()).select(
        F.col("ParcelID").alias("donor_parcel_id"),
        F.col("UniqueID").alias("donor_unique_id"),
        F.col("PropertyAddress").alias("donor_address"),
    )
    cond = (F.col("parcel_id") == F.col("donor_parcel_id")) & (
        F.col("unique_id") != F.col("donor_unique_id")
    )
    return a.join(b, cond, "inner").select(
        "unique_id",
        "parcel_id",
        "address",
        "donor_unique_id",
        "donor_address",
        F.coalesce(F.col("address"), F.col("donor_address")).alias("filled_address"),
    )


def fill_candidates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_candidates(_sales(spark, tables_dir))


FILL_ADDRESS_SQL = """
SELECT s.* REPLACE (coalesce(s.PropertyAddress, d.addr) AS PropertyAddress)
FROM housing_sales s
LEFT JOIN (SELECT ParcelID, min(PropertyAddress) AS addr FROM housing_sales
           WHERE ParcelID IS NOT NULL AND PropertyAddress IS NOT NULL GROUP BY ParcelID) d
  ON s.ParcelID = d.ParcelID
"""


def fill_address(sales: DataFrame) -> DataFrame:
    """Fill a missing property address with the smallest address among sales
    of exactly the same parcel; NULL parcels and empty strings are left."""
    return fill_from_group(sales, "ParcelID", "PropertyAddress")


def fill_address_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_address(_sales(spark, tables_dir))


SPLIT_PROPERTY_SQL = f"SELECT *, {_PROPERTY_SPLIT_SQL} FROM housing_sales"


def split_property(sales: DataFrame) -> DataFrame:
    """Add the street and city of the property address, split at the first
    comma (the character after the comma is always skipped)."""
    street, city = split_at_first_comma("PropertyAddress")
    return sales.withColumns({"PropertySplitAddress": street, "PropertySplitCity": city})


def split_property_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_property(_sales(spark, tables_dir))


SPLIT_OWNER_SQL = f"SELECT *, {_OWNER_SPLIT_SQL} FROM housing_sales"


def split_owner(sales: DataFrame) -> DataFrame:
    """Add street, city and state of the owner address, counting dot- or
    comma-separated parts from the right."""
    return sales.withColumns(
        {
            "OwnerSplitAddress": part_from_right("OwnerAddress", 3),
            "OwnerSplitCity": part_from_right("OwnerAddress", 2),
            "OwnerSplitState": part_from_right("OwnerAddress", 1),
        }
    )


def split_owner_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_owner(_sales(spark, tables_dir))


RECODE_VACANT_SQL = f"SELECT *, {_RECODE_SQL} AS SoldAsVacantClean FROM housing_sales"


def recode_vacant(sales: DataFrame) -> DataFrame:
    """Add SoldAsVacantClean with Y as Yes and N as No."""
    return sales.withColumn("SoldAsVacantClean", recode_yes_no("SoldAsVacant"))


def recode_vacant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recode_vacant(_sales(spark, tables_dir))


FLAG_DUPLICATES_SQL = """
SELECT *, row_number() OVER (PARTITION BY ParcelID, PropertyAddress, SalePrice, LegalReference
                             ORDER BY UniqueID) AS RowNum
FROM housing_sales
"""


def flag_duplicates(sales: DataFrame) -> DataFrame:
    """Number the sales of each likely-duplicate group 1, 2, ... by id;
    RowNum above 1 marks a duplicate."""
    return number_within_key(sales, DUPLICATE_KEY, "UniqueID", "RowNum")


def flag_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_duplicates(_sales(spark, tables_dir))


DEDUPE_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ParcelID, PropertyAddress, SalePrice, LegalReference
                                 ORDER BY UniqueID) AS rn
    FROM housing_sales)
WHERE rn = 1
"""


def dedupe(sales: DataFrame) -> DataFrame:
    """Keep the sale with the smallest id of each likely-duplicate group.

    Written as a minimum over a struct led by the id, which combines on the
    map side; a group holding a large share of the table is reduced in every
    task before the shuffle.
    """
    return first_per_key(sales, DUPLICATE_KEY, ["UniqueID"])


def dedupe_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe(_sales(spark, tables_dir))


CLEAN_SQL = f"""
WITH filled AS ({FILL_ADDRESS_SQL}),
split AS (
    SELECT * REPLACE (CAST(SaleDate AS DATE) AS SaleDate),
           {_PROPERTY_SPLIT_SQL.replace(chr(10), ' ')},
           {_OWNER_SPLIT_SQL.replace(chr(10), ' ')},
           {_RECODE_SQL.replace(chr(10), ' ')} AS SoldAsVacantClean,
           row_number() OVER (PARTITION BY ParcelID, PropertyAddress, SalePrice, LegalReference
                              ORDER BY UniqueID) AS rn
    FROM filled
)
SELECT * EXCLUDE (rn, OwnerAddress, TaxDistrict, PropertyAddress, SoldAsVacant)
FROM split WHERE rn = 1
"""


def clean(sales: DataFrame) -> DataFrame:
    """The whole cleanup: date, address fill, both splits, recoding, then
    deduplication on the filled address, then removal of the raw columns."""
    return (
        sales.transform(sale_date)
        .transform(fill_address)
        .transform(split_property)
        .transform(split_owner)
        .transform(recode_vacant)
        .transform(dedupe)
        .drop(*DROPPED_COLUMNS)
    )


def clean_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(_sales(spark, tables_dir))


def write_cleaned(sales: DataFrame, out_path: str) -> DataFrame:
    """Run the cleanup and write the cleaned table to ``out_path``, replacing
    earlier content; returns the table read back.

    The input is only read, so it stays as it is, and a rerun or a restart
    after a stop writes the same table again.
    """
    return write_and_read(clean(sales), out_path)


def cleaned_table_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_cleaned(_sales(spark, tables_dir), input_work_path(spark, ["housing", "cleaned_sales"], table_path(tables_dir, SALES)))


# ---------------------------------------------------------------- checks and reports

VACANT_VALUE_COUNTS_SQL = f"""
SELECT SoldAsVacant, {_RECODE_SQL} AS SoldAsVacantClean, count(*) AS sale_count
FROM housing_sales GROUP BY SoldAsVacant
"""


def vacant_value_counts(sales: DataFrame) -> DataFrame:
    """Each raw sold-as-vacant value, how often it occurs and its recoding."""
    return (
        sales.groupBy("SoldAsVacant")
        .agg(F.count(F.lit(1)).alias("sale_count"))
        .select("SoldAsVacant", recode_yes_no("SoldAsVacant").alias("SoldAsVacantClean"), "sale_count")
    )


def vacant_value_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vacant_value_counts(_sales(spark, tables_dir))


PARCEL_ADDRESS_CONFLICTS_SQL = """
SELECT ParcelID, count(DISTINCT PropertyAddress) AS address_count, count(*) AS sale_count,
       count(*) FILTER (WHERE PropertyAddress IS NULL) AS null_address_count
FROM housing_sales WHERE ParcelID IS NOT NULL
GROUP BY ParcelID HAVING count(DISTINCT PropertyAddress) >= 2
"""


def parcel_address_conflicts(sales: DataFrame) -> DataFrame:
    """Parcels recorded with two or more distinct property addresses, which
    breaks the one-address-per-parcel assumption of the fill."""
    per_address = (
        sales.filter(F.col("ParcelID").isNotNull())
        .groupBy("ParcelID", "PropertyAddress")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_address.groupBy("ParcelID")
        .agg(
            F.count("PropertyAddress").alias("address_count"),
            F.sum("n").alias("sale_count"),
            F.coalesce(F.sum(F.when(F.col("PropertyAddress").isNull(), F.col("n"))), F.lit(0))
            .cast("bigint")
            .alias("null_address_count"),
        )
        .filter(F.col("address_count") >= 2)
    )


def parcel_address_conflicts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parcel_address_conflicts(_sales(spark, tables_dir))


VALIDATE_SALES_SQL = """
SELECT UniqueID, 'missing_parcel' AS reason FROM housing_sales WHERE ParcelID IS NULL
UNION ALL
SELECT UniqueID, 'bad_price' FROM housing_sales WHERE SalePrice IS NULL OR NOT SalePrice > 0
UNION ALL
SELECT UniqueID, 'missing_address' FROM housing_sales s
WHERE PropertyAddress IS NULL AND NOT EXISTS (
    SELECT 1 FROM housing_sales d
    WHERE d.ParcelID = s.ParcelID AND d.PropertyAddress IS NOT NULL)
"""

# Reasons a sale is held back from the cleanup.
REASON_MISSING_PARCEL = "missing_parcel"
REASON_BAD_PRICE = "bad_price"
REASON_MISSING_ADDRESS = "missing_address"


def sale_problems(sales: DataFrame) -> DataFrame:
    """Every sale with an array ``reasons`` of the problems that keep it from
    being cleaned or priced (empty when there are none). Only sales without an
    address are held against the other sales of their parcel."""
    donors = group_donors(sales, "ParcelID", "PropertyAddress").select(
        F.col("__donor_key").alias("__parcel"), F.lit(True).alias("__has_donor")
    )
    lacking = sales.filter(F.col("PropertyAddress").isNull())
    joined = lacking.join(donors, F.col("ParcelID") == F.col("__parcel"), "left").unionByName(
        sales.filter(F.col("PropertyAddress").isNotNull()), allowMissingColumns=True
    )
    missing_parcel = F.col("ParcelID").isNull()
    bad_price = F.col("SalePrice").isNull() | ~(F.col("SalePrice") > 0)
    missing_address = F.col("PropertyAddress").isNull() & F.col("__has_donor").isNull()
    reasons = F.filter(
        F.array(
            F.when(missing_parcel, F.lit(REASON_MISSING_PARCEL)),
            F.when(bad_price, F.lit(REASON_BAD_PRICE)),
            F.when(missing_address, F.lit(REASON_MISSING_ADDRESS)),
        ),
        lambda r: r.isNotNull(),
    )
    return joined.select(*sales.columns, reasons.alias("reasons"))


def validate_sales(sales: DataFrame) -> DataFrame:
    """One row per (UniqueID, reason) for sales that cannot be cleaned or
    priced: missing parcel, missing or non-positive price, or a missing
    address that no other sale of the parcel can fill."""
    return sale_problems(sales).select("UniqueID", F.explode("reasons").alias("reason"))


def validate_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_sales(_sales(spark, tables_dir))


def quarantine_sales(sales: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split the sales before the cleanup.

    Writes one row per (UniqueID, reason) of the failing sales to the
    table ``quarantine`` in ``out_dir``, and the sales that have no problem,
    unchanged, to the table ``passing``. Returns both, read back.
    """
    problems = sale_problems(sales)
    quarantined = write_and_read(
        problems.select("UniqueID", F.explode("reasons").alias("reason")), f"{out_dir}/quarantine"
    )
    passing = problems.filter(F.size("reasons") == 0).drop("reasons")
    return quarantined, write_and_read(passing, f"{out_dir}/passing")


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    quarantined, _ = quarantine_sales(
        _sales(spark, tables_dir),
        input_work_path(spark, ["housing", "checked_sales"], table_path(tables_dir, SALES)),
    )
    return quarantined





def profile(sales: DataFrame) -> DataFrame:
    """Type and non-missing count of every column, with the row count."""
    return profile_columns(sales)


def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile(_sales(spark, tables_dir))


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
       stddev_samp({c}) AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, max({c})::DOUBLE AS max
FROM housing_sales"""
    for c in NUMERIC_COLUMNS
)


def describe(sales: DataFrame) -> DataFrame:
    """Numeric summary of prices, values, sizes and building attributes."""
    return describe_numeric(sales, NUMERIC_COLUMNS)


def describe_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe(_sales(spark, tables_dir))


PRICE_BY_CITY_SQL = f"""
SELECT PropertySplitCity, CAST(year(SaleDate) AS INTEGER) AS sale_year, count(*) AS sale_count,
       count(SalePrice) AS price_count, avg(SalePrice) AS mean_price,
       quantile_cont(SalePrice, 0.5) AS median_price
FROM ({CLEAN_SQL})
WHERE PropertySplitCity IS NOT NULL
GROUP BY ALL
"""


def price_by_city(cleaned: DataFrame) -> DataFrame:
    """Sale price statistics per property city and sale year of cleaned
    sales: sales, known prices, mean and median price."""
    return (
        cleaned.filter(F.col("PropertySplitCity").isNotNull())
        .groupBy("PropertySplitCity", F.year("SaleDate").cast("int").alias("sale_year"))
        .agg(
            F.count(F.lit(1)).alias("sale_count"),
            F.count("SalePrice").alias("price_count"),
            F.avg("SalePrice").alias("mean_price"),
            F.median("SalePrice").alias("median_price"),
        )
    )


def price_by_city_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_by_city(clean(_sales(spark, tables_dir)))


def approx_price_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of sale price per land use, from a bounded
    sketch per group (rank error at most 1/accuracy of the group size)."""
    q = F.percentile_approx("SalePrice", [0.25, 0.5, 0.75], accuracy)
    return (
        sales.filter(F.col("SalePrice").isNotNull())
        .groupBy("LandUse")
        .agg(F.count("SalePrice").alias("n_prices"), q.alias("q"))
        .select(
            "LandUse",
            "n_prices",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )


def approx_price_quantiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_price_quantiles(_sales(spark, tables_dir))


def owner_groups(sales: DataFrame) -> DataFrame:
    """Parcels linked through a shared owner name (trimmed, ignoring case),
    grouped transitively. group_id is the smallest parcel of the group."""
    parcels = sales.filter(F.col("ParcelID").isNotNull())
    nodes = parcels.select(F.col("ParcelID").alias("node"))
    links = parcels.filter(F.col("OwnerName").isNotNull()).select(
        F.col("ParcelID").alias("node"), F.lower(F.trim("OwnerName")).alias("attribute")
    )
    groups = connected_components(nodes, links)
    return groups.select(
        F.col("node").alias("ParcelID"),
        F.col("component").alias("group_id"),
        F.col("component_size").alias("group_size"),
    )


def owner_groups_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_groups(_sales(spark, tables_dir))


# ---------------------------------------------------------------- streaming dedupe

def stream_dedupe(sales_stream: DataFrame, work_dir: str, checkpoint: str) -> DataFrame:
    """Drop duplicate sales while sale records arrive as a stream.

    Spark's state store keeps, per likely-duplicate group, the sale with the
    smallest id seen so far; a later sale with a smaller id replaces it. The
    returned table, read from the logged survivors, equals :func:`dedupe`
    over everything received, whatever the arrival order.
    """
    spark = sales_stream.sparkSession
    log = BatchLog(spark, f"{work_dir}/survivors")
    keep_per_key_stream(sales_stream, DUPLICATE_KEY, ["UniqueID"], log, checkpoint, greatest=False)
    return read_kept(log, sales_stream.schema, DUPLICATE_KEY, ["UniqueID"], greatest=False)


def stream_dedupe_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(tables_dir, SALES)
    base = input_work_path(spark, ["streams", "sales_dedupe"], path)
    return stream_dedupe(file_stream(spark, path), f"{base}/tables", f"{base}/checkpoint")


# ---------------------------------------------------------------- incremental cleanup

def _same_parcel(left: DataFrame, right: DataFrame):
    return left["ParcelID"].eqNullSafe(right["ParcelID"])


def reclean_touched(received: DataFrame, batch: DataFrame) -> DataFrame:
    """The cleaned rows of every parcel that ``batch`` touches, cleaned
    again from everything ``received`` so far (which includes the batch).

    Every cleanup step stays inside one parcel: the address fill takes its
    donors from the same ParcelID and the duplicate key starts with it. So
    these rows replace the parcel's earlier cleaned rows as a whole: filled
    addresses are updated, new survivors inserted and sales that became
    duplicates deleted. Rows without a parcel form one group of their own.
    """
    touched = batch.select("ParcelID").distinct()
    return clean(received.join(touched, _same_parcel(received, touched), "left_semi"))


_TOUCHED_SCHEMA = T.StructType([T.StructField("ParcelID", T.StringType())])


def read_incremental(spark: SparkSession, work_dir: str, schema: T.StructType) -> DataFrame:
    """The cleaned table: for each parcel, the rows written by the last
    batch that touched it."""
    base = work_dir.rstrip("/")
    touched = BatchLog(spark, f"{base}/touched").read(_TOUCHED_SCHEMA)
    last = touched.groupBy(F.struct("ParcelID").alias("__parcel")).agg(
        F.max(BATCH_COLUMN).alias("__last")
    )
    rows = BatchLog(spark, f"{base}/cleaned").read(schema)
    keyed = rows.withColumn("__parcel", F.struct("ParcelID"))
    current = keyed.join(
        last, (keyed["__parcel"] == last["__parcel"]) & (keyed[BATCH_COLUMN] == last["__last"]), "left_semi"
    )
    return current.select(*schema.fieldNames())


def incremental_clean(batches, work_dir: str) -> DataFrame:
    """Merge batches of raw sales into the cleaned table in ascending id
    order; after each batch the table equals :func:`clean` over every sale
    received so far. Returns the table after the last batch.

    ``batches`` yields (batch id, DataFrame of raw sales). Raw rows are kept
    under ``work_dir/received`` (one folder per batch) because later sales
    can fill addresses of earlier ones. Each batch then writes only the
    re-cleaned rows of the parcels it touched (:func:`reclean_touched`) and,
    last, the list of those parcels; the table is read by taking every
    parcel's rows from its last batch (:func:`read_incremental`). A batch
    whose parcel list is complete has been applied, so a restart resumes at
    the first batch without one and no batch is applied twice. The work per
    batch follows the parcels it touches, not the size of the table.
    """
    batches = sorted(batches, key=lambda b: b[0])
    if not batches:
        raise ValueError("no batches to apply")
    spark = batches[0][1].sparkSession
    base = work_dir.rstrip("/")
    cleaned_log = BatchLog(spark, f"{base}/cleaned")
    touched_log = BatchLog(spark, f"{base}/touched")
    for batch_id, rows in batches:
        if is_complete(spark, touched_log.batch_path(batch_id)):
            continue
        rows = write_and_read(rows, f"{base}/received/batch={batch_id}")
        received = (
            spark.read.option("basePath", f"{base}/received")
            .parquet(f"{base}/received")
            .filter(F.col("batch") <= batch_id)
            .drop("batch")
        )
        cleaned_log.write(reclean_touched(received, rows), batch_id)
        touched_log.write(rows.select("ParcelID").distinct(), batch_id)
    return read_incremental(spark, base, clean(batches[0][1]).schema)


def yearly_batches(sales: DataFrame, first_id: int = 0) -> list[tuple[int, DataFrame]]:
    """The sales split by the calendar year of the sale date, one batch per
    year present, numbered from ``first_id``. Only the distinct years reach the
    driver."""
    years = sorted(r[0] for r in sales.select(F.year("SaleDate")).distinct().collect())
    start = lambda year: F.lit(f"{year:04}-01-01").cast("timestamp_ntz")
    return [
        (first_id + n, sales.filter((F.col("SaleDate") >= start(y)) & (F.col("SaleDate") < start(y + 1))))
        for n, y in enumerate(years)
    ]


def apply_new_sales(sales: DataFrame, work_dir: str) -> DataFrame:
    """Bring the cleaned table under ``work_dir`` up to date with ``sales``.

    Sales that were in no earlier batch form new yearly batches, late sales of
    years already applied included. A batch that a stop left unfinished counts as
    not received. Once a received sale was corrected or removed, batches that used
    it no longer hold, and a new table is started beside the old one.
    """
    spark = sales.sparkSession
    tables = [int(name[6:]) for name in list_subfolders(spark, work_dir) if name.startswith("table=")]
    current = max(tables, default=0)
    base = f"{work_dir.rstrip('/')}/table={current}"
    touched = BatchLog(spark, f"{base}/touched")
    ids = [int(name.partition("=")[2]) for name in list_subfolders(spark, f"{base}/received")]
    applied = [i for i in ids if is_complete(spark, touched.batch_path(i))]
    if applied:
        received = spark.read.parquet(*[f"{base}/received/batch={i}" for i in applied])
        content = lambda df: df.select("UniqueID", F.xxhash64(*sales.columns).alias("__content"))
        known = ["UniqueID", "__content"]
        if received.columns != sales.columns or not content(received).join(content(sales), known, "left_anti").isEmpty():
            base, applied = f"{work_dir.rstrip('/')}/table={current + 1}", []
        else:
            hashed = sales.withColumn("__content", F.xxhash64(*sales.columns))
            sales = hashed.join(content(received), known, "left_anti").select(sales.columns)
    batches = yearly_batches(sales, max(applied, default=-1) + 1)
    return incremental_clean(batches, base) if batches else read_incremental(spark, base, clean(sales).schema)


def incremental_clean_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The folder's name depends on the path alone: the table is kept as sales arrive.
    name = hashlib.sha1(table_path(tables_dir, SALES).encode()).hexdigest()[:16]
    return apply_new_sales(_sales(spark, tables_dir), work_path(spark, "housing", "incremental", name))


def sales_by_owner_group(sales: DataFrame) -> DataFrame:
    """Sales and price statistics per group of parcels linked through shared
    owner names (see :func:`owner_groups`): parcels in the group, sales,
    known prices, total, mean and median price (median by linear
    interpolation). Sales without a parcel belong to no group."""
    groups = owner_groups(sales)
    priced = sales.filter(F.col("ParcelID").isNotNull()).join(groups, "ParcelID")
    return priced.groupBy("group_id", "group_size").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.count("SalePrice").alias("price_count"),
        F.sum("SalePrice").alias("total_price"),
        F.avg("SalePrice").alias("mean_price"),
        F.median("SalePrice").alias("median_price"),
    )


def sales_by_owner_group_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_owner_group(_sales(spark, tables_dir))
