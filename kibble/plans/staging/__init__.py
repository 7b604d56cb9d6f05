"""Staging: trim and type raw export rows once, and set aside the rows that cannot load.

Raw rows are 50 text columns.  ``cleanse`` types them (integers, decimals,
dates), trims text, and blanks optional postal codes and state to NULL.  A
row is *valid* when none of its required columns is NULL after cleansing;
the others go to quarantine with their raw values and the names of the
failing columns.  Everything is a single narrow projection, so the step
streams through executors without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.functions.cleansing import (
    blank_to_null,
    parse_decimal,
    parse_int,
    parse_mixed_date,
    trim_text,
)
from kibble.schemas import (
    BLANK_AS_NULL_COLUMNS,
    DATE_COLUMNS,
    DECIMAL_COLUMNS,
    INTEGER_COLUMNS,
    REQUIRED_STAGING_COLUMNS,
    STAGING_COLUMNS,
    STAGING_SCHEMA,
)
from kibble.session import work_path
from kibble.sources.tables import read_staging, table_path, with_stored_position

TYPED_COLUMNS = [
    "customer_age", "product_quantity", "product_reviews", "sale_quantity",
    "product_price", "product_weight", "product_rating", "sale_total_price",
    "sale_date", "product_release_date", "product_expiry_date",
]


def cleansed(column: str, source: Column | None = None) -> Column:
    """The cleansing rule of one staging column, applied to ``source`` (default: the column)."""
    c = F.col(column) if source is None else source
    if column in INTEGER_COLUMNS:
        return parse_int(c)
    if column in DECIMAL_COLUMNS:
        p, s = DECIMAL_COLUMNS[column]
        return parse_decimal(c, p, s)
    if column in DATE_COLUMNS:
        return parse_mixed_date(c)
    if column in BLANK_AS_NULL_COLUMNS:
        return blank_to_null(c)
    return trim_text(c)


def cleanse(raw: DataFrame, *more: Column) -> DataFrame:
    """One typed, trimmed row per raw row, same 50 column names, repeats kept; ``more`` columns are added."""
    return raw.select(*[cleansed(c).alias(c) for c in STAGING_COLUMNS], *more)


def failed_columns(required: list[str] = REQUIRED_STAGING_COLUMNS) -> Column:
    """Comma-separated names of the required columns that are NULL after cleansing ('' if none)."""
    return F.concat_ws(",", *[F.when(cleansed(c).isNull(), F.lit(c)) for c in required])


def required_present(required: list[str] = REQUIRED_STAGING_COLUMNS) -> Column:
    """True when every required column survives cleansing, tested on the raw row.

    Trimming never turns text into NULL, so a required text column only needs
    its raw NULL test; only typed columns evaluate their parse rule.
    """
    ok = F.lit(True)
    for c in required:
        ok = ok & (cleansed(c).isNotNull() if c in TYPED_COLUMNS else F.col(c).isNotNull())
    return ok


def valid_rows(raw: DataFrame) -> DataFrame:
    """Cleansed rows whose required columns are all present."""
    return cleanse(raw.where(required_present()))


def quarantine(raw_with_position: DataFrame) -> DataFrame:
    """Raw rows that cannot load: raw values, failing column names and stored position.

    ``raw_with_position`` carries a ``row_number`` column (see ``with_stored_position``).
    """
    # The cheap validity test drops the (usually many) good rows before the
    # failing column names are assembled for the rest.
    rejected = raw_with_position.where(~required_present())
    return rejected.select(*STAGING_COLUMNS, failed_columns().alias("failed_columns"), "row_number")


def parse_failures(raw: DataFrame) -> DataFrame:
    """Per typed column: values present in the raw row, and those that failed to parse."""
    aggs = []
    for c in TYPED_COLUMNS:
        present = F.col(c).isNotNull()
        aggs.append(F.count_if(present).alias(f"{c}__present"))
        aggs.append(F.count_if(present & cleansed(c).isNull()).alias(f"{c}__failures"))
    wide = raw.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__present`, `{c}__failures`" for c in TYPED_COLUMNS)
    return wide.selectExpr(
        f"stack({len(TYPED_COLUMNS)}, {stacked}) AS (column_name, present, failures)"
    ).select("column_name", F.col("present").cast("bigint"), F.col("failures").cast("bigint"))


def duplicate_profile(raw: DataFrame) -> DataFrame:
    """How many distinct raw rows occur exactly k times, for every k >= 2.

    Rows compare on all 50 raw columns as stored (NULL equals NULL).  The
    grouping is by a SHA-256 digest of the row, which leaves NULLs out by name,
    so that no wide row is shuffled, and aggregates map-side first, so a row
    repeated a huge number of times collapses before the shuffle.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*STAGING_COLUMNS)), 256))
    groups = raw.groupBy(digest.alias("digest")).agg(F.count(F.lit(1)).alias("copies"))
    return (
        groups.where(F.col("copies") >= 2)
        .groupBy("copies")
        .agg(F.count(F.lit(1)).alias("groups"))
        .select(
            F.col("copies").cast("bigint"),
            F.col("groups").cast("bigint"),
            (F.col("copies") * F.col("groups")).cast("bigint").alias("rows"),
        )
    )


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Rejected raw rows per combination of failing columns, largest first, with their share.

    Ranks export defects: which missing or malformed fields cost the most sales.
    """
    rejected = raw.select(failed_columns().alias("failed_columns")).where(F.col("failed_columns") != "")
    per_reason = rejected.groupBy("failed_columns").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    # One row per combination of failing columns, so a window over all of them is small.
    total = F.sum("rows").over(Window.partitionBy())
    return per_reason.select("failed_columns", "rows", (F.col("rows") / total).cast("double").alias("share_of_rejected"))


# ---------------------------------------------------------------- jobs over a data folder


def read_raw_with_position(spark: SparkSession, data_dir: str, name: str = "sale_rows") -> DataFrame:
    """Raw rows with their 1-based position in stored order as ``row_number``."""
    raw = spark.read.schema(STAGING_SCHEMA).parquet(table_path(data_dir, name))
    return with_stored_position(raw)


def cleanse_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sale row trimmed and typed, as the warehouse steps see it."""
    return cleanse(read_staging(spark, data_dir))


def write_quarantine(raw_with_position: DataFrame, target: str) -> None:
    """Store the rows that cannot load as a table at ``target``, replacing earlier contents."""
    quarantine(raw_with_position).write.mode("overwrite").parquet(target)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw sale rows that cannot load; the stored quarantine table read back."""
    target = work_path(spark, "quarantine")
    write_quarantine(read_raw_with_position(spark, data_dir), target)
    return spark.read.parquet(target)


def staging_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed staging column, how many present values failed to parse."""
    return parse_failures(read_staging(spark, data_dir))


def quarantine_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw sale rows per combination of failing columns."""
    return quarantine_reasons(read_staging(spark, data_dir))


def duplicate_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of exact repeats among raw sale rows."""
    return duplicate_profile(read_staging(spark, data_dir))
