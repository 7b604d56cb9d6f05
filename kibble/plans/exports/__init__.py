"""Sales exports compared with each other, and the warehouse written back in their flat layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.plans.staging import TYPED_COLUMNS, cleansed, valid_rows
from kibble.schemas import STAGING_COLUMNS
from kibble.session import work_path
from kibble.sources.tables import read_staging, read_warehouse

#: Where each column of the flat layout comes from; the other columns are the fact's keys, date and amounts.
FLAT_SOURCES = {
    "customer": ("first_name", "last_name", "age", "email", "country", "postal_code"),
    "seller": ("first_name", "last_name", "email", "country", "postal_code"),
    "store": ("name", "location", "city", "state", "country", "phone", "email"),
    "supplier": ("name", "contact", "email", "phone", "address", "city", "country"),
    "product": (
        "name", "category", "price", "available_quantity", "weight", "color", "size", "brand", "material", "description",
        "rating", "reviews", "release_date", "expiry_date",
    ),
}


def monthly_totals(raw: DataFrame) -> DataFrame:
    """``year, month, revenue, sales`` of the valid sales of an export."""
    return valid_rows(raw).groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.sum("sale_total_price").cast("decimal(18,2)").alias("revenue"), F.count(F.lit(1)).alias("sales")
    )


def restate(reported: DataFrame, added: DataFrame) -> DataFrame:
    """Months already reported that further sales change, from the monthly totals of both.

    Reported are all months up to the latest with sales, also those without any.
    The sales behind ``reported`` aren't read again, so stored totals will do.
    """
    before = reported.select("year", "month", F.col("revenue").alias("reported_revenue"), F.col("sales").alias("reported_sales"))
    after = added.select("year", "month", F.col("revenue").alias("added_revenue"), F.col("sales").alias("added_sales"))
    months = before.join(after, ["year", "month"], "full")
    nth = F.col("year") * 12 + F.col("month")
    # One row per month, so a window over all of them is small.
    last = F.max(F.when(F.col("reported_sales") > 0, nth)).over(Window.partitionBy())
    none = F.lit(0).cast("decimal(18,2)")
    changed = months.withColumn("last", last).where((F.col("added_sales") > 0) & (nth <= F.col("last")))
    return changed.withColumn("reported_revenue", F.coalesce("reported_revenue", none)).select(
        "year", "month", "reported_revenue", F.coalesce("reported_sales", F.lit(0)).alias("reported_sales"), "added_revenue", "added_sales",
        (F.col("reported_revenue") + F.col("added_revenue")).cast("decimal(18,2)").alias("restated_revenue"),
    )


def compare_columns(before: DataFrame, now: DataFrame) -> DataFrame:
    """Rows, missing, unreadable and distinct values of each raw column in two exports, and the rows with unseen values.

    A value is a 128-bit key of the trimmed text.  Each row gives one entry
    per column, which are counted by value before they are shuffled, so that
    long texts don't move and frequent values are one entry per task.
    """

    def entries(raw: DataFrame, is_now: bool) -> DataFrame:
        def entry(c: str):
            value = F.nullif(F.trim(c), F.lit(""))
            unreadable = value.isNotNull() & cleansed(c).isNull() if c in TYPED_COLUMNS else F.lit(False)
            key = F.when(value.isNotNull(), F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b")))
            return F.struct(F.lit(c).alias("column_name"), key.alias("value"), unreadable.alias("unreadable"))

        return raw.select(F.inline(F.array(*map(entry, STAGING_COLUMNS)))).withColumn("now", F.lit(is_now))

    def rows(is_now: bool, unreadable: bool = False):
        return F.count_if((F.col("now") == is_now) & (F.col("unreadable") if unreadable else F.lit(True)))

    values = entries(before, False).unionByName(entries(now, True)).groupBy("column_name", "value").agg(
        rows(False).alias("before"), rows(True).alias("now"), rows(False, True).alias("bad_before"), rows(True, True).alias("bad_now")
    )
    known = F.col("value").isNotNull()
    counts = {}
    for when, suffix in (("before", "before"), ("now", "now")):
        counts |= {
            f"rows_{suffix}": F.sum(when), f"missing_{suffix}": F.sum(F.when(~known, F.col(when))),
            f"unreadable_{suffix}": F.sum(f"bad_{when}"), f"distinct_{suffix}": F.count_if(known & (F.col(when) > 0)),
        }
    counts["unseen_now"] = F.sum(F.when(known & (F.col("before") == 0), F.col("now")))
    order = [f"{kind}_{when}" for kind in ("rows", "missing", "unreadable", "distinct") for when in ("before", "now")] + ["unseen_now"]
    found = values.groupBy("column_name").agg(*[counts[c].alias(c) for c in order])
    names = before.sparkSession.createDataFrame([(c,) for c in STAGING_COLUMNS], "column_name string")
    return names.join(found, "column_name", "left").select("column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in order])


def flat_sales(wh) -> DataFrame:
    """One wide row per sale of a warehouse, in the 50 columns of an export, typed and unchanged.

    Customers meet their pets, and products their suppliers, before sales meet
    them.  All joins keep the left side, so no sale is lost for a missing row.
    """

    def attributes(name: str):
        return [F.col(c).alias("product_quantity" if c == "available_quantity" else f"{name}_{c}") for c in FLAT_SOURCES[name]]

    pets = wh["customer_pet"].select(
        F.col("id").alias("customer_pet_id"), F.col("type").alias("customer_pet_type"), F.col("name").alias("customer_pet_name"),
        F.col("breed").alias("customer_pet_breed"), F.col("category").alias("pet_category"),
    )
    sides = {name: wh[name].select(F.col("id").alias(f"{name}_id"), *attributes(name)) for name in ("seller", "store", "supplier")}
    sides["customer"] = wh["customer"].select(F.col("id").alias("customer_id"), "customer_pet_id", *attributes("customer")).join(
        pets, "customer_pet_id", "left")
    sides["product"] = wh["product"].select(F.col("id").alias("product_id"), "supplier_id", *attributes("product")).join(
        sides["supplier"], "supplier_id", "left")
    sales = wh["sales_fact"].withColumnsRenamed({"date": "sale_date", "total_price": "sale_total_price"})
    for name in ("store", "seller", "customer", "product"):
        sales = sales.join(sides[name], f"{name}_id", "left")
    keys = {f"sale_{name}_id": f"{name}_id" for name in ("customer", "seller", "product")}
    return sales.withColumnsRenamed({old: new for new, old in keys.items()}).select(*STAGING_COLUMNS)


# ---------------------------------------------------------------- jobs over a data folder


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of ``sale_rows`` that the sales of the next export change."""
    return restate(monthly_totals(read_staging(spark, data_dir)), monthly_totals(read_staging(spark, data_dir, "sale_rows_next")))


def next_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the next export beside the same column of the export before it."""
    return compare_columns(read_staging(spark, data_dir), read_staging(spark, data_dir, "sale_rows_next"))


def flat_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the folder's warehouse in the flat layout; the stored table read back."""
    path = work_path(spark, "flat-sales")
    flat_sales(read_warehouse(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)
