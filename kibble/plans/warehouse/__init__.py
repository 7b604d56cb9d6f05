"""Warehouse: normalize cleansed sale rows into six dimensions and a sales fact.

An entity has no usable key in the export, so it *is* its cleansed attribute
tuple.  Each dimension is the distinct set of its tuples, numbered 1..N in
ascending order of its output columns (NULLs first, text by code point).
Customers reference pets and products reference suppliers by those ids.  The
fact keys every valid sale to its dimensions and numbers sales in date order.

Plan shape:

* Rows are cleansed once and stored, with a 128-bit key for each entity's
  tuple; the rejected rows are kept in the same pass.
* Distinct tuples are grouped with their sale counts; the grouping aggregates
  map-side, so billions of sales collapse to their distinct tuples before any
  shuffle; only the distinct tuples are range-sorted for numbering
  (``dense_ids``).
* Entities refer to each other, and sales to entities, by key.  A sale is
  looked up with its four keys, its date and its amounts alone; no names or
  descriptions are shuffled.  Lookups whose measured size fits the broadcast
  budget are broadcast; large ones are shuffle joins in which keys heavier than
  an average partition (a best-selling product) are salted over several
  buckets, using the sale counts gathered while building the dimension.
* A build can go on from an ``earlier`` warehouse: tuples that it holds keep
  their ids, only the others are numbered, from its highest id on.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.operators.columns import renamed
from kibble.operators.keys import Numbered, dense_ids, lookup_ids
from kibble.plans.staging import cleanse, valid_rows
from kibble.schemas import REQUIRED_STAGING_COLUMNS, STAGING_COLUMNS, UNUSED_COLUMNS, WAREHOUSE_SCHEMAS
from kibble.session import drop_work_table, run_independent, work_path
from kibble.sources.tables import read_staging

# Staging column -> dimension column, in dimension column order.
PET = [
    ("customer_pet_type", "type"), ("customer_pet_name", "name"),
    ("customer_pet_breed", "breed"), ("pet_category", "category"),
]
SUPPLIER = [
    ("supplier_name", "name"), ("supplier_contact", "contact"), ("supplier_email", "email"),
    ("supplier_phone", "phone"), ("supplier_address", "address"), ("supplier_city", "city"),
    ("supplier_country", "country"),
]
SELLER = [
    ("seller_first_name", "first_name"), ("seller_last_name", "last_name"),
    ("seller_email", "email"), ("seller_country", "country"),
    ("seller_postal_code", "postal_code"),
]
STORE = [
    ("store_name", "name"), ("store_location", "location"), ("store_city", "city"),
    ("store_state", "state"), ("store_country", "country"), ("store_phone", "phone"),
    ("store_email", "email"),
]
CUSTOMER = [
    ("customer_first_name", "first_name"), ("customer_last_name", "last_name"),
    ("customer_age", "age"), ("customer_email", "email"), ("customer_country", "country"),
    ("customer_postal_code", "postal_code"),
]
PRODUCT = [
    ("product_name", "name"), ("product_category", "category"), ("product_price", "price"),
    ("product_quantity", "available_quantity"), ("product_weight", "weight"),
    ("product_color", "color"), ("product_size", "size"), ("product_brand", "brand"),
    ("product_material", "material"), ("product_description", "description"),
    ("product_rating", "rating"), ("product_reviews", "reviews"),
    ("product_release_date", "release_date"), ("product_expiry_date", "expiry_date"),
]

FACT_ORDER = [
    "date", "customer_id", "seller_id", "store_id", "product_id", "sale_quantity", "total_price",
]


# Each dimension's own tuple and, where it has one, its parent with the parent's id column.
DIMENSIONS = {
    "customer_pet": (PET, None, None), "supplier": (SUPPLIER, None, None),
    "seller": (SELLER, None, None), "store": (STORE, None, None),
    "customer": (CUSTOMER, "customer_pet", "customer_pet_id"), "product": (PRODUCT, "supplier", "supplier_id"),
}
#: In-memory bytes of one row of a lookup by key.
LOOKUP_ROW_BYTES = 64


def _dims(pairs):
    return [d for _, d in pairs]


def _key_name(dimension: str) -> str:
    return f"_{dimension}_key"


def entity_key(columns: list[Column]) -> Column:
    """A 128-bit key that equal tuples share: two hashes with different seeds, aware of NULLs."""
    missing = [c.isNull() for c in columns]
    return F.struct(F.xxhash64(*columns, *missing).alias("a"), F.xxhash64(F.lit(1), *columns, *missing).alias("b"))


def _with_keys(rows: DataFrame) -> DataFrame:
    """Add the key of each entity that a cleansed row names; a key covers the parent's tuple too."""
    keys = {}
    for name, (pairs, parent, _) in DIMENSIONS.items():
        tuple_ = pairs + (DIMENSIONS[parent][0] if parent else [])
        keys[_key_name(name)] = entity_key([F.col(c) for c, _ in tuple_])
    return rows.withColumns(keys)


def _stored_keys(earlier: Mapping[str, DataFrame], name: str) -> DataFrame:
    """``key, known_id`` of the rows of a stored dimension."""
    pairs, parent, parent_id = DIMENSIONS[name]
    rows = earlier[name].select(*[F.col(d).alias(s) for s, d in pairs], F.col("id").alias("known_id"),
                                *([F.col(parent_id).alias("_parent")] if parent else []))
    if parent:
        above = earlier[parent].select(*[F.col(d).alias(s) for s, d in DIMENSIONS[parent][0]], F.col("id").alias("_parent"))
        rows = rows.join(above, "_parent")
    columns = pairs + (DIMENSIONS[parent][0] if parent else [])
    return rows.select(entity_key([F.col(s) for s, _ in columns]).alias("_stored_key"), "known_id")


@dataclass
class WarehouseBuild:
    """Builds the warehouse from valid cleansed rows with entity keys, each table once, on demand.

    Tables are numbered and checkpointed when first requested and reused
    afterwards, so building the fact after the dimensions costs no rework.
    With an ``earlier`` warehouse they hold what has to be added to it.
    """

    valid: DataFrame
    earlier: Mapping[str, DataFrame] | None = None
    stored: str | None = None
    places: list[str] = field(default_factory=list)
    _built: dict[str, Numbered] = field(default_factory=dict)
    _ids: dict[str, tuple[DataFrame, int]] = field(default_factory=dict)

    @classmethod
    def from_raw(cls, raw: DataFrame, earlier: Mapping[str, DataFrame] | None = None) -> WarehouseBuild:
        """Cleanse once and store the result; validity is then tested on the typed columns.

        The cleansed rows go to a new table in the shared work folder, from
        which each dimension reads its own columns.  Nothing stays cached, so
        a later build sees the export as it is then.  ``release`` deletes the
        table once all numbered tables are built.  If ``raw`` has columns
        beyond those of an export, such as a ``row_number``, they stay with each
        row, and rejected rows are kept for ``rejected``.
        """
        spark = raw.sparkSession
        # The export's own line numbers and foreign ids identify nothing; they are not kept.
        needed = [c for c in STAGING_COLUMNS if c not in UNUSED_COLUMNS]
        missing = [F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_STAGING_COLUMNS]
        places = [c for c in raw.columns if c not in STAGING_COLUMNS]
        typed = cleanse(raw, *places, *([F.struct(*STAGING_COLUMNS).alias("_raw")] if places else []))
        rows = typed.withColumn("_failed", F.concat_ws(",", *missing))
        kept = F.when(F.col("_failed") != "", F.struct("_raw.*", F.col("_failed").alias("failed_columns")))
        path = work_path(spark, "cleansed")
        _with_keys(rows).select(
            *needed, *places, *map(_key_name, DIMENSIONS), (F.col("_failed") == "").alias("_valid"), *([kept.alias("_rejected")] if places else [])
        ).write.parquet(path)
        return cls(spark.read.parquet(path).where("_valid"), earlier, path, places)

    def rejected(self) -> DataFrame:
        """Raw rows that cannot load, with failing columns and position; readable until ``release``."""
        return self.valid.sparkSession.read.parquet(self.stored).where("not _valid").select("_rejected.*", *self.places)

    def numbered(self, name: str) -> Numbered:
        """The dimension's rows (beyond the earlier ones) with their ids, keys and sale counts."""
        if name not in self._built:
            pairs, parent, parent_id = DIMENSIONS[name]
            key = _key_name(name)
            tuples = self.valid.groupBy(*renamed(pairs), key, *([_key_name(parent)] if parent else [])).agg(
                F.count(F.lit(1)).alias("_sales"))
            first = 0
            if self.earlier is not None:
                tuples = tuples.join(_stored_keys(self.earlier, name), F.col(key) == F.col("_stored_key"), "left").drop("_stored_key").checkpoint()
                self._ids[name] = tuples.where("known_id is not null").select(key, F.col("known_id").alias("id"), "_sales"), 0
                tuples = tuples.where("known_id is null").drop("known_id")
                first = self.earlier[name].agg(F.max("id")).first()[0] or 0
            if parent:
                tuples = self._looked_up(tuples, parent, parent_id)
            built = dense_ids(tuples, [*_dims(pairs), *([parent_id] if parent else [])])
            built.df = built.df.withColumn("id", (F.col("id") + F.lit(first)).cast("int"))
            self._built[name] = built
        return self._built[name]

    def _looked_up(self, rows: DataFrame, name: str, id_col: str) -> DataFrame:
        """Replace the key of a dimension by its id."""
        built, key = self.numbered(name), _key_name(name)
        ids, n = built.df.select(key, "id", "_sales"), built.rows
        if name in self._ids:
            ids, n = ids.unionByName(self._ids[name][0]), n + self._ids[name][0].count()
        return lookup_ids(rows, ids, [(key, key)], "id", id_col, lookup_bytes=n * LOOKUP_ROW_BYTES, weight_col="_sales")

    def build_all(self) -> None:
        """Number every dimension and the fact; independent tables are built side by side."""
        self.fact_numbered()

    # ---- published tables

    def dimension(self, name: str) -> DataFrame:
        return self.numbered(name).df.select(*WAREHOUSE_SCHEMAS[name].fieldNames()).to(WAREHOUSE_SCHEMAS[name])

    def fact(self) -> DataFrame:
        return self.fact_numbered().df.to(WAREHOUSE_SCHEMAS["sales_fact"])

    def keyed_sales(self) -> DataFrame:
        """Every valid sale with the ids of its dimension rows, and with its place if the raw rows have one."""
        run_independent([lambda n=n: self.numbered(n) for n in ("customer_pet", "supplier", "seller", "store")])
        run_independent([lambda n=n: self.numbered(n) for n in ("customer", "product")])
        looked_up = ("store", "seller", "product", "customer")
        sales = self.valid.select(
            F.col("sale_date").alias("date"), "sale_quantity", F.col("sale_total_price").alias("total_price"), *self.places, *map(_key_name, looked_up))
        for name in looked_up:
            sales = self._looked_up(sales, name, f"{name}_id")
        return sales.select(*self.places, *FACT_ORDER)

    def fact_numbered(self) -> Numbered:
        if "sales_fact" not in self._built:
            built = dense_ids(self.keyed_sales().select(*FACT_ORDER), FACT_ORDER, id_type="bigint")
            if self.earlier is not None:
                first = self.earlier["sales_fact"].agg(F.max("id")).first()[0] or 0
                built.df = built.df.withColumn("id", F.col("id") + F.lit(first))
            self._built["sales_fact"] = built
        return self._built["sales_fact"]

    def release(self) -> None:
        """Delete the stored cleansed rows; tables numbered so far stay readable."""
        if self.stored is not None:
            drop_work_table(self.valid.sparkSession, self.stored)
            self.stored = None


def pet_multiplied_summary(valid: DataFrame) -> DataFrame:
    """Fact size and revenue if pets were not de-duplicated (one pet row per sale).

    Then every sale joins each of the k sales sharing its pet tuple, so a
    group of k sales yields k*k fact rows.  The sizes are computed from one
    count and one sum per pet tuple; the multiplied rows are never produced.
    """
    per_pet = valid.groupBy(*[s for s, _ in PET]).agg(
        F.count(F.lit(1)).alias("k"), F.sum("sale_total_price").alias("amount")
    )
    return per_pet.agg(
        F.sum("k").cast("bigint").alias("pet_rows"),
        F.sum(F.col("k") * F.col("k")).cast("bigint").alias("fact_rows"),
        F.sum(F.col("amount") * F.col("k")).cast("decimal(38,2)").alias("total_revenue"),
    )


# ---------------------------------------------------------------- jobs over a data folder


def builder(spark: SparkSession, data_dir: str) -> WarehouseBuild:
    """For one dimension: it reads its few columns straight from the export."""
    return WarehouseBuild(_with_keys(valid_rows(read_staging(spark, data_dir))))


def dim_customer_pet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pet dimension: distinct cleansed pet tuples with dense ordered ids."""
    return builder(spark, data_dir).dimension("customer_pet")


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier dimension: distinct cleansed supplier tuples with dense ordered ids."""
    return builder(spark, data_dir).dimension("supplier")


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller dimension: distinct cleansed seller tuples with dense ordered ids."""
    return builder(spark, data_dir).dimension("seller")


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension: distinct cleansed store tuples with dense ordered ids."""
    return builder(spark, data_dir).dimension("store")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: distinct person and pet, pet replaced by its id."""
    return builder(spark, data_dir).dimension("customer")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: distinct typed product and supplier, supplier replaced by its id."""
    return builder(spark, data_dir).dimension("product")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact: every valid sale keyed to its dimensions, numbered in date order."""
    build = WarehouseBuild.from_raw(read_staging(spark, data_dir))
    try:
        return build.fact()
    finally:
        build.release()


def fact_sales_pet_multiplied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows and revenue the warehouse would hold without pet de-duplication."""
    return pet_multiplied_summary(valid_rows(read_staging(spark, data_dir)))
