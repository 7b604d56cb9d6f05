"""Declared schemas: the raw staging layout, the warehouse tables and the marts.

Nothing is inferred from data.  The staging table is 50 text columns in a fixed
order; the warehouse and marts have fixed Spark types.  All declared fields are
nullable so ``DataFrame.to(schema)`` never rejects a row; the columns that must
be filled are listed separately and enforced by the quality checks.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 columns of a raw sales export, in file order.
STAGING_COLUMNS = [
    "id", "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed", "seller_first_name", "seller_last_name", "seller_email",
    "seller_country", "seller_postal_code", "product_name", "product_category",
    "product_price", "product_quantity", "sale_date", "sale_customer_id", "sale_seller_id",
    "sale_product_id", "sale_quantity", "sale_total_price", "store_name", "store_location",
    "store_city", "store_state", "store_country", "store_phone", "store_email",
    "pet_category", "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date", "supplier_name", "supplier_contact",
    "supplier_email", "supplier_phone", "supplier_address", "supplier_city",
    "supplier_country",
]

STAGING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in STAGING_COLUMNS])

# Typed staging columns and their target types; every other column stays text.
INTEGER_COLUMNS = ["customer_age", "product_quantity", "product_reviews", "sale_quantity"]
DECIMAL_COLUMNS = {
    "product_price": (10, 2),
    "product_weight": (10, 1),
    "product_rating": (2, 1),
    "sale_total_price": (12, 2),
}
DATE_COLUMNS = ["sale_date", "product_release_date", "product_expiry_date"]

# Text columns where a blank value means "absent".
BLANK_AS_NULL_COLUMNS = ["customer_postal_code", "seller_postal_code", "store_state"]

# Columns that identify nothing in the export and are never used downstream.
UNUSED_COLUMNS = ["id", "sale_customer_id", "sale_seller_id", "sale_product_id"]

# A raw row loads only when every one of these is non-NULL after cleansing.
REQUIRED_STAGING_COLUMNS = [
    c for c in STAGING_COLUMNS if c not in UNUSED_COLUMNS and c not in BLANK_AS_NULL_COLUMNS
]


def cleansed_type(column: str) -> T.DataType:
    if column in INTEGER_COLUMNS:
        return T.IntegerType()
    if column in DECIMAL_COLUMNS:
        p, s = DECIMAL_COLUMNS[column]
        return T.DecimalType(p, s)
    if column in DATE_COLUMNS:
        return T.DateType()
    return T.StringType()


CLEANSED_STAGING_SCHEMA = T.StructType(
    [T.StructField(c, cleansed_type(c), True) for c in STAGING_COLUMNS]
)


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        p, s = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(p), int(s))
    return _SIMPLE_TYPES[name]


def _schema(ddl: str) -> T.StructType:
    """Schema from 'name type, ...' text; decimals are written without spaces."""
    fields = []
    for part in ddl.split(", "):
        name, typ = part.split()
        fields.append(T.StructField(name, _type(typ), True))
    return T.StructType(fields)


# Warehouse tables, parents before children (the load order).
WAREHOUSE_SCHEMAS = {
    "customer_pet": _schema("id int, type string, name string, breed string, category string"),
    "customer": _schema(
        "id int, first_name string, last_name string, age int, email string, country string, "
        "postal_code string, customer_pet_id int"
    ),
    "seller": _schema(
        "id int, first_name string, last_name string, email string, country string, postal_code string"
    ),
    "store": _schema(
        "id int, name string, location string, city string, state string, country string, "
        "phone string, email string"
    ),
    "supplier": _schema(
        "id int, name string, contact string, email string, phone string, address string, "
        "city string, country string"
    ),
    "product": _schema(
        "id int, name string, category string, price decimal(10,2), available_quantity int, "
        "weight decimal(10,1), color string, size string, brand string, material string, "
        "description string, rating decimal(2,1), reviews int, release_date date, "
        "expiry_date date, supplier_id int"
    ),
    "sales_fact": _schema(
        "id bigint, customer_id int, seller_id int, store_id int, product_id int, date date, "
        "sale_quantity int, total_price decimal(12,2)"
    ),
}



def _with_long_keys(schema: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField(f.name, T.LongType() if f.name == "id" or f.name.endswith("_id") else f.dataType, f.nullable)
        for f in schema.fields
    ])


# Tables that take rows from elsewhere: a build numbers its rows from 1, but other keys may be any 64-bit number.
SNAPSHOT_SCHEMAS = {name: _with_long_keys(schema) for name, schema in WAREHOUSE_SCHEMAS.items()}

# Columns allowed to be NULL in the warehouse; every other column is required.
WAREHOUSE_NULLABLE = {
    "customer": ["postal_code", "customer_pet_id"],
    "seller": ["postal_code"],
    "store": ["state"],
}

# Child column -> parent table for each warehouse reference.
WAREHOUSE_FOREIGN_KEYS = [
    ("customer", "customer_pet_id", "customer_pet"),
    ("product", "supplier_id", "supplier"),
    ("sales_fact", "customer_id", "customer"),
    ("sales_fact", "seller_id", "seller"),
    ("sales_fact", "store_id", "store"),
    ("sales_fact", "product_id", "product"),
]


def required_columns(table: str) -> list[str]:
    nullable = WAREHOUSE_NULLABLE.get(table, [])
    return [f.name for f in WAREHOUSE_SCHEMAS[table].fields if f.name not in nullable]


# Marts: output schema and storage key (rows are stored sorted by as_of_date, then the key).
MART_SCHEMAS = {
    "dm_top10_products": _schema(
        "as_of_date date, product_id bigint, product_name string, product_category string, "
        "total_units_sold bigint, total_revenue decimal(18,2), sales_count bigint"
    ),
    "dm_revenue_by_category": _schema(
        "as_of_date date, product_category string, total_revenue decimal(18,2), "
        "total_units_sold bigint, sales_count bigint"
    ),
    "dm_product_rating_reviews": _schema(
        "as_of_date date, product_id bigint, product_name string, product_category string, "
        "avg_rating decimal(4,2), reviews_count bigint"
    ),
    "dm_top10_customers": _schema(
        "as_of_date date, customer_id bigint, customer_name string, customer_country string, "
        "total_purchase_amount decimal(18,2), orders_count bigint, total_items_bought bigint"
    ),
    "dm_customer_country_distribution": _schema(
        "as_of_date date, customer_country string, customers_count bigint"
    ),
    "dm_customer_avg_check": _schema(
        "as_of_date date, customer_id bigint, customer_name string, customer_country string, "
        "avg_check decimal(18,2), orders_count bigint"
    ),
    "dm_sales_monthly_trend": _schema(
        "as_of_date date, year int, month int, total_revenue decimal(18,2), orders_count bigint, "
        "total_items_sold bigint"
    ),
    "dm_sales_yearly_trend": _schema(
        "as_of_date date, year int, total_revenue decimal(18,2), orders_count bigint, "
        "total_items_sold bigint"
    ),
    "dm_revenue_by_quarter": _schema(
        "as_of_date date, year int, quarter int, total_revenue decimal(18,2), orders_count bigint"
    ),
    "dm_avg_order_size_by_month": _schema(
        "as_of_date date, year int, month int, avg_order_value decimal(18,2), "
        "avg_items_per_order decimal(18,2)"
    ),
    "dm_top5_stores": _schema(
        "as_of_date date, store_id bigint, store_name string, store_city string, "
        "store_country string, total_revenue decimal(18,2), orders_count bigint, "
        "total_items_sold bigint"
    ),
    "dm_store_sales_distribution": _schema(
        "as_of_date date, store_country string, store_city string, total_revenue decimal(18,2), "
        "orders_count bigint, total_items_sold bigint"
    ),
    "dm_store_avg_check": _schema(
        "as_of_date date, store_id bigint, store_name string, store_city string, "
        "store_country string, avg_check decimal(18,2), orders_count bigint"
    ),
    "dm_top5_suppliers": _schema(
        "as_of_date date, supplier_id bigint, supplier_name string, supplier_country string, "
        "total_revenue decimal(18,2), orders_count bigint, total_items_sold bigint"
    ),
    "dm_supplier_avg_price": _schema(
        "as_of_date date, supplier_id bigint, supplier_name string, supplier_country string, "
        "avg_product_price decimal(18,2), products_count bigint"
    ),
    "dm_supplier_country_sales": _schema(
        "as_of_date date, supplier_country string, total_revenue decimal(18,2), "
        "orders_count bigint, total_items_sold bigint"
    ),
    "dm_product_rating_extremes": _schema(
        "as_of_date date, extreme_type string, product_id bigint, product_name string, "
        "product_category string, rating decimal(4,2), reviews_count bigint"
    ),
    "dm_rating_sales_correlation": _schema(
        "as_of_date date, rating_sales_correlation double"
    ),
    "dm_top_reviewed_products": _schema(
        "as_of_date date, product_id bigint, product_name string, product_category string, "
        "rating decimal(4,2), reviews_count bigint"
    ),
}

# Storage sort key of each mart (after as_of_date).
MART_STORAGE_KEYS = {
    "dm_top10_products": ["total_units_sold", "product_id"],
    "dm_revenue_by_category": ["product_category"],
    "dm_product_rating_reviews": ["product_id"],
    "dm_top10_customers": ["total_purchase_amount", "customer_id"],
    "dm_customer_country_distribution": ["customer_country"],
    "dm_customer_avg_check": ["customer_id"],
    "dm_sales_monthly_trend": ["year", "month"],
    "dm_sales_yearly_trend": ["year"],
    "dm_revenue_by_quarter": ["year", "quarter"],
    "dm_avg_order_size_by_month": ["year", "month"],
    "dm_top5_stores": ["total_revenue", "store_id"],
    "dm_store_sales_distribution": ["store_country", "store_city"],
    "dm_store_avg_check": ["store_id"],
    "dm_top5_suppliers": ["total_revenue", "supplier_id"],
    "dm_supplier_avg_price": ["supplier_id"],
    "dm_supplier_country_sales": ["supplier_country"],
    "dm_product_rating_extremes": ["extreme_type", "product_id"],
    "dm_rating_sales_correlation": [],
    "dm_top_reviewed_products": ["reviews_count", "product_id"],
}

MART_NAMES = list(MART_SCHEMAS)

# Unsigned column types of the reporting store: inclusive ranges per column name.
UINT32_MAX = 4294967295
UINT64_MAX = 18446744073709551615
MART_COUNT_COLUMNS = [
    "total_units_sold", "total_items_sold", "total_items_bought", "sales_count",
    "orders_count", "customers_count", "products_count", "reviews_count",
]


def mart_column_range(column: str) -> tuple[int, int] | None:
    """Inclusive range a mart column must fit, or None when it is unconstrained."""
    if column.endswith("_id"):
        return (0, UINT32_MAX)
    if column == "year":
        return (0, 65535)
    if column in ("month", "quarter"):
        return (0, 255)
    if column in MART_COUNT_COLUMNS:
        return (0, UINT64_MAX)
    return None
