"""Learned views of the warehouse: customer segments, revenue forecasts, rating expectations.

Features are built with distributed aggregation (one row per customer,
product or category-month); models are Spark ML estimators, so fitting and
scoring are distributed too.  Seeds are fixed and features are stored in an
order that their keys decide, so reruns give the same result however the input
files are laid out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.session import work_path
from kibble.sources.tables import read_warehouse

SEED = 42


def _stored(features: DataFrame, label: str, key: str) -> DataFrame:
    """The features, computed once and stored by their unique key.

    Fitting passes over its input many times and draws starting points by a
    row's place, so neither may depend on how the source rows were laid out.
    """
    spark = features.sparkSession
    path = work_path(spark, label)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    features.repartition(partitions, key).sortWithinPartitions(key).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- RFM segments


def rfm_features(fact: DataFrame) -> DataFrame:
    """Recency (days before the latest sale date), frequency (sales) and monetary (spend) per customer."""
    latest = fact.agg(F.max("date")).collect()[0][0]
    per_customer = fact.groupBy("customer_id").agg(
        F.max("date").alias("last_date"), F.count(F.lit(1)).alias("frequency"),
        F.sum("total_price").alias("monetary"),
    )
    return per_customer.select(
        F.col("customer_id").cast("bigint"),
        F.datediff(F.lit(latest), "last_date").cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint"),
        F.col("monetary").cast("decimal(18,2)"),
    )


def rfm_segments(fact: DataFrame, k: int = 4) -> DataFrame:
    """Cluster customers on log-scaled, standardized RFM features with k-means.

    Segments are numbered 1..k by descending mean spend, so segment 1 is
    always the most valuable group whatever the clustering's internal order.
    """
    feats = _stored(rfm_features(fact), "rfm-features", "customer_id").withColumn("r", F.log1p("recency_days")) \
        .withColumn("f", F.log1p("frequency")).withColumn("m", F.log1p(F.col("monetary").cast("double")))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster"),
    ]).fit(feats)
    scored = model.transform(feats)
    order = scored.groupBy("cluster").agg(F.avg(F.col("monetary").cast("double")).alias("spend")).select(
        "cluster", F.row_number().over(Window.orderBy(F.desc("spend"), "cluster")).alias("segment")
    )
    return scored.join(F.broadcast(order), "cluster").select(
        "customer_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int")
    )


def with_non_buyers(segments: DataFrame, customer: DataFrame) -> DataFrame:
    """Add the customers without sales as segment 0, with no recency and nothing spent."""
    ids = customer.select(F.col("id").cast("bigint").alias("customer_id")).where("customer_id IS NOT NULL").distinct()
    idle = ids.join(segments.select("customer_id"), "customer_id", "left_anti").select(
        "customer_id", F.lit(None).cast("int").alias("recency_days"), F.lit(0).cast("bigint").alias("frequency"),
        F.lit(0).cast("decimal(18,2)").alias("monetary"), F.lit(0).alias("segment"),
    )
    return segments.unionByName(idle)


# ---------------------------------------------------------------- forecasts


def category_months(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue per product category and month index (year*12 + month - 1)."""
    per_product = fact.groupBy(
        "product_id", (F.year("date") * 12 + F.month("date") - 1).alias("t")
    ).agg(F.sum("total_price").alias("revenue"))
    cats = product.select(F.col("id").alias("product_id"), F.col("category").alias("product_category"))
    return per_product.join(cats, "product_id").groupBy("product_category", "t").agg(
        F.sum("revenue").cast("double").alias("y")
    )


def trend_forecast(series: DataFrame, horizon: int = 3) -> DataFrame:
    """Least-squares linear trend per category, projected ``horizon`` months past the last month.

    A category's history runs from its first month to the last month of all;
    months without sales in between count as zero.  The months are therefore
    consecutive, and fitting needs only two sums per category.  Forecasts below
    zero are clipped to zero.
    """
    series = series.where(F.col("t").isNotNull())
    last_t = series.agg(F.max("t")).collect()[0][0]
    ago = F.col("t") - F.lit(last_t)
    fit = series.groupBy("product_category").agg(
        (F.lit(1) - F.min(ago)).alias("n"), F.sum("y").alias("sy"), F.sum(ago * F.col("y")).alias("say"),
    )
    n = F.col("n").cast("double")
    middle = (n - 1) / 2  # months from the middle of the history to its end
    slope = F.when(n > 1, 12 * (F.col("say") + middle * F.col("sy")) / (n * (n * n - 1))).otherwise(F.lit(0.0))
    fitted = fit.withColumn("slope", slope).withColumn("at_end", F.col("sy") / n + F.col("slope") * middle)
    steps = fitted.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    t = F.lit(last_t) + F.col("step")
    value = F.greatest(F.col("at_end") + F.col("slope") * F.col("step"), F.lit(0.0))
    return steps.select(
        "product_category",
        F.floor(t / 12).cast("int").alias("year"), (t % 12 + 1).cast("int").alias("month"),
        value.cast("decimal(18,2)").alias("forecast_revenue"),
        F.col("slope").alias("monthly_trend"), F.col("n").cast("bigint").alias("history_months"),
    )


# ---------------------------------------------------------------- rating expectations


def product_features(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Product attributes plus its sales (zero when unsold), one row per product."""
    sales = fact.groupBy("product_id").agg(
        F.sum(F.col("sale_quantity").cast("bigint")).alias("units"),
        F.sum("total_price").alias("revenue"), F.count(F.lit(1)).alias("sales"),
    )
    # Missing attributes count as 0 so every product is scored; none is dropped.
    def num(c: str, name: str):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(name)

    return product.select(
        F.col("id").cast("bigint").alias("product_id"),
        F.coalesce(F.col("category"), F.lit("")).alias("category"),
        F.col("rating").cast("double").alias("rating"),
        num("price", "price"), num("weight", "weight"), num("reviews", "reviews"),
        num("available_quantity", "stock"),
    ).join(sales.withColumnRenamed("product_id", "pid"), F.col("product_id") == F.col("pid"), "left").select(
        "product_id", "category", "rating", "price", "weight", "reviews", "stock",
        F.log1p(F.coalesce(F.col("units"), F.lit(0)).cast("double")).alias("log_units"),
        F.log1p(F.coalesce(F.col("revenue"), F.lit(0)).cast("double")).alias("log_revenue"),
        F.coalesce(F.col("sales"), F.lit(0)).cast("double").alias("sales"),
    )


def rating_model(features: DataFrame):
    """A fitted linear model of rating on product attributes and sales (rated products only)."""
    numeric = ["price", "weight", "reviews", "stock", "log_units", "log_revenue", "sales"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="category_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["category_idx"], outputCols=["category_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, "category_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        LinearRegression(featuresCol="features", labelCol="rating", regParam=0.01, elasticNetParam=0.0),
    ])
    return pipeline.fit(features.where(F.col("rating").isNotNull()))


def rating_outliers(fact: DataFrame, product: DataFrame, z: float = 2.0) -> DataFrame:
    """Each product's rating against the model's expectation; flag residuals beyond z RMSE."""
    feats = _stored(product_features(fact, product), "product-features", "product_id")
    model = rating_model(feats)
    scored = model.transform(feats)
    rmse = scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).collect()[0][0] or 0.0
    residual = F.col("rating") - F.col("prediction")
    return scored.select(
        "product_id", "category", F.col("rating").cast("decimal(4,2)").alias("rating"),
        F.round("prediction", 3).alias("expected_rating"), F.round(residual, 3).alias("residual"),
        (F.abs(residual) > F.lit(z * rmse)).alias("flagged"),
    )


# ---------------------------------------------------------------- jobs over a data folder


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers segmented by recency, frequency and spend; those without sales are segment 0."""
    wh = read_warehouse(spark, data_dir)
    return with_non_buyers(rfm_segments(wh["sales_fact"]), wh["customer"])


def monthly_revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Next months' revenue per product category from the monthly history."""
    wh = read_warehouse(spark, data_dir)
    return trend_forecast(category_months(wh["sales_fact"], wh["product"]), horizon)


def product_rating_from_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose rating is far from what their attributes and sales predict."""
    wh = read_warehouse(spark, data_dir)
    return rating_outliers(wh["sales_fact"], wh["product"])
