"""Personal data erased from the stored warehouse and marts, while sales and totals stay."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.plans.customers import resolve_identities
from kibble.plans.refresh import publish_marts
from kibble.sources.storage import full_refresh

#: What a covered row holds afterwards; the other columns, country among them, stay for the totals.
ERASED_VALUES = {"first_name": "", "last_name": "", "email": "", "age": 0, "postal_code": None, "customer_pet_id": None}


def erase_persons(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """``customers`` without the personal data of everyone named by ``requests`` (a ``customer_id`` each).

    A request covers the whole person: all rows that identity resolution puts
    in the same group, judged before anything is erased.  ``erased`` marks them.
    """
    persons = resolve_identities(customers)
    asked = persons.join(requests.select("customer_id").distinct(), "customer_id").select("person_id").distinct()
    covered = persons.join(asked, "person_id").select(F.col("customer_id").alias("covered_id"))
    marked = customers.join(covered, F.col("id") == F.col("covered_id"), "left").withColumn("erased", F.col("covered_id").isNotNull())
    return marked.select(*[
        F.when(F.col("erased"), F.lit(ERASED_VALUES[c]).cast(customers.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in ERASED_VALUES else F.col(c) for c in customers.columns
    ], "erased")


def erase_stored(
    spark: SparkSession, wh: Mapping[str, DataFrame], customer_path: str, marts_dir: str, requests: DataFrame,
    as_of: _dt.date | str | None = None,
) -> DataFrame:
    """Replace the stored customer table at ``customer_path`` and the marts that were built from it.

    ``wh`` has the other warehouse tables.  Overwriting deletes the files that
    hold the old values.  A stopped run can start again with the same requests,
    as ids never change.  Returns the stored customer table.
    """
    stored = spark.read.parquet(customer_path)
    known = [c for c in stored.columns if c != "erased"]
    # Only the erased version is kept elsewhere while the table is replaced.
    full_refresh(erase_persons(stored.select(known), requests).checkpoint(), customer_path)
    customers = spark.read.parquet(customer_path)
    publish_marts(spark, {**wh, "customer": customers.select(known)}, marts_dir, as_of)
    return customers
