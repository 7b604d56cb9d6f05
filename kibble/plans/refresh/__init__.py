"""Whole jobs that publish stored tables: the warehouse, the marts, and their sinks.

Publishing follows one rule: compute and validate everything first, then
replace the targets.  Every result is materialized (checkpointed to the
shared folder) before the first target is touched, constraint checks run on
the materialized tables, and each target is then fully replaced (never
appended), parents before children.  A job stopped part-way leaves some
targets replaced and others old; rerunning it replaces them all with the same
deterministic content, so no table ever mixes rows of two runs.
"""

from __future__ import annotations

import datetime as _dt
import math
import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from kibble.plans.marts import build_marts, customer_avg_check, shared_fact_totals
from kibble.plans.warehouse import WarehouseBuild
from kibble.schemas import (
    MART_NAMES,
    MART_STORAGE_KEYS,
    SNAPSHOT_SCHEMAS,
    STAGING_SCHEMA,
    WAREHOUSE_FOREIGN_KEYS,
    WAREHOUSE_SCHEMAS,
    required_columns,
)
from kibble.session import resolve_as_of, run_independent, work_path
from kibble.sources.exports import stage_exports
from kibble.sources.tables import read_staging, read_warehouse, with_stored_position

WAREHOUSE_ORDER = ["customer_pet", "supplier", "seller", "store", "customer", "product", "sales_fact"]


class ValidationError(RuntimeError):
    """Raised when built tables break a declared constraint; nothing has been written."""


def _fail_on_violations(report: DataFrame) -> None:
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        details = ", ".join(f"{r.table_name}.{r.constraint_name}={r.violations}" for r in bad)
        raise ValidationError(f"constraint violations: {details}")


def build_warehouse_tables(
    raw: DataFrame, earlier: Mapping[str, DataFrame] | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Build and materialize the seven warehouse tables and the quarantine from raw rows.

    ``raw`` has a ``row_number``, or comes straight from a file read, whose
    stored order then numbers the quarantine.  With an ``earlier`` warehouse
    the tables hold the rows to add to it.
    """
    build = WarehouseBuild.from_raw(raw if "row_number" in raw.columns else with_stored_position(raw), earlier)
    try:
        rejected, _ = run_independent([lambda: build.rejected().checkpoint(eager=True), build.build_all])
        tables = {name: build.dimension(name) for name in WAREHOUSE_ORDER[:-1]}
        tables["sales_fact"] = build.fact()
        return tables, rejected
    finally:
        build.release()


def read_published_warehouse(spark: SparkSession, target_dir: str) -> dict[str, DataFrame]:
    """The seven tables a ``publish_warehouse`` run stored under ``target_dir``, by short name."""
    return {name: spark.read.parquet(f"{target_dir.rstrip('/')}/{name}") for name in WAREHOUSE_ORDER}


def materialized_marts(wh: Mapping[str, DataFrame], day: _dt.date) -> dict[str, DataFrame]:
    """All nineteen marts for one run date, each checkpointed.

    The fact is scanned once: per-product, per-customer, per-store and
    per-month totals come from one grouping-sets aggregation that is kept
    while the marts are built.
    """
    totals, kept = shared_fact_totals(wh["sales_fact"])
    try:
        plans = build_marts(wh, day, totals)
        built = run_independent([lambda df=plans[n]: df.checkpoint(eager=True) for n in MART_NAMES])
        return dict(zip(MART_NAMES, built, strict=True))
    finally:
        kept.unpersist()


# ---------------------------------------------------------------- jobs over a data folder


__all__ = [
    "ValidationError", "build_warehouse_tables",
     "materialized_marts",
    "read_published_warehouse",
    
]
