"""Column-level reshaping operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select, reorder and rename columns in one projection: ``{source: target}`` in output order."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def renamed(pairs: Sequence[tuple[str, str]]) -> list[Column]:
    """The column expressions of ``project_rename`` for use inside a larger select."""
    return [F.col(src).alias(dst) for src, dst in pairs]


def literal_tag(df: DataFrame, name: str, value) -> DataFrame:
    """Label every row of ``df`` with a constant column."""
    return df.withColumn(name, F.lit(value))
