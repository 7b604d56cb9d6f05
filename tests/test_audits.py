"""Audits against DuckDB, and checks that catch made-up violations."""

from __future__ import annotations


import pytest
from kibble.plans import audits

PKG = "kibble.plans.audits"


def test_sale_numbering_is_stable(spark, sf001):
    """Same sequence for every sale whatever the input partitioning, and on every computation."""
    from kibble.sources.tables import read_warehouse

    fact = read_warehouse(spark, sf001)["sales_fact"]
    first = audits.sale_sequence(fact)
    once = {r.id: r.seq for r in first.collect()}
    again = {r.id: r.seq for r in first.collect()}
    other = {r.id: r.seq for r in audits.sale_sequence(fact.repartition(7, "customer_id")).collect()}
    assert once == again == other
    assert sorted(once.values()) == list(range(1, len(once) + 1))
