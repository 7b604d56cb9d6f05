"""The command line runs named queries and the publishing jobs on the current session."""

from __future__ import annotations

import pytest

from kibble.__main__ import main


def test_query_command_prints_rows(spark, sf0001, capsys):
    # --ui leaves the already running test session (web UI off) untouched.
    main(["--ui", "query", "dm_sales_yearly_trend", "--data", sf0001, "--show", "2"])
    out = capsys.readouterr().out
    assert "total_revenue" in out and "as_of_date" in out


def test_unknown_query_is_refused(spark, sf0001):
    with pytest.raises(SystemExit):
        main(["--ui", "query", "no_such_query", "--data", sf0001])


def test_warehouse_and_marts_commands(spark, sf0001, scratch, capsys):
    main(["--ui", "warehouse", "--exports", f"{sf0001}/sale_rows.parquet", "--target", f"{scratch}/wh"])
    main(["--ui", "marts", "--warehouse", f"{scratch}/wh", "--target", f"{scratch}/marts", "--as-of", "2024-12-31"])
    out = capsys.readouterr().out
    assert "sales_fact" in out and "dm_top10_products" in out
