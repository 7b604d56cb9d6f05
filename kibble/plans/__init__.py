"""The jobs: staging, warehouse, marts, audits, analytics, customers, models and refresh.

Some jobs ship a DuckDB result query (a ``.sql`` file beside the job's
code) that states the same result in plain SQL over the stored tables; the
test suite compares the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def result_sql(package: str, name: str) -> str:
    """Text of the result query ``name``.sql shipped in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
