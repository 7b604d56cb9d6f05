"""Captures checked against URL lists as they stood when each page was fetched.

A list changes over time: domains are added, removed and added again.  The
dated changes become intervals in which an entry holds.  A capture is blocked
if its host, or a domain above it, was listed when it was fetched, not before
or after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: str = "url") -> Column:
    """Lower-case host of a URL, without user, port or trailing dot; NULL where there is none."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def listed_intervals(changes: DataFrame) -> DataFrame:
    """``domain, since, until``: when each domain was listed; ``until`` is NULL while it is.

    ``changes`` has ``domain``, ``changed_at`` and ``listed`` (true: added,
    false: removed).  Repeated additions and removals change nothing; of
    changes at the same time, an addition counts.  Changes with a NULL are
    left out.
    """
    known = changes.select(F.lower("domain").alias("domain"), "changed_at", "listed").dropna()
    known = known.groupBy("domain", "changed_at").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("domain").orderBy("changed_at")
    turns = known.withColumn("was", F.lag("listed", 1, False).over(order)).where("listed != was")
    return turns.withColumn("until", F.lead("changed_at").over(order)).where("listed").select(
        "domain", F.col("changed_at").alias("since"), "until"
    )


def check_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Every row of ``captures`` with ``host, blocked, entry, since``.

    Reads ``page_id``, ``url`` and ``fetched_at`` and keeps these.  ``entry``
    is the most specific domain that was listed at ``fetched_at``, and
    ``since`` when it was listed last before.  Captures without a host or a
    time are not blocked, nor is any with an empty list.  Without captures the
    result is empty.

    Hosts are looked up once each, however many captures they have.
    """
    rows = captures.select("page_id", "url", "fetched_at", url_host().alias("host"))
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    hosts = rows.where("host is not null").select("host").distinct().select("host", F.explode(above).alias("domain"))
    listed = hosts.join(listed_intervals(changes), "domain").groupBy("host").agg(
        F.collect_list(F.struct(F.length("domain").alias("depth"), "since", "until", "domain")).alias("intervals")
    )
    # The hash is a new key, so the join exchanges both sides and can split a hot host.
    listed = listed.select(F.xxhash64("host").alias("at"), F.col("host").alias("of"), "intervals")
    held = F.filter("intervals", lambda i: (i["since"] <= F.col("fetched_at")) & (i["until"].isNull() | (i["until"] > F.col("fetched_at"))))
    return (
        rows.withColumn("key", F.xxhash64("host"))
        .join(listed, (F.col("key") == F.col("at")) & (F.col("host") == F.col("of")), "left")
        .withColumn("match", F.array_max(held))
        .select(
            "page_id", "url", "fetched_at", "host", F.col("match").isNotNull().alias("blocked"),
            F.col("match.domain").alias("entry"), F.col("match.since").alias("since"),
        )
    )
