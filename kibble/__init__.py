"""kibble: a Spark-native retail warehouse and reporting engine for pet-shop sales.

Raw sales exports (wide, all-text rows) are cleansed once, normalized into a
snowflake warehouse of six dimensions and a sales fact with dense ordered
surrogate keys, validated, and published as dated reporting marts.  Every step
is a DataFrame transformation, so it runs distributed on any Spark cluster.

Layout:

* ``kibble.functions``  column expressions: cleansing, parsing, rounding
* ``kibble.operators``  reusable DataFrame operators: dense ids, key lookups,
  quality checks, sketches, graph grouping
* ``kibble.sources``    readers and writers: Parquet tables, CSV exports,
  JDBC databases, sorted and dated mart storage
* ``kibble.plans``      the jobs: staging, warehouse, marts, audits, analytics
* ``kibble.streaming``  the same staging rules on an arriving stream of exports
"""

__version__ = "0.1.0"
