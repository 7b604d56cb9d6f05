"""A warehouse kept current while raw sales stream in.

Every micro-batch adds to the stored warehouse what it lacks: the attribute
tuples that no dimension has yet, with ids from the highest stored one on, and
one sale per valid row.  Rejected rows join the quarantine.  All of it appears
at once, when the batch publishes its set of tables, and a batch that was
published before a stop is recognised and not added again.

A sale is stored with its place, which is its file and its row there.  Places
don't depend on how the stream is cut into batches, so neither do the sale ids
made from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.plans.warehouse import DIMENSIONS, WarehouseBuild
from kibble.schemas import STAGING_COLUMNS
from kibble.session import run_independent, work_path
from kibble.sources.published import PublishedSet
from kibble.streaming.staging_stream import BATCH_BYTES, file_offsets, read_raw_stream, run_available

#: A dimension in more folders than this is stored anew in one, so that looking up ids stays quick.
MOST_FOLDERS = 32


def load_warehouse_stream(stream: DataFrame, root: str) -> None:
    """Add all raw rows that have arrived to the warehouse published under ``root``.

    ``stream`` comes from ``read_raw_stream``.  The published tables are the six
    dimensions, ``sales_fact`` and ``quarantine`` (both with ``_file`` and
    ``_row_in_file``), and ``files``, the row counts of the files read.  The
    progress of the stream is stored beside them.
    """
    spark = stream.sparkSession
    published = PublishedSet(spark, root)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        folders = published.folders()
        if any(f"/batch-{batch_id}/" in folder for folder in folders.get("files", [])):
            return
        build = WarehouseBuild.from_raw(
            batch.select(*STAGING_COLUMNS, "_file", "_row_in_file"), published.tables() if folders else None)
        run = f"{published.new_run()}/batch-{batch_id}"
        try:
            sales = build.keyed_sales()
            added = {name: build.dimension(name) for name in DIMENSIONS} | {
                "sales_fact": sales, "quarantine": build.rejected(),
                "files": spark.read.parquet(build.stored).groupBy("_file").agg(F.count(F.lit(1)).alias("rows")),
            }
            run_independent([lambda n=name, t=table: t.write.parquet(f"{run}/{n}") for name, table in added.items()])
        finally:
            build.release()

        def listed(name: str) -> list[str]:
            grown = [*folders.get(name, []), f"{run}/{name}"]
            if len(grown) <= MOST_FOLDERS or name in ("sales_fact", "quarantine"):
                return grown
            spark.read.parquet(*grown).write.parquet(f"{run}/whole/{name}")
            return [f"{run}/whole/{name}"]

        published.publish({name: listed(name) for name in added})

    run_available(stream.writeStream.foreachBatch(add_batch), f"{root.rstrip('/')}/progress")


def with_sale_ids(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Replace the place of stored rows by ``id``, their position among all raw rows.

    Files count in the order of their names.  As long as new files sort after
    the older ones, an id never changes.
    """
    # One row per input file.
    return rows.join(F.broadcast(file_offsets(files)), "_file").select(
        (F.col("_offset") + F.col("_row_in_file") + 1).cast("long").alias("id"),
        *[c for c in rows.columns if c not in ("_file", "_row_in_file")])


def described_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every sale of the warehouse under ``root`` with its keys, and names and addresses found through them."""
    wh = PublishedSet(spark, root).tables()
    customers = wh["customer"].join(
        wh["customer_pet"].select(F.col("id").alias("customer_pet_id"), F.col("name").alias("pet_name")), "customer_pet_id")
    products = wh["product"].join(
        wh["supplier"].select(F.col("id").alias("supplier_id"), F.col("email").alias("supplier_email")), "supplier_id")
    sales = with_sale_ids(wh["sales_fact"], wh["files"])
    for side in (
        customers.select(F.col("id").alias("customer_id"), F.col("email").alias("customer_email"), "pet_name"),
        wh["seller"].select(F.col("id").alias("seller_id"), F.col("email").alias("seller_email")),
        wh["store"].select(F.col("id").alias("store_id"), F.col("email").alias("store_email")),
        products.select(
            F.col("id").alias("product_id"), F.col("name").alias("product_name"), F.col("rating").alias("product_rating"), "supplier_email"),
    ):
        sales = sales.join(side, side.columns[0])
    return sales.select(
        "id", "customer_id", "seller_id", "store_id", "product_id", "date", "sale_quantity", "total_price", "customer_email",
        "pet_name", "seller_email", "store_email", "product_name", "product_rating", "supplier_email")


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's raw sale rows into a warehouse; its sales, described through their keys."""
    root = work_path(spark, "streamed-warehouse")
    # As a pattern, the path may name one file or a folder of part files.
    stream = read_raw_stream(spark, f"{data_dir.rstrip('/')}/sale_rows.parque[t]", max_bytes_per_trigger=BATCH_BYTES)
    load_warehouse_stream(stream, root)
    return described_sales(spark, root)
