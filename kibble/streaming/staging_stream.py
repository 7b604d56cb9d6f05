"""Streaming jobs over raw export rows: cleansing, running aggregates and late rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.plans.staging import cleansed, failed_columns, required_present
from kibble.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from kibble.session import run_independent, work_path

# Rows per block when numbering a stream's running maximum; one block is one sorted task.
LATE_ROW_BLOCK = 1_000_000
# Most bytes of export files that one micro-batch of a job over a data folder takes.
BATCH_BYTES = 64 * 2**30
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_raw_stream(
    spark: SparkSession, folder: str, file_glob: str = "*", max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Raw export rows arriving as Parquet files in ``folder``, with file name and row index.

    A micro-batch takes all files that have arrived, or at most as many files
    or bytes as one of the two limits says (but at least one file).
    """
    reader = spark.readStream.schema(STAGING_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    stream = reader.parquet(folder)
    return stream.select(
        *STAGING_COLUMNS,
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row_in_file"),
    )


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def run_available(query_writer, checkpoint: str) -> None:
    """Process everything that has arrived since the checkpoint, then stop."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def file_offsets(files: DataFrame) -> DataFrame:
    """``_file, _offset``: the rows of all files whose names sort before each file.

    ``files`` has the ``rows`` of each ``_file``, once or in parts; the result has one row per file.
    """
    counts = files.groupBy("_file").agg(F.sum("rows").alias("rows"))
    return counts.select("_file", (F.sum("rows").over(Window.orderBy("_file")) - F.col("rows")).alias("_offset"))


# ---------------------------------------------------------------- cleansing


def cleanse_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Split arriving raw rows into valid cleansed rows and quarantined raw rows.

    Writes ``valid/``, ``rejected/`` and ``files/`` (row counts per input file,
    used to number quarantined rows in stored order) under ``out_dir``.
    """
    root = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds three outputs; keep it so the source is read once.
        # A lost executor's part is read again from the batch's own files.
        kept = batch.withColumn("_ok", required_present()).persist(StorageLevel.MEMORY_AND_DISK)
        run_independent([
            lambda: kept.where("_ok").select(*[cleansed(c).alias(c) for c in STAGING_COLUMNS])
            .write.mode("overwrite").parquet(_batch_path(f"{root}/valid", batch_id)),
            lambda: kept.where(~F.col("_ok")).select(
                *STAGING_COLUMNS, failed_columns().alias("failed_columns"), "_file", "_row_in_file"
            ).write.mode("overwrite").parquet(_batch_path(f"{root}/rejected", batch_id)),
            lambda: kept.groupBy("_file").agg(F.count(F.lit(1)).alias("rows"))
            .write.mode("overwrite").parquet(_batch_path(f"{root}/files", batch_id)),
        ])
        kept.unpersist()

    run_available(stream.writeStream.foreachBatch(write_batch), checkpoint)


def read_valid(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/valid").select(*STAGING_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quarantined raw rows numbered by their position in the stream's files (name order)."""
    root = out_dir.rstrip("/")
    offsets = file_offsets(spark.read.parquet(f"{root}/files"))
    rejected = spark.read.parquet(f"{root}/rejected")
    return rejected.join(F.broadcast(offsets), "_file").select(
        *STAGING_COLUMNS, "failed_columns",
        (F.col("_offset") + F.col("_row_in_file") + 1).cast("bigint").alias("row_number"),
    )


# ---------------------------------------------------------------- running aggregates


def aggregate_stream(
    stream: DataFrame,
    keys: list[Column],
    aggregates: list[Column],
    out_dir: str,
    checkpoint: str,
) -> None:
    """Keep keyed aggregates of valid cleansed rows in streaming state.

    Each micro-batch writes only the keys it changed (update mode).  No
    watermark is set: late rows still count in their own key, so state holds
    one row per key ever seen.  It is kept on the executors' disks (RocksDB),
    not in their memory.
    """
    valid = stream.where(required_present()).select(*[cleansed(c).alias(c) for c in STAGING_COLUMNS])
    updates = valid.groupBy(*keys).agg(*aggregates)
    root = out_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(root, batch_id))

    conf, name = stream.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(name)
    conf.set(name, ROCKSDB_STATE)
    try:
        run_available(updates.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    finally:
        conf.set(name, before)


def read_latest(spark: SparkSession, out_dir: str, key_names: list[str]) -> DataFrame:
    """Current aggregates: for each key, the row emitted by the latest batch.

    ``max_by`` aggregates map-side, so a key updated by many batches is never
    sorted or gathered as a group.
    """
    emitted = spark.read.parquet(out_dir)
    values = [c for c in emitted.columns if c not in key_names and c != "batch_id"]
    latest = emitted.groupBy(*key_names).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*key_names, *[F.col(f"_v.{c}").alias(c) for c in values])


def daily_revenue_aggregates() -> tuple[list[Column], list[Column]]:
    return [F.col("sale_date")], [
        F.sum("sale_total_price").cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("sales"),
        F.sum(F.col("sale_quantity").cast("bigint")).cast("bigint").alias("units"),
    ]


def customer_activity_aggregates() -> tuple[list[Column], list[Column]]:
    return [F.col("customer_email")], [
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).cast("bigint").alias("sales"),
        F.sum("sale_total_price").cast("decimal(38,2)").alias("spent"),
    ]


# ---------------------------------------------------------------- late rows


def late_rows(
    rows: DataFrame,
    threshold_days: int = 30,
    prior_max: Column | None = None,
    block: int = LATE_ROW_BLOCK,
) -> DataFrame:
    """Rows dated more than ``threshold_days`` before the latest date of earlier rows.

    ``rows`` holds ``row_number`` (stored order) and ``sale_date``.  The
    running maximum is computed without a global sort: rows are cut into
    blocks of consecutive positions; each block's own maximum feeds a prefix
    maximum over blocks (one row per block), and rows inside a block see a
    window over that block only.  ``prior_max`` carries the maximum of rows
    before this input (an earlier stream batch).
    """
    blocked = rows.withColumn("_blk", F.floor((F.col("row_number") - 1) / F.lit(block)))
    per_block = blocked.groupBy("_blk").agg(F.max("sale_date").alias("_bmax"))
    before_block = per_block.select(
        "_blk",
        F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"),
    )
    inside = Window.partitionBy("_blk").orderBy("row_number").rowsBetween(Window.unboundedPreceding, -1)
    seen = blocked.join(F.broadcast(before_block), "_blk").withColumn(
        "_seen", F.greatest(F.col("_prev"), F.max("sale_date").over(inside), *([prior_max] if prior_max is not None else []))
    )
    lag = F.datediff(F.col("_seen"), F.col("sale_date"))
    return seen.where(lag > threshold_days).select(
        F.col("row_number").cast("bigint"), "sale_date", lag.cast("int").alias("lag_days")
    )


def late_rows_stream(
    stream: DataFrame, out_dir: str, checkpoint: str, threshold_days: int = 30
) -> None:
    """Flag late rows batch by batch, carrying the running maximum date and file offsets.

    Rows are numbered in arrival order: batch by batch (the file source takes
    files oldest first), by file name within a batch, then by row.  Each batch
    stores its files' row counts and its maximum valid date, which later
    batches read, so only two small tables cross batch boundaries.
    """
    root = out_dir.rstrip("/")
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # What earlier batches leave behind: their row count and their latest valid date.
        earlier_rows, prior = 0, None
        earlier_files = _earlier(spark, f"{root}/files", batch_id)
        if earlier_files is not None:
            earlier_rows = earlier_files.agg(F.sum("rows")).collect()[0][0] or 0
        earlier_state = _earlier(spark, f"{root}/state", batch_id)
        if earlier_state is not None:
            prior = earlier_state.agg(F.max("max_date")).collect()[0][0]

        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        counts = batch.groupBy("_file").agg(F.count(F.lit(1)).alias("rows"))
        counts.write.mode("overwrite").parquet(_batch_path(f"{root}/files", batch_id))
        offsets = spark.read.parquet(_batch_path(f"{root}/files", batch_id)).select(
            "_file",
            (F.sum("rows").over(Window.orderBy("_file")) - F.col("rows") + F.lit(earlier_rows)).alias("_offset"),
        )
        numbered = batch.join(F.broadcast(offsets), "_file").select(
            (F.col("_offset") + F.col("_row_in_file") + 1).alias("row_number"),
            cleansed("sale_date").alias("sale_date"),
            required_present().alias("_valid"),
        ).where("_valid").drop("_valid")
        prior_col = F.lit(prior).cast("date") if prior is not None else None
        late_rows(numbered, threshold_days, prior_col).write.mode("overwrite").parquet(
            _batch_path(f"{root}/late", batch_id)
        )
        numbered.agg(F.max("sale_date").alias("max_date")).write.mode("overwrite").parquet(
            _batch_path(f"{root}/state", batch_id)
        )
        batch.unpersist()

    run_available(stream.writeStream.foreachBatch(write_batch), checkpoint)


def _earlier(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (None when there are none yet)."""
    if batch_id == 0:
        return None
    try:
        return spark.read.parquet(root).where(F.col("batch_id") < batch_id)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


# ---------------------------------------------------------------- jobs over a data folder


def _stream_of(spark: SparkSession, data_dir: str, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
    # As a pattern, the path may name one file or a folder of part files.
    return read_raw_stream(spark, f"{data_dir.rstrip('/')}/sale_rows.parque[t]", max_bytes_per_trigger=batch_bytes)


def _run_job(spark: SparkSession, label: str, job: Callable[[str, str], None]) -> str:
    out = work_path(spark, label)
    job(f"{out}/out", f"{out}/checkpoint")
    return f"{out}/out"


def stream_staging_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's raw sale rows through cleansing; the valid rows stored."""
    out = _run_job(spark, "stream-cleanse",
                   lambda o, c: cleanse_stream(_stream_of(spark, data_dir), o, c))
    return read_valid(spark, out)


def stream_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the folder's raw sale rows through cleansing; the quarantined rows stored."""
    out = _run_job(spark, "stream-quarantine",
                   lambda o, c: cleanse_stream(_stream_of(spark, data_dir), o, c))
    return read_quarantine(spark, out)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, sale count and units kept current over the raw sale stream."""
    keys, aggs = daily_revenue_aggregates()
    out = _run_job(spark, "stream-daily",
                   lambda o, c: aggregate_stream(_stream_of(spark, data_dir), keys, aggs, o, c))
    return read_latest(spark, out, ["sale_date"]).select("sale_date", "revenue", "sales", "units")


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sale, sales and spend per customer email over the raw sale stream."""
    keys, aggs = customer_activity_aggregates()
    out = _run_job(spark, "stream-customers",
                   lambda o, c: aggregate_stream(_stream_of(spark, data_dir), keys, aggs, o, c))
    return read_latest(spark, out, ["customer_email"]).select(
        "customer_email", "first_sale_date", "last_sale_date", "sales", "spent"
    )


def stream_late_rows(spark: SparkSession, data_dir: str, threshold_days: int = 30) -> DataFrame:
    """Raw sales dated long before sales stored earlier in the stream.

    One batch takes the whole table, since the part files of a table don't arrive in stored order.
    """
    out = _run_job(spark, "stream-late",
                   lambda o, c: late_rows_stream(_stream_of(spark, data_dir, None), o, c, threshold_days))
    return spark.read.parquet(f"{out}/late").select("row_number", "sale_date", "lag_days")
