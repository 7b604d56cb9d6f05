"""Streaming jobs: results equal the batch result, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kibble.plans import staging
from kibble.streaming import staging_stream as ss
from kibble.sources.tables import read_staging, with_stored_position

PKG = "kibble.streaming"


def _split_into_files(spark, data_dir, folder, files):
    """Raw rows split in stored order into consecutive Parquet files (part-00000, ...).

    Modification times increase with the file name, as for exports that arrive one after another.
    """
    import os
    import time

    raw = with_stored_position(read_staging(spark, data_dir))
    raw.repartitionByRange(files, "row_number").sortWithinPartitions("row_number").drop("row_number") \
        .write.mode("overwrite").parquet(folder)
    base = time.time() - 1000
    for i, name in enumerate(sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))):
        os.utime(os.path.join(folder, name), (base + i, base + i))


def test_restart_from_checkpoint_keeps_every_row_once(spark, data_root, scratch):
    d = f"{data_root}/odd"
    src = f"{scratch}/src"
    _split_into_files(spark, d, src, 6)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    keys, aggs = ss.daily_revenue_aggregates()
    # First run sees only the first files, as if the job stopped; the second resumes from the checkpoint.
    import os
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    first = f"{scratch}/arriving"
    os.makedirs(first)
    for f in files[:3]:
        os.link(os.path.join(src, f), os.path.join(first, f))
    ss.cleanse_stream(ss.read_raw_stream(spark, first, "*.parquet"), f"{out}/clean", f"{ckpt}/clean")
    ss.aggregate_stream(ss.read_raw_stream(spark, first, "*.parquet"), keys, aggs, f"{out}/daily", f"{ckpt}/daily")
    for f in files[3:]:
        os.link(os.path.join(src, f), os.path.join(first, f))
    ss.cleanse_stream(ss.read_raw_stream(spark, first, "*.parquet"), f"{out}/clean", f"{ckpt}/clean")
    ss.aggregate_stream(ss.read_raw_stream(spark, first, "*.parquet"), keys, aggs, f"{out}/daily", f"{ckpt}/daily")

    batch_valid = staging.valid_rows(read_staging(spark, d))
    streamed = ss.read_valid(spark, f"{out}/clean")
    assert streamed.count() == batch_valid.count()
    assert streamed.exceptAll(batch_valid).count() == 0 and batch_valid.exceptAll(streamed).count() == 0
    quarantined = ss.read_quarantine(spark, f"{out}/clean")
    expected_q = staging.quarantine_bad_rows(spark, d)
    assert quarantined.exceptAll(expected_q).count() == 0 and expected_q.exceptAll(quarantined).count() == 0

    daily = ss.read_latest(spark, f"{out}/daily", ["sale_date"])
    want = batch_valid.groupBy("sale_date").agg(F.sum("sale_total_price").alias("r"), F.count(F.lit(1)).alias("n"))
    got = daily.select("sale_date", F.col("revenue").alias("r"), F.col("sales").alias("n"))
    assert got.exceptAll(want.select("sale_date", F.col("r").cast("decimal(38,2)"), "n")).count() == 0
    assert got.count() == want.count()


def test_late_rows_across_blocks_match_one_block(spark):
    """Rows made up for the test: the blocked running maximum equals the single-window one."""
    import datetime as dt

    rows = [(i + 1, dt.date(2021, 1, 1) + dt.timedelta(days=(i * 37) % 400)) for i in range(500)]
    df = spark.createDataFrame(rows, "row_number long, sale_date date")
    small = ss.late_rows(df, 30, block=7).collect()
    whole = ss.late_rows(df, 30, block=10_000).collect()
    assert sorted(map(tuple, small)) == sorted(map(tuple, whole)) and len(small) > 0


def test_late_rows_across_batches_match_brute_force(spark, data_root, scratch):
    """Six files arrive one per micro-batch; the running maximum carries across batches."""
    d = f"{data_root}/odd"
    src = f"{scratch}/files"
    _split_into_files(spark, d, src, 6)
    ss.late_rows_stream(ss.read_raw_stream(spark, src, "*.parquet"), f"{scratch}/out", f"{scratch}/ckpt", 30)
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/out/late").select("row_number", "sale_date", "lag_days").collect()))

    rows = with_stored_position(read_staging(spark, d)).select(
        "row_number", staging.cleansed("sale_date").alias("sale_date"),
        staging.required_present().alias("ok"),
    ).orderBy("row_number").collect()
    want, best = [], None
    for r in rows:
        if not r.ok:
            continue
        if best is not None and (best - r.sale_date).days > 30:
            want.append((r.row_number, r.sale_date, (best - r.sale_date).days))
        best = r.sale_date if best is None else max(best, r.sale_date)
    assert got == want and len(want) > 0


def test_stream_reads_a_table_of_part_files(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/sale_rows.parquet")
    raw.repartition(5).write.parquet(f"{scratch}/sale_rows.parquet")
    whole = staging.valid_rows(read_staging(spark, sf001)).count()
    assert ss.stream_staging_cleanse(spark, scratch).count() == whole == ss.stream_staging_cleanse(spark, sf001).count()
