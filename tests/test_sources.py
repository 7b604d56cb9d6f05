"""Large export files and unevenly spread database ids, read by many tasks."""

from __future__ import annotations

import glob
import random
import uuid

import pytest
from pyspark.sql import types as T
from kibble.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from kibble.sources.exports import read_exports, read_large_exports, write_consecutive_exports, write_exports


@pytest.fixture()
def small_blocks(spark):
    """Text files are split every few kilobytes."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_large_files_are_split_at_record_ends(spark, scratch, small_blocks):
    """Made-up rows with quoted line breaks, some longer than several blocks."""
    rng = random.Random(3)
    parts = ['"', "\n", ",", "text", "é", " ", '""', "\n\n", "漢", "'"]
    rows = []
    for i in range(400):
        row = [None if rng.random() < 0.2 else "".join(rng.choices(parts, k=rng.choice([0, 1, 6]))) for _ in STAGING_COLUMNS]
        row[0] = str(i)
        if i % 90 == 5:
            row[7] = 'long "text"\n, of lines\n' * 700
        rows.append(tuple(row))
    df = spark.createDataFrame(rows, STAGING_SCHEMA)
    write_exports(df.coalesce(2), f"{scratch}/csv")
    got = read_large_exports(spark, f"{scratch}/csv")
    assert got.columns == STAGING_COLUMNS and sorted(map(str, got.collect())) == sorted(map(str, df.collect()))
    assert got.exceptAll(read_exports(spark, f"{scratch}/csv")).count() == 0
    text = spark.read.option("lineSep", "\n").text(f"{scratch}/csv")
    assert text.rdd.getNumPartitions() > 20


def test_malformed_large_file_stops_the_load(spark, scratch, small_blocks):
    with open(f"{scratch}/bad.csv", "w") as file:
        file.write(",".join(STAGING_COLUMNS) + "\n" + '"unterminated,' + ",".join(["x"] * 49) + "\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_large_exports(spark, f"{scratch}/bad.csv").collect()


def test_consecutive_files_hold_the_rows_in_order(spark, scratch, small_blocks):
    """Made-up rows with quotes, line breaks, empty text and nulls."""
    values = ["a", "", None, 'say "x"', "two\nlines", " b, ", "é"]
    rows = [(i + 1, *(str(i) if c == 0 else values[(i + c) % 7] for c in range(50))) for i in range(95)]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("at", T.LongType()), *STAGING_SCHEMA.fields]))
    write_consecutive_exports(df.repartition(5), "at", f"{scratch}/csv", 10)
    files = sorted(glob.glob(f"{scratch}/csv/part-*"))
    assert len(files) == 10
    for read in (read_exports, read_large_exports):
        got = [sorted(read(spark, file).collect(), key=lambda r: int(r[0])) for file in files]
        assert [tuple(r) for file in got for r in file] == [r[1:] for r in rows]
        assert {len(file) for file in got} == {9, 10}
    assert [r[0] for r in read_exports(spark, files[3]).collect()] == [str(i) for i in range(29, 38)]
