"""Raw sales exports: CSV files with a header, loaded into the all-text staging table.

The files follow the common database CSV dialect: an unquoted empty field is
NULL, ``""`` is the empty string, and fields holding commas, quotes or line
breaks are quoted with doubled quotes.  The fixed 50-column text schema is
applied by position (no inference), headers are skipped, and any malformed
record stops the load.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.schemas import STAGING_SCHEMA

log = logging.getLogger(__name__)

# A null marker that never occurs in data, so only an unquoted empty field reads as NULL
# while a quoted "" reads as the empty string.
_NEVER = "\u0001"
_DIALECT = {
    "quote": '"', "escape": '"', "nullValue": _NEVER, "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "mode": "FAILFAST",
}


def read_exports(
    spark: SparkSession, paths: list[str] | str, multiline: bool = True, schema=STAGING_SCHEMA
) -> DataFrame:
    """Rows of all export files as one DataFrame of text columns.

    ``multiline`` allows quoted line breaks; it makes each file one task, so
    exports should arrive as many files, or be read by ``read_large_exports``.
    Turn it off for exports known to hold no line breaks to let Spark split large files.
    """
    return spark.read.schema(schema).options(header=True, enforceSchema=True, multiLine=multiline, encoding="UTF-8", **_DIALECT).csv(paths)


def read_large_exports(spark: SparkSession, paths: list[str] | str, schema=STAGING_SCHEMA) -> DataFrame:
    """The same rows as ``read_exports`` gives, with large files read by many tasks.

    Spark splits text files at line breaks, some of which may be quoted.  A
    record ends at a line break after an even number of quotes, so the quotes of
    the blocks before it tell whether a block begins inside a record.  Counting
    them takes one pass over the files; the second puts records together.  Only
    records that reach over the end of a block are joined by a shuffle.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes.cast("long")).alias("quotes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of a file (128 MB by default), so the table is small enough to be broadcast at any size of input.
    inside = blocks.select(
        F.col("file").alias("of"), F.col("block").alias("at"), (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    marked = lines.join(F.broadcast(inside), (F.col("file") == F.col("of")) & (F.col("block") == F.col("at"))).select("file", "block", "inside", "value")
    pieces = marked.mapInArrow(_records, "file string, block long, part int, value string").where("part >= 0")

    # The last piece of a block goes on with the first pieces of the blocks after it, up to the next that ends a record.
    cut = pieces.where("part > 0")
    order = Window.partitionBy("file").orderBy("block", "part")
    joined = cut.withColumn("record", F.sum(F.when(F.col("part") == _LAST, 1).otherwise(0)).over(order)).groupBy("file", "record").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "part", "value"))), lambda x: x["value"]), "\n").alias("value"))
    records = pieces.where("part = 0").select("value").unionByName(joined.select("value"))
    options = {k: str(v) for k, v in _DIALECT.items()}
    row = F.from_csv(F.regexp_replace("value", r"\r\z", ""), schema.simpleString()[len("struct<"):-1].replace(":", " "), options)
    return records.where(F.col("value") != "").select(row.alias("row")).select("row.*")


#: Pieces of text that a block of a file gives: whole records, the end of one begun before, and the beginning of one that goes on.
_WHOLE, _FIRST, _LAST = 0, 1, 2


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records and cut pieces from the lines of blocks, without the header of each file."""
    at, held, part, odd = None, [], _WHOLE, False

    def piece(ended: bool) -> tuple:
        # A piece that doesn't end its record and had none before it begins one.
        kind = part if ended or part == _FIRST else _LAST
        return (*at, kind, "\n".join(held))

    for batch in batches:
        out = []
        for file, block, inside, value in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (file, block) != at:
                if held:
                    out.append(piece(False))
                at, held, odd, header = (file, block), [], inside, block == 0
                part = _FIRST if inside else _WHOLE
            held.append(value)
            odd ^= value.count('"') % 2 == 1
            if not odd:
                if not header:
                    out.append(piece(True))
                held, part, header = [], _WHOLE, False
        yield _pieces(out)
    if held:
        yield _pieces([piece(False)])


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int32(), pa.string()]
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=["file", "block", "part", "value"])


_WRITTEN = {
    "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_exports(df: DataFrame, path: str) -> None:
    """Write rows as export CSV files in the same dialect (one file per partition)."""
    df.write.mode("overwrite").options(header=True, encoding="UTF-8", **_WRITTEN).csv(path)


def write_consecutive_exports(df: DataFrame, position: str, path: str, files: int) -> None:
    """Write rows as ``files`` export CSV files of equal row counts, in the order of ``position`` (1 to the row count).

    One task writes each file, however large.  So rows are turned into lines of
    text first, which are about half as large to move as rows of many columns.
    """
    columns = [c for c in df.columns if c != position]
    rows = max(df.count(), 1)
    file = F.floor((F.col(position) - 1) * files / F.lit(rows)).cast("int")
    line = F.to_csv(F.struct(*columns), {k: str(v).lower() if isinstance(v, bool) else v for k, v in _WRITTEN.items()})
    lines = df.select(file.alias("file"), F.col(position).alias("at"), line.alias("value"))
    headers = df.sparkSession.range(files).select(F.col("id").cast("int").alias("file"), F.lit(0).alias("at"), F.lit(",".join(columns)).alias("value"))
    lines.unionByName(headers).repartitionById(files, "file").sortWithinPartitions("at").select("value").write.mode("overwrite").text(path)


def stage_exports(
    spark: SparkSession, paths: list[str] | str, target: str, multiline: bool = True, large_files: bool = False
) -> int:
    """Load all export files into one Parquet staging table at ``target``; return its stored row count.

    With ``large_files`` every file is read by many tasks (see ``read_large_exports``).

    The count is read back from the stored table and logged.
    """
    rows = read_large_exports(spark, paths) if large_files else read_exports(spark, paths, multiline)
    rows.write.mode("overwrite").parquet(target)
    rows = spark.read.schema(STAGING_SCHEMA).parquet(target).count()
    log.info("staged %d export rows into %s", rows, target)
    return rows
