"""Reading the shop's CSV exports, however large a single file is.

Spark reads a file's lines in ranges, side by side.  A quoted field may hold line
breaks, so a line need not start a record: whether it does depends on the number of
quotes before it.  A first pass counts the quotes of every range and so tells where
each range starts, inside a quoted field or between fields.  The second pass cuts
its lines into records and parses them; only records that cross the border of two
ranges are put together afterwards.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.session import materialize
from rebuy.sources.landing import (BUSINESS_COLUMNS, CSV_HEADER_NAMES, LANDING_COLUMNS,
                                   RAW_SCHEMA, REQUIRED_RAW_COLUMNS, MissingColumnsError,
                                   bind_by_name)

# Texts that stand for a missing value, in quotes or not.
NULL_TEXTS = frozenset([
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"])

WRONG_FIELDS = "wrong_number_of_fields"
UNREADABLE = "unreadable_record"
NO_TRANSACTION = "no_transaction_id"

_BATCH_ROWS = 10_000
_PLACE = ["source_file", "ingested_at", "range_start", "line_number"]
_SCHEMA = pa.schema([("source_file", pa.string()), ("ingested_at", pa.timestamp("us")),
                     ("range_start", pa.int64()), ("line_number", pa.int64()),
                     *((c, pa.string()) for c in BUSINESS_COLUMNS), ("problem", pa.string()),
                     ("begins", pa.bool_()), ("part", pa.string())])
_SQL_SCHEMA = ("source_file string, ingested_at timestamp_ntz, range_start bigint, line_number bigint, "
               + ", ".join(f"{c} string" for c in BUSINESS_COLUMNS)
               + ", problem string, begins boolean, part string")


class Ranges(NamedTuple):
    """What the first pass learns about the files."""

    headers: dict[str, list[str | None]]  # file -> table column of every field
    inside: frozenset[tuple[str, int]]    # ranges that start inside a quoted field


def header_columns(header: str) -> list[str | None]:
    """The table column of every header field; None for columns that no table has.

    The export names two columns ``State``; the second one is ``state_1``.
    """
    columns: list[str | None] = []
    for name in next(csv.reader([header.removeprefix("﻿").rstrip("\r")]), []):
        column = CSV_HEADER_NAMES.get(name)
        if column == "state" and column in columns:
            column = "state_1"
        columns.append(column)
    return columns


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file and the start of the range that they were read in."""
    return (spark.read.option("lineSep", "\n").text(path)
            .select("value", F.col("_metadata.file_path").alias("source_file"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("ingested_at"),
                    F.col("_metadata.file_block_start").alias("range_start")))


def examine_ranges(lines: DataFrame) -> Ranges:
    """Headers of all files and the ranges that start inside a quoted field.

    Returns one small row for every range (128 MB by default) to the driver.  Raises
    ``MissingColumnsError`` if a file lacks a column that the jobs need.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    found = lines.groupBy("source_file", "range_start").agg(
        F.pmod(F.sum(quotes), F.lit(2)).alias("odd"),
        # One task reads a range from its start, so this is the file's first line.
        F.first(F.when(F.col("range_start") == 0, F.col("value"))).alias("header")).collect()
    headers, inside, within, file = {}, set(), 0, None
    for row in sorted(found, key=lambda r: (r["source_file"], r["range_start"])):
        if row["source_file"] != file:
            file, within = row["source_file"], 0
            headers[file] = header_columns(row["header"] or "")
            missing = set(REQUIRED_RAW_COLUMNS) - set(LANDING_COLUMNS) - set(headers[file])
            if missing:
                raise MissingColumnsError(f"{file} lacks the columns {sorted(missing)}")
        if within:
            inside.add((file, row["range_start"]))
        within ^= row["odd"]
    return Ranges(headers, frozenset(inside))


def parse_record(text: str, columns: list[str | None]) -> tuple:
    """Values of a record in table order, and what is wrong with it (or None)."""
    try:
        fields = next(csv.reader([text], strict=True))
    except csv.Error:
        return (*[None] * len(BUSINESS_COLUMNS), UNREADABLE)
    values = {c: None if v in NULL_TEXTS else v for c, v in zip(columns, fields) if c}
    problem = None if len(fields) == len(columns) else WRONG_FIELDS
    return (*map(values.get, BUSINESS_COLUMNS), problem)


def cut_records(lines: Iterator[tuple[str, str, object, int]], ranges: Ranges) -> Iterator[tuple]:
    """Parsed records, and the parts of records that cross a range's border.

    A part has its text in the last column, and whether a record begins with it in
    the column before.
    """
    nothing = (None,) * (len(BUSINESS_COLUMNS) + 1)
    place, number, first, held, quoted, begins = None, 0, 0, [], False, True

    def part() -> tuple:
        return (*place, first, *nothing, begins, "\n".join(held))

    for value, file, landed, start in lines:
        if place is None or (file, start) != (place[0], place[2]):
            if held:
                yield part()
            place, number, held = (file, landed, start), 0, []
            quoted = (file, start) in ranges.inside
            begins = not quoted
        number += 1
        if not held:
            if start == 0 and number == 1:
                continue  # the header
            if not quoted and value in ("", "\r"):
                continue
            first = start + number
        held.append(value)
        quoted ^= value.count('"') % 2 == 1
        if not quoted:
            if begins:
                text = "\n".join(held).removesuffix("\r")
                yield (*place, first, *parse_record(text, ranges.headers[file]), None, None)
            else:
                yield part()
            held, begins = [], True
    if held:
        yield part()


def read_csv_exports(spark: SparkSession, path: str) -> DataFrame:
    """Landed order lines from CSV exports, with a ``problem`` where one is unreadable.

    Columns are bound by each file's own header.  Blank lines between records are
    skipped and ``NULL_TEXTS`` become nulls; all other text stays as it is, line breaks
    in quoted fields included.  ``source_file`` and ``ingested_at`` are the file's path and
    modification time; ``line_number`` grows along a file (in its first range it is
    the number of the record's first line).
    """
    lines = _lines(spark, path)
    ranges = spark.sparkContext.broadcast(examine_ranges(lines))

    def batches_of(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        held = []
        for row in rows:
            held.append(row)
            if len(held) == _BATCH_ROWS:
                yield _batch(held)
                held = []
        if held:
            yield _batch(held)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        yield from batches_of(cut_records(rows, ranges.value))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        yield from batches_of(
            (*place, *parse_record(text.removesuffix("\r"), ranges.value.headers[place[0]]), None, None)
            for *place, text in rows)

    cut = materialize(lines.mapInArrow(read, _SQL_SCHEMA), "csv-records")
    # At most two parts for every range.
    along = Window.partitionBy("source_file").orderBy("range_start", "line_number")
    joined = (cut.filter("part IS NOT NULL")
              .withColumn("record", F.sum(F.col("begins").cast("int")).over(along))
              .groupBy("source_file", "record")
              .agg(F.min(F.struct(*_PLACE[1:])).alias("place"),
                   F.array_sort(F.collect_list(F.struct("range_start", "line_number", "part"))).alias("parts"))
              .select("source_file", "place.*", F.array_join("parts.part", "\n").alias("text")))
    records = cut.filter("part IS NULL").unionByName(joined.mapInArrow(parse, _SQL_SCHEMA))
    # Whole numbers may have been written with a decimal point, as in 12.0.
    numbers = {c: F.regexp_replace(c, r"\.0+$", "").try_cast("bigint") for c in
               ("transaction_id", "customer_id", "transaction_result", "quantity")}
    typed = records.withColumns(numbers)
    problem = F.coalesce("problem", F.when(F.col("transaction_id").isNull(), NO_TRANSACTION))
    return bind_by_name(typed.withColumn("problem", problem),
                        T.StructType([*RAW_SCHEMA.fields, T.StructField("problem", T.StringType())]))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)
