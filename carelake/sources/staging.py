"""Reading, staging and publishing tables.

Staging keeps every extract column as text, bound by position to its layout. Tables are
published as versions (see `storage`): a rerun replaces what readers see, it never appends a
second copy and never deletes the earlier version.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.sql.types import StringType, StructField, StructType

from carelake.sources.layouts import CORE_TABLES, LAYOUTS, MAX, layout_schema, widened
from carelake.sources.storage import VERSION, Scratch, child_folders, publish, read_current

# In CSV extracts an empty field is a NULL and a quoted "" an empty string. While reading, this
# control character stands for the latter, as Spark's reader gives both the same value otherwise.
QUOTED_EMPTY = "\x01"

# Holds the text of a row that doesn't fit its layout.
MALFORMED = "_malformed"


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A Parquet table: the current version when it is published in versions, else the files.

    With a schema, Spark binds the files' columns by name and skips reading file footers to
    infer one.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if child_folders(spark, path, VERSION):
        current = read_current(spark, path)
        return current if schema is None else current.select(*schema.fieldNames())
    return reader.parquet(path)


def read_staging(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A staging table stored as Parquet, all text, with its layout's columns in layout order."""
    if table in LAYOUTS:
        return read_table(spark, table_path(folder, table), layout_schema(table))
    return read_table(spark, table_path(folder, table))


#: How raw extracts are written: quotes are doubled inside quoted values, empty fields are NULL.
CSV_OPTIONS = {
    "quote": '"', "escape": '"', "nullValue": "", "emptyValue": QUOTED_EMPTY,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED}


def _lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw lines with their file, the part of it that one task reads, and their order there."""
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"),
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"))


def _number_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to lines in order whether each begins a record, and the records begun in its part so far."""
    piece, quotes, begun = None, 0, 0
    for batch in batches:
        pieces, own = (batch.column(c).to_numpy() for c in ("piece", "quotes"))
        starts, record = np.zeros(len(own), bool), np.zeros(len(own), np.int64)
        edges = np.flatnonzero(np.diff(pieces)) + 1
        for rows in (slice(*ends) for ends in pairwise([0, *edges, len(own)]) if ends[0] < ends[1]):
            if pieces[rows.start] != piece:
                piece, quotes, begun = pieces[rows.start], batch.column("earlier")[rows.start].as_py(), 0
            passed = quotes + np.cumsum(own[rows])
            starts[rows] = (passed - own[rows]) % 2 == 0
            record[rows] = begun + np.cumsum(starts[rows])
            quotes, begun = int(passed[-1]), int(record[rows][-1])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("value", "file", "part", "at")),
             pa.array(starts & (own % 2 == 0)), pa.array(record)],
            ["value", "file", "part", "at", "whole", "record"])


def joined_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The records of files with line breaks inside quotes, as one text each in `row`, without headers.

    Each part of a file is read by its own task. Whether a part begins inside a quoted value follows
    from the number of quotes in all parts before it, so a file of any size is split. Only the lines
    of records with line breaks are brought together; others stay in the task that reads them.
    """
    lines = _lines(spark, path)
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(F.sum("quotes").alias("quotes")).select(
        "file", "part", F.coalesce(F.sum("quotes").over(before), F.lit(0)).alias("earlier"))
    numbered = (lines.join(F.broadcast(parts), ["file", "part"])
                .select("value", "file", "part", "at", F.col("quotes").cast("long").alias("quotes"),
                        "earlier", F.xxhash64("file", "part").alias("piece"))
                .mapInArrow(_number_records, "value string, file string, part long, at long,"
                                             " whole boolean, record long"))
    whole = numbered.where("whole and not (part = 0 and record = 1)").select("value")
    broken = numbered.where("not whole")
    # a part's first lines may belong to the last record that an earlier part began
    begun = broken.groupBy("file", "part").agg(F.max("record").alias("last")).select(
        "file", "part", F.last(F.when(F.col("last") > 0, F.struct("part", "last")), True)
        .over(before).alias("open"))
    home = F.when(F.col("record") > 0, F.struct("part", F.col("record").alias("last"))).otherwise(
        F.col("open"))
    joined = (broken.join(F.broadcast(begun), ["file", "part"]).withColumn("home", home)
              .where("not (home.part = 0 and home.last = 1)")
              .groupBy("file", "home").agg(F.sort_array(F.collect_list(
                  F.struct("part", "at", "value"))).alias("lines"))
              .select(F.array_join("lines.value", "\n").alias("value")))
    return whole.unionByName(joined).select(
        F.regexp_replace("value", "\r$", "").alias("row")).where("row != ''")


def files_by_form(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """The files of an extract: (those with a record on every line, those with quoted line breaks)."""
    found = _lines(spark, path).groupBy("file").agg(
        F.bool_or(F.col("quotes") % 2 == 1).alias("broken")).collect()
    return ([r["file"] for r in found if not r["broken"]], [r["file"] for r in found if r["broken"]])


def read_csv_extract(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Load one raw CSV extract by its positional layout: (its rows, its malformed rows).

    The header row is skipped and never used for names: columns bind by position, and every
    value stays text, line breaks inside quotes included. Doubled quotes inside a quoted value
    are an escaped quote. An empty field reads as NULL, a quoted "" as an empty string. A row with
    too few or too many fields is malformed: its whole text is returned in `row`, with the number of
    its `fields` and a `reason` (SHORT or LONG). The extract is parsed once, into a table under the
    shared checkpoint folder. Files are split among tasks, those with quoted line breaks too.
    """
    layout = layout_schema(table)
    schema = StructType([*layout.fields, StructField(MALFORMED, StringType())])
    plain, broken = files_by_form(spark, path)
    parsed = []
    if plain:
        parsed.append(spark.read.schema(schema).options(**CSV_OPTIONS).option("header", True)
                      .option("enforceSchema", True).csv(plain))
    if broken:
        record = F.from_csv("row", schema.simpleString()[7:-1].replace(":", " "),
                            CSV_OPTIONS | {"multiLine": "true"})
        parsed.append(joined_records(spark, broken).select(record.alias("r")).select("r.*"))
    rows = reduce(DataFrame.unionByName, parsed) if parsed else spark.createDataFrame([], schema)
    values = [F.when(F.col(c) == QUOTED_EMPTY, "").otherwise(F.col(c)).alias(c)
              for c in layout.fieldNames()]
    rows = Scratch(spark).keep(rows.select(*values, MALFORMED), table)
    outside = F.regexp_replace(MALFORMED, '"[^"]*"', "")
    fields = (F.length(outside) - F.length(F.replace(outside, F.lit(","))) + 1).alias("fields")
    reason = F.when(F.col("fields") < len(layout), SHORT).otherwise(LONG)
    return (rows.where(F.col(MALFORMED).isNull()).drop(MALFORMED),
            rows.where(F.col(MALFORMED).isNotNull()).select(F.col(MALFORMED).alias("row"), fields)
            .withColumn("reason", reason))


SHORT, LONG = "SHORT", "LONG"


#: Rows in a file of a written extract.
EXTRACT_ROWS = 500_000


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write a table as a raw CSV extract (header row, quoted text, values kept exactly).

    The files are compressed; as those can't be split, none has more than EXTRACT_ROWS rows.
    """
    (df.write.mode("errorifexists")
     .option("header", True)
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("quoteAll", False)
     .option("compression", "gzip")
     .option("maxRecordsPerFile", EXTRACT_ROWS)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


REJECTS = "{}_rejects"


def rejected_rows(spark: SparkSession, staging_folder: str,
                  tables: list[str] | None = None) -> DataFrame:
    """Malformed rows that staging set aside: table_name and rejected, for tables that have any."""
    parts = [read_table(spark, table_path(staging_folder, REJECTS.format(t)))
             for t in tables or CORE_TABLES]
    return (reduce(DataFrame.unionByName, parts).groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("rejected")))


def stage_extracts(spark: SparkSession, csv_folder: str, staging_folder: str,
                   tables: list[str] | None = None) -> DataFrame:
    """Load each raw CSV extract into a Parquet staging table and return a manifest.

    Input files are `<csv_folder>/<table>.csv` (a file or a folder of part files). Each table is
    published as a new version of `<staging_folder>/<table>.parquet`, so a rerun on the same
    files yields the same staging tables. Rows that don't fit their layout are set aside in
    `<table>_rejects.parquet`; `rejected_rows` counts them. The manifest has one row per table: table_name,
    column_count, row_count, counted from the written version so it describes what was staged.
    """
    tables = tables or CORE_TABLES
    parts = []
    for table in tables:
        staged, malformed = read_csv_extract(
            spark, os.path.join(csv_folder, f"{table}.csv"), table)
        publish(malformed.withColumn("table_name", F.lit(table)),
                table_path(staging_folder, REJECTS.format(table)))
        written = spark.read.parquet(publish(staged, table_path(staging_folder, table)))
        parts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"),
            F.lit(len(LAYOUTS[table])).cast("int").alias("column_count"),
            F.col("row_count")))
    return reduce(DataFrame.unionByName, parts)


def staging_outcome(spark: SparkSession, staging_folder: str, tables: list[str]) -> DataFrame:
    """Loaded and rejected rows of each staged table.

    Columns: table_name, rows_loaded, rows_short and rows_long (rejected with too few or too many
    fields) and multiline_rows (loaded rows whose last column holds a line break).
    """
    parts = []
    for table in tables:
        last = LAYOUTS[table][-1][0]
        loaded = read_staging(spark, staging_folder, table).agg(
            F.count(F.lit(1)).alias("rows_loaded"),
            F.count_if(F.contains(F.col(last), F.lit("\n"))).alias("multiline_rows"))
        rejects = read_table(spark, table_path(staging_folder, REJECTS.format(table))).agg(
            F.count_if(F.col("reason") == SHORT).alias("rows_short"),
            F.count_if(F.col("reason") == LONG).alias("rows_long"))
        parts.append(loaded.join(F.broadcast(rejects)).select(
            F.lit(table).alias("table_name"), "rows_loaded", "rows_short", "rows_long",
            "multiline_rows"))
    return reduce(DataFrame.unionByName, parts)


Layout = list[tuple[str, int]]
STORED_LAYOUTS = "layouts"
LAYOUT_SCHEMA = "table_name string, position int, column_name string, width int"


def store_layouts(spark: SparkSession, staging_folder: str, layouts: dict[str, Layout]) -> None:
    """Keep the widths that later loads of these tables use, besides those of other tables."""
    kept = stored_layouts(spark, staging_folder) | layouts
    rows = [(table, at, name, width) for table, layout in kept.items()
            for at, (name, width) in enumerate(layout)]
    publish(spark.createDataFrame(rows, LAYOUT_SCHEMA).coalesce(1),
            os.path.join(staging_folder, STORED_LAYOUTS))


def stored_layouts(spark: SparkSession, staging_folder: str) -> dict[str, Layout]:
    """The layouts that earlier loads widened, by table; empty before the first."""
    path = os.path.join(staging_folder, STORED_LAYOUTS)
    if not child_folders(spark, path, VERSION):
        return {}
    found: dict[str, Layout] = {}
    for r in read_current(spark, path).orderBy("table_name", "position").collect():
        found.setdefault(r["table_name"], []).append((r["column_name"], r["width"]))
    return found


def load_within_widths(rows: DataFrame, table: str, staging_folder: str,
                       layout: Layout) -> tuple[int, int, list[str]]:
    """Publish the rows that fit a layout; returns rows loaded, rows refused and narrow columns.

    Refused rows are those with any value that takes more UTF-8 bytes than its column's width. They
    are counted while the others are written.
    """
    bounded = [(name, width) for name, width in layout if width != MAX]
    long = F.array_compact(F.array(*(F.when(F.octet_length(name) > width, F.lit(name))
                                     for name, width in bounded), F.lit(None).cast("string")))
    counts = Observation()
    publish(rows.withColumn("_long", long)
            .observe(counts, F.count_if(F.size("_long") == 0).alias("_loaded"),
                     F.count_if(F.size("_long") > 0).alias("_refused"),
                     *(F.count_if(F.array_contains("_long", name)).alias(name) for name, _ in bounded))
            .where(F.size("_long") == 0).drop("_long"), table_path(staging_folder, table))
    found = counts.get
    return found["_loaded"], found["_refused"], [name for name, _ in bounded if found[name]]


def reload_widened(spark: SparkSession, csv_folder: str, staging_folder: str,
                   first_layouts: dict[str, Layout]) -> DataFrame:
    """Load extracts under their layouts, widen the columns that overflow, and load those anew.

    A table's layout is the one that an earlier load stored, else that of `first_layouts`. A column
    that was too narrow for any value becomes unbounded, its table is published again with all its
    rows, and the widened layout is stored for later loads. One row per table: table_name,
    rows_first_load, rows_refused, widened_columns (joined by commas, NULL when none), rows_loaded.
    """
    known, outcome, changed = stored_layouts(spark, staging_folder), [], {}
    for table, first in first_layouts.items():
        layout = known.get(table, first)
        rows, malformed = read_csv_extract(spark, os.path.join(csv_folder, f"{table}.csv"), table)
        publish(malformed.withColumn("table_name", F.lit(table)),
                table_path(staging_folder, REJECTS.format(table)))
        loaded, refused, narrow = load_within_widths(rows, table, staging_folder, layout)
        total = loaded
        if narrow:
            changed[table] = widened(layout, dict.fromkeys(narrow, MAX))
            total, _, _ = load_within_widths(rows, table, staging_folder, changed[table])
        outcome.append((table, loaded, refused, ",".join(narrow) or None, total))
    if changed:
        store_layouts(spark, staging_folder, changed)
    return spark.createDataFrame(
        outcome, "table_name string, rows_first_load long, rows_refused long,"
                 " widened_columns string, rows_loaded long")
