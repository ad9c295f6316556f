"""CSV staging round trip and the warehouse build with quarantine, strict mode and reruns."""

import os
import re

import pytest

from carelake.operators.warehouse import dense_ids
from carelake.plans import warehouse_build
from carelake.session import work_folder
from carelake.sources.layouts import CORE_TABLES, LAYOUTS, layout_schema
from carelake.sources.staging import (
    joined_records,
    read_csv_extract,
    read_staging,
    rejected_rows,
    reload_widened,
    stage_extracts,
    staging_outcome,
    write_csv_extract,
)
from conftest import data_dir


def test_csv_keeps_values_exactly(spark, scratch):
    cols = len(layout_schema("stg_payers").fields)
    values = ("007", 'a, "b"', None, "", "  padded  ", "2.64E+08", "one\ntwo\r\n", "\\N")
    rows = [values + (None,) * (cols - 8)]
    df = spark.createDataFrame(rows, layout_schema("stg_payers"))
    path = os.path.join(scratch, "payers.csv")
    write_csv_extract(df, path)
    back, malformed = read_csv_extract(spark, path, "stg_payers")
    assert [tuple(r) for r in back.collect()] == rows
    assert malformed.count() == 0


def test_rows_of_wrong_length_are_set_aside(spark, scratch):
    # Made-up extract: a good row, one with a field too many and one with too few.
    lines = ["a,b,c,d,e,f", '1,2,3,"4\n4",5,6', "1,2,3,4,5,6,7", "1,2"]
    os.mkdir(os.path.join(scratch, "csv"))
    with open(os.path.join(scratch, "csv", "stg_conditions.csv"), "w") as file:
        file.write("\n".join(lines) + "\n")
    staging = os.path.join(scratch, "staging")
    manifest = stage_extracts(spark, os.path.join(scratch, "csv"), staging, ["stg_conditions"])
    assert manifest.first().row_count == 1
    assert tuple(read_staging(spark, staging, "stg_conditions").first()) == (
        "1", "2", "3", "4\n4", "5", "6")
    rejected = rejected_rows(spark, staging, ["stg_conditions"]).collect()
    assert [(r.table_name, r.rejected) for r in rejected] == [("stg_conditions", 2)]


def test_stage_extracts_equals_sources_and_reruns(spark, scratch):
    folder = data_dir("odd")
    tables = CORE_TABLES
    csv_dir, staging = os.path.join(scratch, "csv"), os.path.join(scratch, "staging")
    for t in tables:
        write_csv_extract(read_staging(spark, folder, t), os.path.join(csv_dir, f"{t}.csv"))
    manifest = {r.table_name: (r.column_count, r.row_count)
                for r in stage_extracts(spark, csv_dir, staging, tables).collect()}
    again = {r.table_name: (r.column_count, r.row_count)
             for r in stage_extracts(spark, csv_dir, staging, tables).collect()}
    assert manifest == again
    for t in tables:
        source = read_staging(spark, folder, t)
        staged = read_staging(spark, staging, t)
        assert manifest[t] == (len(source.columns), source.count())
        assert source.exceptAll(staged).count() == 0 and staged.exceptAll(source).count() == 0


def test_build_quarantines_and_reruns_identically(spark, scratch):
    folder = data_dir("odd")
    target = os.path.join(scratch, "wh")
    first = {r.table_name: (r.rows_published, r.rows_quarantined)
             for r in warehouse_build.build_warehouse(spark, folder, target).collect()}
    candidates = warehouse_build.candidate_tables(spark, folder)
    for name, (published, quarantined) in first.items():
        assert published + quarantined == candidates[name].count()
    assert first["dim_payers"][1] > 0
    published = warehouse_build.read_published(spark, target)
    payers = published["dim_payers"].groupBy("payer_key").count()
    assert payers.where("count > 1").count() == 0
    reasons = {r.reason for r in warehouse_build.read_quarantined(
        spark, target, "dim_payers").collect()}
    assert reasons == {"DUPLICATE payer_key"}
    second = {r.table_name: (r.rows_published, r.rows_quarantined)
              for r in warehouse_build.build_warehouse(spark, folder, target).collect()}
    assert first == second
    with pytest.raises(ValueError):
        warehouse_build.build_warehouse(spark, folder, os.path.join(scratch, "strict"), "strict")
    assert not os.path.exists(os.path.join(scratch, "strict"))


def test_fact_ids_depend_on_the_rows_alone(spark, scratch):
    path = os.path.join(scratch, "rows")
    spark.range(5000).selectExpr("id % 700 as a", "cast(id % 13 as string) as b").repartition(
        7).write.parquet(path)
    tables = []
    for parallelism in ("2", "16"):
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", parallelism)
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(4000 * int(parallelism)))
        tables.append(sorted(map(tuple, dense_ids(spark.read.parquet(path), "n").collect())))
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r[0] for r in tables[0]] == list(range(1, 5001))
    assert tables[0] == tables[1]


def test_malformed_rows_and_split_files_with_quoted_breaks(spark, scratch):
    """Rows of made-up text: short, long, with quoted breaks, and parts smaller than one value."""
    columns = [name for name, _ in LAYOUTS["stg_immunizations"]]
    good = [[f"d{i}", "p", f'say "{i}"', None, "" if i % 2 else "\\N", "x\n\ny\n" * (i % 90)]
            for i in range(400)]
    field = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    lines = [",".join(map(field, row)) for row in good]
    lines[7:7] = ['"a,b",c', '"one\n""two""",b,c,d,e,f,g']
    os.makedirs(os.path.join(scratch, "csv", "stg_immunizations.csv"))
    for part, own in enumerate((lines[:300], lines[300:], ["a,b,c,d,e,f", "short"])):
        with open(os.path.join(scratch, "csv", "stg_immunizations.csv", f"part-{part}.csv"), "w",
                  encoding="utf-8", newline="") as file:
            file.write("\n".join([",".join(columns), *own]) + "\n")
    good.append(list("abcdef"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert joined_records(spark, os.path.join(scratch, "csv", "stg_immunizations.csv",
                                                  "part-0.csv")).count() == 300
        stage_extracts(spark, os.path.join(scratch, "csv"), scratch, ["stg_immunizations"])
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    loaded = [list(r) for r in read_staging(spark, scratch, "stg_immunizations").collect()]
    good = [row[:5] + [row[5]] for row in good]
    assert sorted(map(str, loaded)) == sorted(map(str, good))
    outcome, = staging_outcome(spark, scratch, ["stg_immunizations"]).collect()
    assert outcome[1:] == (401, 2, 1, sum("\n" in row[5] for row in good))


def test_widened_layouts_are_kept_for_later_loads(spark, scratch):
    schema = layout_schema("stg_immunizations")
    rows = [("d", "p", "e", "c", "ü" * 30, "1"), ("d", None, "e", "c" * 60, None, "2"),
            ("d", "p", "e", "", "x" * 5000, "3"), ("d", "p", "e", "c", "x" * 50, "4")]
    write_csv_extract(spark.createDataFrame(rows, schema),
                      os.path.join(scratch, "stg_immunizations.csv"))
    first = {"stg_immunizations": [(n, 50) for n in schema.fieldNames()]}
    for expected in ((1, 3, "code,description", 4), (4, 0, None, 4)):
        outcome, = reload_widened(spark, scratch, scratch, first).collect()
        assert outcome[1:] == expected
        staged = read_staging(spark, scratch, "stg_immunizations").collect()
        assert sorted(map(str, staged)) == sorted(map(str, spark.createDataFrame(rows, schema).collect()))


def test_reload_keeps_parsed_rows_once_and_whole_lines_in_place(spark, scratch):
    rows = spark.createDataFrame([("d", "p", "e", "c", "x" * 60, "1\n2")] * 3,
                                 layout_schema("stg_immunizations"))
    path = os.path.join(scratch, "stg_immunizations.csv")
    write_csv_extract(rows, path)
    plan = joined_records(spark, path)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Window .*\bat#\d+L? ASC", plan)
    kept = work_folder(spark, "scratch").removeprefix("file:")
    before = len(os.listdir(kept)) if os.path.isdir(kept) else 0
    first = {"stg_immunizations": [(n, 50) for n in rows.columns]}
    outcome, = reload_widened(spark, scratch, scratch, first).collect()
    assert outcome[1:] == (0, 3, "description", 3)
    assert len(os.listdir(kept)) == before + 1
