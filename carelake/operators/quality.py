"""Data-quality checks: load audit, null profile, dictionary, widths, keys, links and codes.

Database constraints become table-wide checks. Each check scans a table once with one
aggregate (one partial aggregate per task, merged once), rather than one query per column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import percent
from carelake.operators.reports import repair_unknown
from carelake.operators.warehouse import EVENT_CODE_TYPES
from carelake.sources.layouts import LAYOUTS

SCHEMA_NAME = "analytics"

# Star tables in load order with their declared primary key columns.
STAR_KEYS = {
    "dim_patients": ["patient_key"],
    "dim_providers": ["provider_key"],
    "dim_organizations": ["organization_key"],
    "dim_payers": ["payer_key"],
    "dim_medical_codes": ["code_key", "code_type"],
    "fact_clinical_events": ["event_id"],
    "fact_claims_financials": ["transaction_id"],
    "fact_observations": ["observation_id"],
}

# Declared links as (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("fact_clinical_events", "patient_key", "dim_patients", "patient_key"),
    ("fact_clinical_events", "provider_key", "dim_providers", "provider_key"),
    ("fact_clinical_events", "organization_key", "dim_organizations", "organization_key"),
    ("fact_claims_financials", "patient_key", "dim_patients", "patient_key"),
    ("fact_claims_financials", "provider_key", "dim_providers", "provider_key"),
    ("fact_claims_financials", "payer_key", "dim_payers", "payer_key"),
    ("fact_observations", "patient_key", "dim_patients", "patient_key"),
    ("fact_observations", "observation_code", "dim_medical_codes", "code_key"),
    ("dim_providers", "organization_id", "dim_organizations", "organization_key"),
]

# Columns each fact requires, in the order violations name them.
REQUIRED_COLUMNS = {
    "fact_clinical_events": ["encounter_id", "patient_key", "event_date", "event_type"],
    "fact_claims_financials": ["transaction_id", "claim_id", "patient_key"],
    "fact_observations": ["encounter_id", "patient_key", "observation_date", "observation_code"],
}

# The column identifying a fact row in violation reports.
ROW_REFERENCE = {
    "fact_clinical_events": "encounter_id",
    "fact_claims_financials": "transaction_id",
    "fact_observations": "encounter_id",
}

SINGLE_KEY_DIMENSIONS = ["dim_patients", "dim_providers", "dim_organizations", "dim_payers"]


def warehouse_load_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and key count of the eight star tables, as the load script reports them.

    unique_keys is the number of distinct non-null keys for the four single-key dimensions, the
    row count again for the code dimension and NULL for the facts.
    """
    parts = []
    for name in STAR_KEYS:
        df = tables[name]
        if name in SINGLE_KEY_DIMENSIONS:
            keys = F.count_distinct(STAR_KEYS[name][0])
        elif name == "dim_medical_codes":
            keys = F.count(F.lit(1))
        else:
            keys = F.lit(None).cast("long")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), keys.alias("unique_keys"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.col("unique_keys").cast("long").alias("unique_keys")))
    return reduce(DataFrame.unionByName, parts)


def _quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _column_stats(df: DataFrame, name: str, **measures: str) -> DataFrame:
    """One row per column of `df`: table_name, column_name, ordinal, total_rows and measures.

    `measures` maps an output name to an aggregate SQL template over `{c}`, the quoted column,
    such as "count_if({c} IS NULL)"; every template must give one type for all columns. All
    columns are measured in one aggregate (one pass, a partial aggregate per task and a single
    row per task shuffled), and the one-row result is then turned into a row per column.
    """
    columns = df.columns
    aggregates = [F.count(F.lit(1)).alias("total_rows")]
    for i, column in enumerate(columns):
        for out, template in measures.items():
            aggregates.append(F.expr(template.format(c=_quoted(column))).alias(f"{out}_{i}"))
    wide = df.agg(*aggregates)
    values = ", ".join(
        ", ".join([f"'{column}'", str(i + 1)] + [f"`{out}_{i}`" for out in measures])
        for i, column in enumerate(columns))
    names = ", ".join(["column_name", "ordinal", *measures])
    return wide.selectExpr(f"'{name}' AS table_name", "total_rows",
                           f"stack({len(columns)}, {values}) AS ({names})")


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs per column of each star table, only columns that have any, most missing first.

    Empty strings are not NULL. Each table is scanned once, all its columns counted in one
    aggregate; an empty table gives no rows.
    """
    stats = reduce(DataFrame.unionByName, [
        _column_stats(tables[name], name, null_count="count_if({c} IS NULL)")
        for name in STAR_KEYS]).where(F.col("null_count") > 0)
    return (stats.select(F.lit(SCHEMA_NAME).alias("schema_name"), "table_name", "column_name",
                         "total_rows", "null_count",
                         percent("null_count", "total_rows").alias("null_pct"))
            .orderBy(F.col("null_pct").desc(), F.col("table_name").asc()))


def staging_data_dictionary(staging: dict[str, DataFrame]) -> DataFrame:
    """Every staging column with its layout position, declared type and width, and a profile.

    declared_length is -1 for unbounded text. The profile counts non-null values (empty strings
    included) and the longest value in characters, for all columns of a table in one pass.
    """
    parts = []
    for name, df in staging.items():
        layout = LAYOUTS[name]
        widths = F.create_map(*[F.lit(x) for c, w in layout for x in (c, w)])
        stats = _column_stats(df.select(*[c for c, _ in layout]), name,
                              non_null_count="count({c})", max_length="max(char_length({c}))")
        parts.append(stats.select(
            "table_name", "column_name", F.col("ordinal").cast("int").alias("ordinal"),
            F.lit("varchar").alias("data_type"),
            widths[F.col("column_name")].cast("int").alias("declared_length"),
            F.lit("YES").alias("is_nullable"), F.col("non_null_count").cast("long"),
            F.col("max_length").cast("int")))
    return reduce(DataFrame.unionByName, parts)


def column_width_audit(staging: dict[str, DataFrame]) -> DataFrame:
    """Bounded staging columns with their longest value in UTF-8 bytes and overflowing rows.

    Every bounded layout column gets a row, overflowing or not; a table's columns are measured
    in one pass.
    """
    parts = []
    for name, df in staging.items():
        bounded = [(c, w) for c, w in LAYOUTS[name] if w > 0 and c in df.columns]
        if not bounded:
            continue
        widths = F.create_map(*[F.lit(x) for c, w in bounded for x in (c, w)])
        # Each column's overflow test needs its own width, so the templates are per column.
        per_column = df.select(*[c for c, _ in bounded])
        aggregates = [F.count(F.lit(1)).alias("total_rows")]
        for i, (c, w) in enumerate(bounded):
            aggregates.append(F.expr(f"max(octet_length({_quoted(c)}))").alias(f"b_{i}"))
            aggregates.append(F.expr(f"count_if(octet_length({_quoted(c)}) > {w})")
                              .alias(f"o_{i}"))
        values = ", ".join(f"'{c}', b_{i}, o_{i}" for i, (c, _) in enumerate(bounded))
        stats = per_column.agg(*aggregates).selectExpr(
            f"stack({len(bounded)}, {values}) AS (column_name, max_bytes, overflow_rows)")
        parts.append(stats.select(
            F.lit(name).alias("table_name"), "column_name",
            widths[F.col("column_name")].cast("int").alias("declared_width"),
            F.col("max_bytes").cast("int"), F.col("overflow_rows").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated primary key values of the star tables, with the rows carrying them.

    Composite keys print as code_key|code_type. The keys of all tables feed one grouped count
    (a partial aggregate per task, so a key repeated on many rows costs one row per task).
    """
    keyed = []
    for name, keys in STAR_KEYS.items():
        key = (F.col(keys[0]).cast("string") if len(keys) == 1
               else F.concat_ws("|", *[F.col(k) for k in keys]))
        is_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        keyed.append(tables[name].select(F.lit(name).alias("table_name"),
                                         F.when(~is_null, key).alias("key_value")))
    counted = (reduce(DataFrame.unionByName, keyed).groupBy("table_name", "key_value")
               .agg(F.count(F.lit(1)).alias("row_count")))
    return (counted.where(F.col("key_value").isNull() | (F.col("row_count") > 1))
            .select("table_name", "key_value",
                    F.when(F.col("key_value").isNull(), "NULL_KEY").otherwise("DUPLICATE_KEY")
                    .alias("violation"), "row_count"))


def foreign_key_orphans(tables: dict[str, DataFrame],
                        links: list[tuple[str, str, str, str]] | None = None) -> DataFrame:
    """Non-null child key values with no parent row, per declared link, with their row counts.

    Each child table is scanned once for all of its links: its key columns are unpivoted into
    (link, key) cells and counted per distinct value. A parent is scanned once as well; its
    distinct keys are then listed under every link to it. One anti-join compares both, so it
    moves distinct values, not rows.
    """
    links = links or FOREIGN_KEYS
    children: dict[str, list[str]] = {}
    for child, child_col, _, _ in links:
        children.setdefault(child, []).append(child_col)
    cells = [tables[child].select(F.inline(F.array(*[
        F.struct(F.lit(f"{child}.{c}").alias("link"), F.col(c).cast("string").alias("orphan_key"))
        for c in cols])))
        for child, cols in children.items()]
    values = (reduce(DataFrame.unionByName, cells).where(F.col("orphan_key").isNotNull())
              .groupBy("link", "orphan_key").agg(F.count(F.lit(1)).alias("row_count")))
    linked: dict[tuple[str, str], list[str]] = {}
    for child, child_col, parent, parent_col in links:
        linked.setdefault((parent, parent_col), []).append(f"{child}.{child_col}")
    parents = reduce(DataFrame.unionByName, [
        tables[parent].select(F.col(key).cast("string").alias("orphan_key")).distinct()
        .select(F.explode(F.array(*map(F.lit, names))).alias("link"), "orphan_key")
        for (parent, key), names in linked.items()])
    return values.join(parents, ["link", "orphan_key"], "left_anti")


def not_null_violations(facts: dict[str, DataFrame]) -> DataFrame:
    """Fact candidate rows with NULL required columns, naming those columns in order."""
    parts = []
    for name, required in REQUIRED_COLUMNS.items():
        missing = F.array_compact(F.array(*[
            F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
        parts.append(facts[name]
                     .select(F.col(ROW_REFERENCE[name]).alias("row_ref"), missing.alias("_missing"))
                     .where(F.size("_missing") > 0)
                     .select(F.lit(name).alias("table_name"), "row_ref",
                             F.array_join("_missing", ",").alias("missing_columns")))
    return reduce(DataFrame.unionByName, parts)


def required_columns_present(name: str) -> F.Column:
    """True when every required column of a fact is non-null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED_COLUMNS[name]])


def code_collisions(codes: DataFrame) -> DataFrame:
    """Codes that occur under two or more code types, with the sorted types."""
    return (codes.groupBy("code_key")
            .agg(F.array_join(F.sort_array(F.collect_set("code_type")), ", ").alias("code_types"),
                 F.count_distinct("code_type").cast("int").alias("type_count"))
            .where(F.col("type_count") >= 2))


def invalid_event_codes(events: DataFrame, valid_codes: DataFrame | None = None) -> DataFrame:
    """Diagnosis, procedure and vaccine events whose code is blank, malformed or not listed.

    BLANK: NULL or blank after trimming. MALFORMED: not 1 to 18 ASCII digits (so an exponent
    corruption such as 1.23E+08 is malformed). UNKNOWN: a valid list of (code_key, code_type)
    is given and the event's code under its mapped code type is not on it.
    """
    children = events.where(F.col("event_type") != "ENCOUNTER")
    mapping = F.create_map(*[F.lit(x) for kv in EVENT_CODE_TYPES.items() for x in kv])
    code = F.col("medical_code")
    blank = code.isNull() | (F.trim(code) == "")
    malformed = ~code.rlike(r"^[0-9]{1,18}\z")
    reason = F.when(blank, "BLANK").when(malformed, "MALFORMED")
    if valid_codes is not None:
        listed = (valid_codes.select(F.col("code_key").alias("medical_code"),
                                     F.col("code_type").alias("_code_type"))
                  .distinct().withColumn("_listed", F.lit(True)))
        children = (children.withColumn("_code_type", F.try_element_at(mapping, F.col("event_type")))
                    .join(listed, ["medical_code", "_code_type"], "left"))
        reason = reason.when(F.col("_listed").isNull(), "UNKNOWN")
    return (children.select("event_type", "encounter_id", "patient_key", "medical_code",
                            reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def repair_broken_patient_links(events: DataFrame, patients: DataFrame) -> DataFrame:
    """Events whose patient is NULL or unknown relabelled Unknown; other rows unchanged."""
    return repair_unknown(events, "patient_key", patients, "id").select(
        "encounter_id", "patient_key", "provider_key", "organization_key", "event_date",
        "event_type", "medical_code", "base_cost")


def resent_record_conflicts(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns in which rows of the same id hold different values, per table and id.

    Exact repeats are no conflict. NULL counts as one value and empty text as another. Only rows
    of ids with several versions are taken apart into cells.
    """
    parts = []
    for name, table in tables.items():
        rows = table.where(F.col("id").isNotNull()).distinct()
        versions = rows.groupBy("id").agg(F.count(F.lit(1)).alias("versions")).where("versions > 1")
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                    for c in table.columns if c != "id"])).alias("cell")
        values = (rows.join(versions, "id").select("id", "versions", cells)
                  .groupBy("id", "versions", "cell.column_name")
                  .agg((F.count_distinct("cell.value")
                        + F.max(F.col("cell.value").isNull().cast("long")))
                       .alias("distinct_values")))
        parts.append(values.where("distinct_values > 1").select(
            F.lit(name).alias("table_name"), F.col("id").alias("record_id"), "column_name",
            "distinct_values", "versions"))
    return reduce(DataFrame.unionByName, parts)
