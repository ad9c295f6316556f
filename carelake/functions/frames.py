"""Whole-table helpers built from the column parsers: typing, blank cleaning and decoding."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.parsing import (
    UNSPECIFIED_LABEL,
    blank_to_null,
    int_value,
    money,
    numeric_result,
    standardize_label,
    valid_day,
    valid_time,
)

# Target kinds understood by `safe_cast` and the parser each one uses.
PARSERS = {
    "timestamp": valid_time,
    "date": valid_day,
    "int": int_value,
    "money": money,
    "decimal4": numeric_result,
}


def safe_cast(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Type the named text columns in place; a value of the wrong shape becomes NULL.

    `types` maps a column to one of: timestamp, date, int, money (decimal(18,2)) or decimal4
    (decimal(18,4)). Other columns are unchanged and the column order is kept.
    """
    unknown = set(types.values()) - set(PARSERS)
    if unknown:
        raise ValueError(f"unknown target types: {sorted(unknown)}")
    return df.select(*[PARSERS[types[c]](c).alias(c) if c in types else F.col(c)
                       for c in df.columns])


def standardize_labels(df: DataFrame, columns: list[str],
                       fallback: str = UNSPECIFIED_LABEL) -> DataFrame:
    """Upper-case labels without trailing spaces; NULL or empty labels become `fallback`."""
    return df.select(*[standardize_label(c, fallback).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def clean_blanks(df: DataFrame, columns: list[str] | None = None,
                 drop: bool = False) -> DataFrame:
    """Turn empty or white-space-only text into NULL, or drop the rows that have such values.

    `columns` defaults to every text column.
    """
    text = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    targets = [c for c in (columns or text) if c in text]
    if drop:
        blank = [F.col(c).rlike(r"^\s*$") for c in targets]
        if not blank:
            return df
        any_blank = blank[0]
        for condition in blank[1:]:
            any_blank = any_blank | condition
        return df.where(~F.coalesce(any_blank, F.lit(False)))
    return df.select(*[blank_to_null(c).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def join_lookup(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Left join to a lookup with one row per key, without gathering the NULL keys in one task.

    A NULL key matches nothing, but a shuffled join would send all rows that have one to the same
    partition. They are spread by a hash of the whole row instead.
    """
    no_key = reduce(or_, [F.col(k).isNull() for k in keys])
    own = F.xxhash64(*keys)
    spread = df.withColumn("_spread", F.when(no_key, F.xxhash64(*df.columns)).otherwise(own))
    return spread.join(lookup.withColumn("_spread", own), [*keys, "_spread"], "left").drop("_spread")


def decode_values(df: DataFrame, column: str, mapping: dict[str, str], default: str,
                  output: str | None = None) -> DataFrame:
    """Expand short codes through `mapping` (codes compared trimmed, any case), else `default`.

    The lookup is a literal map inside the expression, so it never joins or shuffles.
    """
    lookup = F.create_map(*[F.lit(x) for k, v in mapping.items() for x in (k.upper(), v)])
    decoded = F.coalesce(F.try_element_at(lookup, F.upper(F.trim(column))), F.lit(default))
    return df.withColumn(output or column, decoded)
