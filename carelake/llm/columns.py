"""Steps that add columns, applied without losing columns of the same names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def keep_columns(docs: DataFrame, added: list[str],
                 step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`step(docs)` with the columns of `docs` alone.

    `added` names the columns that the step adds. Where `docs` has one of that name, it is put aside
    under another name for the step and keeps its values.
    """
    aside = {}
    for name in set(added) & set(docs.columns):
        spare = f"_{name}"
        while spare in docs.columns or spare in added:
            spare = f"_{spare}"
        aside[name] = spare
    done = step(docs.withColumnsRenamed(aside)).drop(*added)
    return done.withColumnsRenamed({b: a for a, b in aside.items()}).select(*docs.columns)
