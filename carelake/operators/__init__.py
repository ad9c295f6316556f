"""Operators: DataFrame-to-DataFrame transformations grouped by business area.

Some reports also ship reference SQL (`<report>.sql` beside the operators) that states the
same result in plain DuckDB SQL over the raw extract tables; tests compare the two.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    """The reference SQL text of a report, read from `<name>.sql` beside the operators."""
    with open(os.path.join(_HERE, "sql", f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read()
