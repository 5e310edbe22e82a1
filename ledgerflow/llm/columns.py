"""Names of helper columns that can't clash with a caller's."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_names(rows: DataFrame, *names: str) -> list[str]:
    """``names`` with as many leading underscores as it takes for no column of ``rows`` to have one of them."""
    taken = {name.lower() for name in rows.columns}
    prefix = "_"
    while any(prefix + name in taken for name in names):
        prefix += "_"
    return [prefix + name for name in names]
