"""Helpers for collecting multiple validation findings per row in a single pass."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, when


def collect_findings(rules: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return an array with the finding of every matching ``(condition, finding)`` rule."""
    return array_compact(
        array(*[when(condition, finding) for condition, finding in rules])
    )


def null_columns(columns: Iterable[str]) -> Column:
    """Return an array with the names of the given columns that are null."""
    return collect_findings((col(name).isNull(), name) for name in columns)
