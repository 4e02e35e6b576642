"""Plan-shaping helpers.

Catalyst pushes filters down through projections by inlining the projected
expressions into the filter. For cheap expressions that is what we want; for a JSON
parse it repeats the parse once per filtered field (the optimizer prunes each copy
to the one field it needs, but every copy still reads the whole text), and it can
move the work beneath a repartition that was meant to spread it over more tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """Select `keep` plus `columns`, evaluating `columns` exactly once per row.

    The columns are produced by a one-row generator (`inline` of a one-element
    array). Filters on generator output are never pushed beneath the generator, so
    later filters read the computed values instead of recomputing them.
    """
    packed = F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    return df.select(*keep, F.inline(packed))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` evaluated once, however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)
