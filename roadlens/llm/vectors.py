"""Reading vector columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector with components, all of them finite numbers; never null."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def longest(vectors: DataFrame) -> int:
    """The most components of a vector in column `vector`; 0 without vectors."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 0


def padded(vector: Column, size: int) -> Column:
    """The vector with zeros behind it up to this size."""
    return F.concat(vector, F.array_repeat(F.lit(0.0), F.lit(size) - F.size(vector)))
