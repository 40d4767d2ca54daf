"""Predicate pushdown barrier that prevents expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(*columns: Column | str) -> Column:
    """Project named columns so that downstream filters reuse their values instead of recomputing them.

    Spark pushes a filter through a projection by inlining the projected expressions, but it
    cannot push the filter through the generator that emits these columns.
    """
    return F.inline_outer(F.array(F.struct(*columns)))
