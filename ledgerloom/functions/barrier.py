"""A barrier to predicate pushdown, for cases where pushdown would re-evaluate an expensive expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a single-row generator so filters on it are not pushed down with a copy of the expression."""
    return F.explode(F.array(value))
