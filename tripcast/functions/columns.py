"""General column helpers."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, struct, when


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null (Spark orders NaN above infinity)."""
    return when(F.abs(number) < math.inf, as_column(number))


def all_not_null(*columns: Column | str) -> Column:
    """Return true if none of the columns is null."""
    return reduce(and_, map(isnotnull, columns))


def pushdown_barrier(*columns: Column) -> Column:
    """Wrap expensive named columns so that a downstream filter does not recompute them.

    Catalyst pushes a predicate below a projection by inlining the projected expressions.
    It does not push one below the generator that produces the filtered column.
    """
    return inline(array(struct(*columns)))
