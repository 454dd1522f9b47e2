"""Format metrics for the dashboard. Null inputs return null."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, replace, when


def format_seconds(seconds: Column) -> Column:
    """Format seconds to two decimal places, e.g. ``1412.07s``."""
    return when(seconds.isNotNull(), format_string("%.2fs", seconds))


def format_delta(delta: Column) -> Column:
    """Format a signed delta, e.g. ``-3.10`` or ``+0.25``; use ``+0.00`` if it rounds to zero."""
    formatted = replace(format_string("%+.2f", delta), lit("-0.00"), lit("+0.00"))
    return when(delta.isNotNull(), formatted)
