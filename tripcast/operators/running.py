"""Row numbers, running sums and as-of totals over groups too large for one task.

A window partitioned by model or by hour of day would be skewed, sending a large share of all rows
to a single task. Instead, rows are range-partitioned into ordered blocks of roughly equal size,
regardless of key distribution. Each block is scanned independently, then offset by the totals of
the preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tripcast.sources.storage import Location, materialize

BLOCK_COLUMN = "_block"


def assign_ordered_blocks(
    df: DataFrame, order: Sequence[str], scratch: Location | None = None
) -> DataFrame:
    """Assign each row a block number that is non-decreasing in ``order``.

    Spark samples the data to choose range boundaries, so the result is materialized to keep them
    stable.
    """
    blocks = df.repartitionByRange(*order).withColumn(
        BLOCK_COLUMN, spark_partition_id()
    )
    return materialize(blocks, scratch)


def _cumulative_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def running_sums_over_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Compute :func:`running_sums` on the output of :func:`assign_ordered_blocks`.

    The blocks must be range-partitioned by ``keys``, then ``order``.
    """
    terms = blocks.withColumns(dict(sums))
    block_totals = terms.groupBy(*keys, BLOCK_COLUMN).agg(
        *(F.sum(name).alias(name) for name in sums)
    )
    preceding_window = _preceding_blocks_window(keys)
    preceding_totals = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sums)
    )
    # Only the first group in a block can have rows in earlier blocks, so this table has fewer
    # rows than there are shuffle partitions, regardless of the number of groups.
    offsets = block_totals.select(
        *keys,
        BLOCK_COLUMN,
        when(count("*").over(preceding_window) > 0, preceding_totals).alias("_carry"),
    ).filter(col("_carry").isNotNull())

    block_window = _cumulative_window([BLOCK_COLUMN, *keys], order)
    # Each block was written as one file and gets its own task; hash partitioning would cause skew.
    return (
        terms.repartitionById(max(len(blocks.inputFiles()), 1), BLOCK_COLUMN)
        .withColumns({name: F.sum(name).over(block_window) for name in sums})
        .join(broadcast(offsets), [*keys, BLOCK_COLUMN], "left")
        .withColumns(
            {name: zeroifnull(name) + zeroifnull(f"_carry.{name}") for name in sums}
        )
        .drop(BLOCK_COLUMN, "_carry")
    )


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    scratch: Location | None = None,
) -> DataFrame:
    """Add an inclusive running sum per group for each expression in ``sums``. Nulls count as 0."""
    return running_sums_over_blocks(
        assign_ordered_blocks(df, [*keys, *order], scratch), keys, order, sums
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    scratch: Location | None = None,
) -> DataFrame:
    """Assign consecutive zero-based row numbers within each group, using one shuffle.

    ``keys`` must have low, fixed cardinality, like the partitions of a topic: the broadcast table
    of block offsets has at most one row per key value and task.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    position_cols = {
        BLOCK_COLUMN: spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    blocks = materialize(
        partitioned.sortWithinPartitions(*keys, *order).withColumns(position_cols),
        scratch,
    )
    block_stats = blocks.groupBy(*keys, BLOCK_COLUMN).agg(
        count("*").alias("rows"), F.min(output_col).alias("first")
    )
    offset = zeroifnull(F.sum("rows").over(_preceding_blocks_window(keys))) - col(
        "first"
    )
    offsets = block_stats.select(*keys, BLOCK_COLUMN, offset.alias("_shift"))
    return (
        blocks.join(broadcast(offsets), [*keys, BLOCK_COLUMN])
        .withColumn(output_col, col(output_col) + col("_shift"))
        .drop(BLOCK_COLUMN, "_shift")
    )


def with_prior_totals(
    df: DataFrame,
    key: str,
    value: Column,
    known_at: Column,
    asked_at: Column,
    keep: Sequence[str],
    asks: Column | bool = True,
    scratch: Location | None = None,
) -> DataFrame:
    """Compute each row's point-in-time ``known_count`` and ``known_sum`` of its key's values.

    The totals cover non-null values whose ``known_at`` is strictly before the row's ``asked_at``.
    Value and query events are sorted into one timeline, which costs a sort and avoids a self-join.
    The result contains the rows matching ``asks``, with the key and the columns in ``keep``.
    """
    is_value_event = col("_tells")
    exploded = df.withColumn("_tells", explode(lit([False, True])))
    events = exploded.filter(
        when(is_value_event, value.isNotNull()).otherwise(asks)
    ).select(
        key,
        "_tells",
        when(is_value_event, known_at).otherwise(asked_at).alias("_at"),
        # Salt the sort key so events with the same timestamp can be split across blocks.
        F.hash(*keep).alias("_spread"),
        when(is_value_event, value).alias("_value"),
        when(~is_value_event, struct(*keep)).alias("_row"),
    )
    sums = {"known_count": is_value_event.cast("bigint"), "known_sum": col("_value")}
    totals = running_sums(events, [key], ["_at", "_tells", "_spread"], sums, scratch)
    return totals.filter(~is_value_event).select(key, "_row.*", *sums)


def rolling_sum(
    df: DataFrame,
    key: str,
    position_col: str,
    value: str,
    window_size: int,
    output_col: str,
) -> DataFrame:
    """Add the rolling sum of ``value`` over the last ``window_size`` rows of each key.

    Positions must be consecutive per key and are split into chunks of ``window_size``. A row's
    frame is a prefix of its own chunk plus a suffix of the previous one, so each row is also
    replicated to the next chunk. No subtraction is used, so an outlier leaves no rounding error
    once it is outside the frame.
    """
    is_replica = col("_lent") == 1
    replicated = df.withColumn("_lent", explode(lit([0, 1]))).withColumns(
        {
            "_chunk": expr(f"{position_col} div {window_size}") + col("_lent"),
            "_slot": col(position_col) % window_size,
        }
    )
    chunk_window = Window.partitionBy(key, "_chunk")
    prefix_window = chunk_window.orderBy("_slot").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    suffix_window = chunk_window.orderBy(desc("_slot")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    prefix_sum = F.sum(when(~is_replica, col(value))).over(prefix_window)
    suffix_sum = F.sum(when(is_replica, col(value))).over(suffix_window)
    return (
        replicated.withColumn(output_col, prefix_sum + zeroifnull(suffix_sum))
        .filter(~is_replica)
        .drop("_lent", "_chunk", "_slot")
    )
