"""Skew-resistant joins and cogroups of large DataFrames with small model or lookup tables."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tripcast.operators.running import number_rows
from tripcast.session import cached

MAX_INLINE_MODELS = 256
MAX_BROADCAST_ROWS = 200_000
ROWS_PER_TASK = 250_000
# Number of salt values per join key when the lookup table is too large to broadcast.
NUM_SALTS = 64


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join ``df`` to a narrow lookup table on possibly skewed keys, such as model or day.

    The lookup table is evaluated eagerly and broadcast if it has at most ``max_rows`` rows.
    A larger one is joined on a salted key.
    """
    lookup_rows = lookup.limit(max_rows + 1).toArrow()
    if len(lookup_rows) <= max_rows:
        small_lookup = df.sparkSession.createDataFrame(lookup_rows, lookup.schema)
        return df.join(broadcast(small_lookup), list(keys))
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), lit(NUM_SALTS)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"]).drop("_salt")


def cross_join_models(
    df: DataFrame,
    models: DataFrame,
    max_inline: int = MAX_INLINE_MODELS,
    renumber: str | None = None,
) -> DataFrame:
    """Cross join ``df`` with ``models``, adding each model's string and numeric columns.

    Up to ``max_inline`` models are inlined as a literal in the plan, which avoids a shuffle.
    A longer list is indexed and joined on that index.

    ``renumber`` names a column of zero-based row numbers. It is recomputed to number the output
    rows consecutively, ordered by input row and then by model name.
    """
    model_rows = models.limit(max_inline + 1).collect()
    if (num_models := len(model_rows)) <= max_inline:
        model_rows.sort(key=lambda row: (row.model is not None, row.model))
        model_array = array(
            *(struct(*map(lit, (*row, i))) for i, row in enumerate(model_rows))
        )
        element_type = models.schema.toNullable().add("_model_no", "long")
        joined = df.select("*", inline(model_array.cast(ArrayType(element_type))))
    else:
        indexed_models = number_rows(models, [], ["model"], "_model_no")
        num_models = indexed_models.count()
        model_indices = sequence(lit(0).cast("bigint"), lit(num_models - 1))
        replicated = df.withColumn("_model_no", explode(model_indices))
        joined = join_lookup(replicated, indexed_models, ["_model_no"])
    if renumber is not None:
        joined = joined.withColumn(
            renumber, col(renumber) * num_models + col("_model_no")
        )
    return joined.drop("_model_no")


def salted_cogroup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Apply ``func(bucket_rows, lookup_rows)`` to each salt bucket of each key.

    The caller must bound the number of lookup rows per key. Rows in ``df`` are counted per key, and
    hot keys are split into buckets of about ``rows_per_task`` rows, each with a full copy of that
    key's lookup rows.
    """
    num_buckets = ceil(count("*") / rows_per_task).alias("_lanes")
    salt = pmod(xxhash64(*df.columns), "_lanes")
    all_salts = explode(sequence(lit(0).cast("bigint"), col("_lanes") - 1))
    with cached(df.groupBy(*keys).agg(num_buckets)) as bucket_counts:
        left = join_lookup(df, bucket_counts, keys).select(
            *df.columns, salt.alias("_lane")
        )
        right = join_lookup(lookup, bucket_counts, keys).select(
            *lookup.columns, all_salts.alias("_lane")
        )
    # Re-alias the columns to avoid an ambiguous self-join error when both sides share lineage.
    right = right.toDF(*right.columns)
    cogrouped = left.groupBy(*keys, "_lane").cogroup(right.groupBy(*keys, "_lane"))
    return cogrouped.applyInArrow(
        lambda bucket_rows, lookup_rows: func(
            bucket_rows.drop_columns("_lane"), lookup_rows
        ),
        schema,
    )
