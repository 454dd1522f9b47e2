"""Spark helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tripcast.llm.words import iter_text_blocks

# Assumes rows with a few numeric columns, which caps a broadcast at about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


class _ByValue:
    """A wrapper that unpickles as the wrapped object, even where its class is not importable."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model to the executors. Its size must be bounded by its own parameters."""
    return spark.sparkContext.broadcast(_ByValue(model))


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to blocks of complete texts.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(block) for block in iter_text_blocks(texts)])

    text_udf = arrow_udf(apply_to_blocks, return_type)
    return lambda text: text_udf(make_valid_utf8(text))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the row limit."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def row_struct() -> Column:
    """Nest all input columns in a ``row`` struct to avoid collisions with intermediate columns."""
    return struct("*").alias("row")


def row_key() -> Column:
    """Return a surrogate key that identifies a document even if its id is null or not unique."""
    return xxhash64("doc_id", "text", isnull("doc_id"), isnull("text"))


def doc_id_sort_key() -> Column:
    """Return a sort key that orders documents by id, nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
