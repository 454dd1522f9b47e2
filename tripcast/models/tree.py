"""Batch training of a regression tree with Spark ML."""

import math
import re
from collections.abc import Iterator

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame

from tripcast.models.moments import Moments
from tripcast.models.payloads import MAX_DEPTH, MAX_LEAVES, MIN_LEAF_SAMPLES, TreeModel
from tripcast.schemas import FEATURES

THRESHOLDS_PER_FEATURE = 64
# Avoid small partitions, since each tree level requires a pass over all of them.
MIN_PARTITION_SAMPLES = 10_000
MAX_PARTITION_SAMPLES = 1_000_000

# Matches one node in Spark ML's toDebugString output, which lists nodes in pre-order.
_LISTED_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def _parse_subtree(matches: Iterator[tuple[str, str, str]], nodes: list[dict]) -> int:
    feature, threshold, value = next(matches)
    node = {"value": float(value)} if value else {"feature": int(feature)}
    node_index = len(nodes)
    nodes.append(node)
    if not value:
        left = _parse_subtree(matches, nodes)
        right = _parse_subtree(matches, nodes)
        node.update(threshold=float(threshold), left=left, right=right)
    return node_index


def extract_nodes(spark_model: DecisionTreeRegressionModel) -> list[dict]:
    """Convert a Spark ML tree to the payload node format, leaving thresholds unscaled."""
    matches = _LISTED_NODE.findall(spark_model.toDebugString)
    nodes = []
    if len(matches) != spark_model.numNodes:
        raise ValueError(
            f"read {len(matches)} of the {spark_model.numNodes} nodes that Spark ML lists"
        )
    _parse_subtree(iter(matches), nodes)
    return nodes


def fit_tree(
    samples: DataFrame, moments: Moments, max_leaves: int = MAX_LEAVES
) -> TreeModel:
    """Fit a regression tree that predicts ``duration``, given the samples and their moments.

    The samples must have unique trip ids and no missing values.
    """
    if not moments.count:
        return TreeModel(moments.scaler(), [{"value": 0.0}])
    # Spark ML picks split thresholds by sampling each partition. Repartition and sort by trip id
    # so that the tree depends only on the data, not on the input file layout.
    rows_per_core = moments.count / samples.sparkSession.sparkContext.defaultParallelism
    rows_per_partition = min(
        max(rows_per_core, MIN_PARTITION_SAMPLES), MAX_PARTITION_SAMPLES
    )
    num_partitions = max(1, round(moments.count / rows_per_partition))
    partitioned_df = samples.repartition(
        num_partitions, "trip_id"
    ).sortWithinPartitions("trip_id")
    regressor = DecisionTreeRegressor(
        featuresCol="vector",
        labelCol="duration",
        maxDepth=MAX_DEPTH,
        maxBins=THRESHOLDS_PER_FEATURE,
        minInstancesPerNode=max(
            MIN_LEAF_SAMPLES, math.ceil(moments.count / max_leaves)
        ),
        seed=0,
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="vector")
    spark_model = regressor.fit(assembler.transform(partitioned_df))
    return TreeModel.from_unscaled(moments.scaler(), extract_nodes(spark_model))
