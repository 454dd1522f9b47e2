"""Task input metrics for testing how many times a job scans its data."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and sum its stages' input records. Cached reads count blocks, not rows."""
    jvm_context = spark.sparkContext._jsc.sc()
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group_id, "counted")
    try:
        action()
    finally:
        jvm_context.clearJobGroup()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in stages
    )
