"""Task and shuffle metrics for measuring the cost of Spark jobs independently of machine speed."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    """Task counts and shuffle write metrics, with one list entry per executed stage."""

    tasks: list[int] = field(default_factory=list)
    shuffled_rows: list[int] = field(default_factory=list)
    shuffled_bytes: list[int] = field(default_factory=list)


@contextmanager
def costs(spark: SparkSession) -> Iterator[StageMetrics]:
    """Collect stage metrics for jobs run in the `with` block. The metrics are populated when the block exits."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = StageMetrics()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds}):
        stage_info = sc.statusTracker().getStageInfo(stage_id)
        if stage_info and stage_info.numCompletedTasks:
            last_attempt = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.tasks.append(stage_info.numCompletedTasks)
            metrics.shuffled_rows.append(last_attempt.shuffleWriteRecords())
            metrics.shuffled_bytes.append(last_attempt.shuffleWriteBytes())
