"""Measure the cost of a Spark action using stage metrics from the driver's status store."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    stages: int
    read_rows: int
    shuffled_rows: int
    shuffled_bytes: int
    written_rows: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> StageMetrics:
    """Run `action` and sum the metrics of all stages executed during it, including those from other threads."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    tracked_ids = [
        stage_id
        for stage_id in stage_ids
        if spark.sparkContext.statusTracker().getStageInfo(stage_id)
    ]
    stages = [
        stage
        for stage in map(jvm_context.statusStore().lastStageAttempt, tracked_ids)
        if stage.numCompleteTasks()
    ]
    return StageMetrics(
        stages=len(stages),
        read_rows=sum(stage.inputRecords() for stage in stages),
        shuffled_rows=sum(stage.shuffleWriteRecords() for stage in stages),
        shuffled_bytes=sum(stage.shuffleWriteBytes() for stage in stages),
        written_rows=sum(stage.outputRecords() for stage in stages),
    )


def cached_rdd_ids(spark: SparkSession) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())
