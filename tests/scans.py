"""Test helper for measuring how many rows Spark reads from files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def scanned_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the input record count of each stage run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.dagScheduler().nextStageId()

    counts, first_stage_id = [], get_next_stage_id()
    yield counts
    for stage_id in range(first_stage_id, get_next_stage_id()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            counts.append(
                jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
            )
