"""Test helper for measuring how many rows Spark collects on the driver for broadcasts."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_BROADCAST_ROWS = re.compile(
    r"<b>BroadcastExchange</b>[^\"]*?number of output rows: ([\d,]+)"
)


@contextmanager
def broadcast_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the row count of each broadcast executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_next_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId() + 1
            if status_store.executionsCount()
            else 0
        )

    row_counts = []
    first_execution_id = get_next_execution_id()
    yield row_counts
    for execution_id in range(first_execution_id, get_next_execution_id()):
        if status_store.execution(execution_id).isDefined():
            plan = status_store.planGraph(execution_id).makeDotFile(
                status_store.executionMetrics(execution_id)
            )
            row_counts += [
                int(count.replace(",", "")) for count in _BROADCAST_ROWS.findall(plan)
            ]
