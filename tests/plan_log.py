"""Read executed physical plans from the Spark event log."""

import json
import re
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.util import PythonEvalType

_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
_UNPARTITIONED_WINDOW = re.compile(
    r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindow)"
)
_ARROW_SCALAR_UDF = re.compile(
    rf"ArrowEvalPython .*, {PythonEvalType.SQL_ARROW_BATCHED_UDF}$"
)


class PlanLog:
    """Tails a session's event log, which also covers eagerly executed queries and micro-batches."""

    def __init__(self, spark: SparkSession, log_dir: Path):
        self._events = spark.sparkContext._jsc.sc().listenerBus()
        (self._path,) = log_dir.glob("*.inprogress")
        self._events.waitUntilEmpty()
        self._start = self._path.stat().st_size

    def steps(self) -> Iterator[str]:
        """Yield the description of each plan operator logged since this object was created."""
        self._events.waitUntilEmpty()
        with self._path.open("rb") as log:
            log.seek(self._start)
            for line in log:
                if b'"sparkPlanInfo"' in line:
                    nodes = [json.loads(line)["sparkPlanInfo"]]
                    for node in nodes:
                        nodes += node["children"]
                        yield node["simpleString"]

    def shuffled_bytes(self) -> int:
        """Return the total shuffle bytes written by all tasks since this object was created."""
        self._events.waitUntilEmpty()
        with self._path.open("rb") as log:
            log.seek(self._start)
            return sum(
                map(int, re.findall(rb'"Shuffle Bytes Written":(\d+)', log.read()))
            )

    def unscalable_steps(self) -> list[str]:
        """Return any cross joins, row-at-a-time Python UDFs and unpartitioned (single-task) windows."""
        steps = list(self.steps())
        assert steps
        patterns = (_UNPARTITIONED_WINDOW, _ARROW_SCALAR_UDF)
        return [
            s
            for s in steps
            if s.startswith(_UNSCALABLE_OPERATORS) or any(p.search(s) for p in patterns)
        ]
