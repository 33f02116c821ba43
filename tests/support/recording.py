"""Record the Spark jobs, shuffle metrics and query plans of a ``with`` block using a temporary event log."""

import json
import re
import tempfile
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

_UNSCALABLE_NODE_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
_PYTHON_NODE_PATTERN = "Python|Pandas|Arrow"


@dataclass
class RecordedExecution:
    jobs: int = 0
    shuffled_rows: int = 0
    plans: dict = field(default_factory=dict)
    """The final plan of every executed query, including writes and checkpoints."""

    def nodes(self, pattern):
        """Return the nodes, across all plans, whose name matches ``pattern``."""
        return [
            node
            for plan in self.plans.values()
            for node in walk_plan(plan)
            if re.search(pattern, node["nodeName"])
        ]

    def assert_sound(self, python_allowed=False):
        assert self.plans, "nothing was run"
        disallowed_nodes = self.nodes(
            _UNSCALABLE_NODE_PATTERN
            if python_allowed
            else f"{_UNSCALABLE_NODE_PATTERN}|{_PYTHON_NODE_PATTERN}"
        )
        assert not disallowed_nodes, [node["simpleString"] for node in disallowed_nodes]


def walk_plan(node):
    """Yield a plan node and all its descendants."""
    yield node
    for child in node["children"]:
        yield from walk_plan(child)


@contextmanager
def recorded(spark):
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    execution = RecordedExecution()
    with tempfile.TemporaryDirectory() as log_dir:
        conf = context.getConf()
        for option in ("compress", "rolling.enabled"):
            conf.set(f"spark.eventLog.{option}", "false")
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            context.hadoopConfiguration(),
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield execution
        finally:
            context.listenerBus().waitUntilEmpty(60_000)
            context.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "work").open(encoding="utf-8") as events:
            for event in map(json.loads, events):
                execution.jobs += event["Event"] == "SparkListenerJobStart"
                if "Task Metrics" in event:
                    execution.shuffled_rows += event["Task Metrics"][
                        "Shuffle Write Metrics"
                    ]["Shuffle Records Written"]
                if "sparkPlanInfo" in event:
                    execution.plans[event["executionId"]] = event["sparkPlanInfo"]
