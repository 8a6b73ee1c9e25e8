"""Collect shuffle, broadcast and input metrics from Spark's event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Metrics aggregated over all Spark jobs run in a ``with`` block."""

    shuffled_bytes: int = 0
    broadcast_rows: int = 0
    rows_read: int = 0
    operators: Counter[str] = field(default_factory=Counter)


@contextmanager
def measured_traffic(spark: SparkSession, folder: Path) -> Iterator[JobMetrics]:
    """Log Spark events to ``folder`` and yield metrics that are populated when the block exits."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    totals = JobMetrics()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield totals
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()

    accumulator_ids = set()
    accumulator_values = {}
    plans = {}
    with (folder / "events").open(encoding="utf-8") as lines:
        for event in map(json.loads, lines):
            if metrics := event.get("Task Metrics"):
                totals.shuffled_bytes += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                totals.rows_read += metrics["Input Metrics"]["Records Read"]
            if plan := event.get("sparkPlanInfo"):
                accumulator_ids.update(_iter_broadcast_counters(plan))
                plans[event["executionId"]] = plan
            accumulator_values.update(event.get("accumUpdates", []))
    totals.broadcast_rows = sum(
        accumulator_values.get(acc_id, 0) for acc_id in accumulator_ids
    )
    totals.operators.update(
        name for plan in plans.values() for name in _iter_operators(plan)
    )


def _iter_operators(plan: dict[str, Any]) -> Iterator[str]:
    yield plan["nodeName"].strip()
    for child in plan["children"]:
        yield from _iter_operators(child)


def _iter_broadcast_counters(plan: dict[str, Any]) -> Iterator[int]:
    for metric in plan["metrics"]:
        if (plan["nodeName"], metric["name"]) == (
            "BroadcastExchange",
            "number of output rows",
        ):
            yield metric["accumulatorId"]
    for child in plan["children"]:
        yield from _iter_broadcast_counters(child)
