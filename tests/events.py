"""Helpers to capture and inspect Spark's event log while an action runs."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def capture_spark_events(spark: SparkSession, action: Callable) -> list[dict]:
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        return [
            json.loads(line)
            for line in Path(log_dir, "events").read_bytes().splitlines()
        ]


def count_rows_read(spark: SparkSession, action: Callable) -> int:
    """Return the number of rows read by an action's file scans."""
    task_metrics = (
        event["Task Metrics"]
        for event in capture_spark_events(spark, action)
        if "Task Metrics" in event
    )
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def count_shuffle_bytes(spark: SparkSession, action: Callable) -> int:
    """Return the number of shuffle bytes written by an action."""
    task_metrics = (
        event["Task Metrics"]
        for event in capture_spark_events(spark, action)
        if "Task Metrics" in event
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )


def capture_physical_plans(spark: SparkSession, action: Callable) -> str:
    """Return all physical plans executed by an action, as a single string."""
    return "\n".join(
        event.get("physicalPlanDescription", "")
        for event in capture_spark_events(spark, action)
    )
