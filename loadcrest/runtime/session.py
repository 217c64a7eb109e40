"""Spark session defaults for these jobs, and a helper for running actions concurrently."""

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource
from pyspark.sql.types import ArrayType, StructType

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs on wide tables generate more classes than the default codegen cache holds, which forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The jobs produce the same results on any other session."""
    builder = SparkSession.builder.appName("loadcrest").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size from the session config, such as '10MB' or '-1', into bytes."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where AQE cannot adjust it: the configured value, or else one per core."""
    sc = spark.sparkContext
    # A cluster may not have all its executors yet, so use Spark's default as the lower bound there.
    default_partitions = (
        sc.defaultParallelism
        if sc.master.startswith("local")
        else max(sc.defaultParallelism, 200)
    )
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None) or default_partitions
    )


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(ArrayType(struct_type.toNullable()))))
        .filter("false")
    )


def register_data_source(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a Python data source with the session and return its format name."""
    # Spark looks these formats up in the calling thread's active session, and a new thread has none.
    getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    spark.dataSource.register(source)
    return source.name()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
