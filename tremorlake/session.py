"""Session settings, and helpers for jobs that run several Spark actions."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, wraps
from pathlib import Path
from threading import RLock
from typing import Any
from zipfile import ZipFile

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Without this, a small cached batch keeps all shuffle partitions and writes one file per partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Upload only the state changes of each micro-batch when checkpointing.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs repeat many small plans, whose generated classes soon overflow the default cache of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

_SETTINGS_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If omitted, `master` comes from spark-submit."""
    builder = SparkSession.builder.appName("tremorlake")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    ship_package(spark.sparkContext)
    return spark


@cache
def ship_package(context: SparkContext) -> None:
    """Distribute this package to the executors once per context, so that they do not need it installed."""
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        archive_path = Path(SparkFiles.getRootDirectory()).with_name(
            f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        with ZipFile(archive_path, "x", strict_timestamps=False) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.write(module, module.relative_to(package_dir.parent))
        context.addPyFile(str(archive_path))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a SQL setting for a short block and restore the previous value on exit."""
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


def built_once[T](build: Callable[..., T]) -> Callable[..., T]:
    """Memoize an expensive expression builder per SparkContext."""
    cached_build = cache(lambda context, *args: build(*args))
    return wraps(build)(
        lambda *args: cached_build(SparkSession.active().sparkContext, *args)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a block and unpersist on exit.

    The cache is materialized eagerly, so the planner knows its actual size and broadcasts it only
    when it is small. Blocks lost with an executor are recomputed from their lineage.
    """
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions in a thread pool; return their results or raise the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
