"""Helpers for creating a Spark session and running independent actions concurrently."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reports and micro-batches repeat the same small plans, so reuse generated code through the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8

_SETTINGS_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Results do not depend on them, so any session works."""
    builder = SparkSession.builder.appName("tidymart").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return add_library_to_worker_path(
        (builder.master(master) if master else builder).getOrCreate()
    )


def add_library_to_worker_path(spark: SparkSession) -> SparkSession:
    """Add this library's root to the Python workers' ``PYTHONPATH`` so they can import it without installation.

    This works on a single machine or with a shared checkout. On other clusters, ship the library with ``--py-files``.
    """
    root = str(Path(__file__).resolve().parents[1])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str], defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` and any ``defaults`` the user has not set, restoring the original config on exit."""
    with _SETTINGS_LOCK:
        original_conf = {
            key: spark.conf.get(key, None) for key in (*defaults, *settings)
        }
        for key, value in original_conf.items():
            spark.conf.set(key, settings.get(key) or value or defaults[key])
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Call ``action`` on each item in a thread pool, so that their Spark jobs share the cluster.

    All calls run to completion. If any fail, the exception of the first failed item in input order is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
