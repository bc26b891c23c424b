"""Spark session creation and configuration, with defaults tuned for the jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle to the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs add no custom classes, so codegen does not need a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # The jobs share many generated classes. Any evicted from the cache must be recompiled and warmed up again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster configuration and ``settings`` override ``DEFAULT_SPARK_SETTINGS``.

    Results do not depend on these settings, so the library also works with any other session.
    """
    overrides = {
        "spark.app.name": "starmart",
        **({"spark.master": master} if master else {}),
        **(settings or {}),
    }
    # Static settings cannot change once a session exists, so start the context first to read the cluster config.
    active_session = SparkSession.getActiveSession()
    current_conf = (
        active_session.conf
        if active_session
        else SparkContext.getOrCreate(SparkConf().setAll(overrides.items())).getConf()
    )
    missing_defaults = {
        key: value
        for key, value in DEFAULT_SPARK_SETTINGS.items()
        if current_conf.get(key, None) is None
    }
    return SparkSession.builder.config(map=missing_defaults | overrides).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``defaults`` not already set on the session, for the duration of the block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block. They also affect queries other threads start in that time."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as ``128MB`` or ``64k`` in bytes."""
    number, unit = re.fullmatch(
        r"(\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results. A failure is raised only after all jobs finish."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
