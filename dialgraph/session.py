"""SparkSession setup and helpers for caching, configuration and concurrent actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark measures skew in compressed bytes, and rows that share a hot key compress very well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Iterations and batches rerun the same few hundred plans. These settings let them reuse
    # generated code and avoid capturing a Python stack trace for every expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    name: str = "dialgraph", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partitions are left to the launcher."""
    merged_settings = DEFAULT_SETTINGS | (settings or {})
    return SparkSession.builder.appName(name).config(map=merged_settings).getOrCreate()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_isolated_session(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext whose overrides do not affect other sessions.

    It inherits the caller's configuration, except for static settings fixed at startup. A session
    returned by a repeated ``getOrCreate`` call may hold different values for those.
    """
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        # Checking ``isModifiable`` would also exclude settings unknown to Spark, such as file
        # system options.
        try:
            isolated_session.conf.set(key, value)
        except AnalysisException as exc:
            if "CANNOT_MODIFY" not in (exc.getCondition() or ""):
                raise
    for key, value in settings.items():
        isolated_session.conf.set(key, value)
    return isolated_session


def together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], Any]) -> Iterator[None]:
    """Run a Spark action in a background thread and wait for it when the context exits."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
        future.result()
