"""SparkSession setup and concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 12
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "2m"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Geometry processing is CPU-heavy per byte, so avoid coalescing small partitions aggressively.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A build generates several hundred classes, which a run reuses for every country.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def create_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("placeloom")
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already sets a limit.

    A Python worker holds a whole batch and its result in memory, and geometry rows grow with the size of
    their groups and cells, so batches need to be split well before they reach the row limit.
    """
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently, so small jobs can use the task slots that large ones leave idle.

    Returns results in submission order. A failure is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
