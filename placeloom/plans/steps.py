"""Lazy, memoized steps of a job."""

from collections import defaultdict
from collections.abc import Callable
from functools import partial
from threading import Lock

from pyspark.sql import SparkSession

from placeloom.session import run_concurrently


class Steps:
    """Base of a job whose intermediate results are attributes declared with `step`."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._results, self._locks = {}, defaultdict(Lock)

    def prepare(self, *names: str) -> None:
        """Compute independent steps side by side."""
        run_concurrently(self.spark, [partial(getattr, self, name) for name in names])


def step(compute: Callable) -> property:
    """Like `functools.cached_property`, but computed only once even if several threads ask."""

    def get(job: Steps) -> object:
        with job._locks[compute.__name__]:
            if compute.__name__ not in job._results:
                job._results[compute.__name__] = compute(job)
        return job._results[compute.__name__]

    return property(get, doc=compute.__doc__)
