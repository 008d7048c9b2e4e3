"""A single-writer lock on plain shared storage that expires if its holder is killed."""

import threading
import time
from types import TracebackType

from pyspark.sql import SparkSession

from placeloom.storage.files import ManagedFolder

RENEWALS_PER_LIFETIME = 30


class LeaseError(RuntimeError):
    """Another writer holds the lease, or this one has lost it."""


class Lease:
    """A lease held for the duration of a `with` block and renewed through a heartbeat file.

    A writer registers itself before checking for others, so two can never both acquire the lease. If it
    finds a recent heartbeat, it polls it: a renewal means the holder is alive and acquisition fails, while
    no renewal for `lifetime` seconds means the holder is dead. Heartbeats use the file system's clock.
    """

    def __init__(self, spark: SparkSession, folder: str, lifetime: float = 60.0):
        self._spark = spark
        self._folder = folder
        self._lifetime = lifetime
        self._interval = lifetime / RENEWALS_PER_LIFETIME

    def __enter__(self) -> "Lease":
        self._own = ManagedFolder(self._spark, self._folder, "holder")
        self._renewed_at, self._lapsed = time.monotonic(), False
        self._released = threading.Event()
        self._renew()
        self._heart = threading.Thread(target=self._keep_renewing, daemon=True)
        self._heart.start()
        try:
            self._outlast_rivals()
        except BaseException:
            self._release()
            raise
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ):
        self._release()

    def check(self) -> None:
        """Raise `LeaseError` if the heartbeat stalled long enough for another writer to acquire the lease."""
        if self._lapsed or time.monotonic() - self._renewed_at > self._lifetime:
            raise LeaseError(f"the lease in {self._folder} has lapsed")

    def _renew(self) -> None:
        self._own.write_text(f"{self._own.path}/heartbeat", "alive")
        self._lapsed |= time.monotonic() - self._renewed_at > self._lifetime
        self._renewed_at = time.monotonic()

    def _keep_renewing(self) -> None:
        while not self._released.wait(self._interval):
            self._renew()

    def _release(self) -> None:
        self._released.set()
        self._heart.join()
        self._own.discard()

    def _recent_rivals(self) -> dict[str, float]:
        heartbeats = {
            holder: self._own.modified_times(f"{self._folder}/{holder}").get(
                "heartbeat", created_at
            )
            for holder, created_at in self._own.modified_times(self._folder).items()
        }
        now = heartbeats.pop(self._own.name)
        return {
            holder: heartbeat
            for holder, heartbeat in heartbeats.items()
            if now - heartbeat < self._lifetime
        }

    def _outlast_rivals(self) -> None:
        initial_heartbeats = heartbeats = self._recent_rivals()
        while heartbeats:
            if any(
                heartbeat != initial_heartbeats.get(holder)
                for holder, heartbeat in heartbeats.items()
            ):
                raise LeaseError(f"another run holds the lease in {self._folder}")
            time.sleep(self._interval)
            self.check()
            heartbeats = self._recent_rivals()
