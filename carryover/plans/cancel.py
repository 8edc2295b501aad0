"""Cancelling a group of loads while it runs."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_current = threading.local()


class Cancelled(RuntimeError):
    """Raised in a load whose group was cancelled."""


class Cancellation:
    """Stops the loads of a group, called from another thread than theirs.

    ``cancel`` ends the Spark jobs that run under this object's tag until every
    load has stopped.  A load between two jobs stops before it writes.
    """

    def __init__(self, spark: SparkSession):
        self.context = spark.sparkContext
        self.tag = f"carryover-{uuid.uuid4().hex}"
        self._requested = threading.Event()
        self._changed = threading.Condition()
        self._running = 0

    @property
    def requested(self) -> bool:
        return self._requested.is_set()

    def cancel(self) -> None:
        self._requested.set()
        with self._changed:
            while self._running:  # a load may start another job while one is being ended
                self.context.cancelJobsWithTag(self.tag)
                self._changed.wait(timeout=0.1)

    @contextmanager
    def watch(self) -> Iterator[None]:
        """Run a load of this thread under the tag."""
        with self._changed:
            self._running += 1
        self.context.addJobTag(self.tag)
        _current.cancellation = self
        try:
            yield
        finally:
            _current.cancellation = None
            self.context.removeJobTag(self.tag)
            with self._changed:
                self._running -= 1
                self._changed.notify_all()


@contextmanager
def writing() -> Iterator[None]:
    """Around every write of a load: not begun once its group is cancelled."""
    cancellation = getattr(_current, "cancellation", None)
    if cancellation is not None and cancellation.requested:
        raise Cancelled("cancelled before writing")
    yield
