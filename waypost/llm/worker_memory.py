"""Helpers for releasing unused memory in Python workers, which Spark reuses across jobs."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable
from threading import Timer
from typing import Any

import pyarrow as pa


def release_unused() -> None:
    """Return unused memory to the OS from Arrow's memory pool and, if available, glibc's allocator."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


class ExpiringCache:
    """Single-entry cache for the latest ``loader`` result, evicted after ``idle_seconds`` without access."""

    def __init__(self, loader: Callable[[Hashable], Any], idle_seconds: float):
        self._make = loader
        self._idle_seconds = idle_seconds
        self._held: dict[Hashable, Any] = {}
        self._timer = Timer(idle_seconds, self._drop)

    def __call__(self, key: Hashable) -> Any:
        self._timer.cancel()
        value = self._held.get(key) or self._make(key)
        self._held = {key: value}
        self._timer = Timer(self._idle_seconds, self._drop)
        self._timer.daemon = True
        self._timer.start()
        return value

    def _drop(self) -> None:
        self._held = {}
        release_unused()
