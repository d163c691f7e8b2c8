"""An object that outlives a task in the Python worker that runs it."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable
from typing import Any

import pyarrow as pa

_KEPT: dict[Callable, tuple[tuple, Any]] = {}


def per_worker(make: Callable, *args: Any) -> Any:
    """``make(*args)``, made once in each Python worker, so that what it has learned serves the worker's next tasks too.

    A worker keeps one object only; another one takes its place.
    """
    if make not in _KEPT or _KEPT[make][0] != args:
        release()
        _KEPT[make] = args, make(*args)
    return _KEPT[make][1]


def release() -> None:
    """Give the memory of what earlier tasks left in this worker back to the system."""
    _KEPT.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # Linux only
    if trim:
        trim(0)
