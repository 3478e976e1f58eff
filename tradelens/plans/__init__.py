"""Runnable jobs: each reads the extracts from a folder and returns or writes
the result of one report query."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

REPORT_MODULES = ["queries", "streams"]


def report_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Job name -> function of ``(spark, source_dir)``; further parameters have
    defaults. Without ``modules``, the jobs of all report modules."""
    found = {}
    for module in modules or [import_module(f"{__name__}.{name}") for name in REPORT_MODULES]:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            first, rest = [*inspect.signature(fn).parameters][:2], [*inspect.signature(fn).parameters.values()][2:]
            own = fn.__module__ == module.__name__ and not name.startswith("_")
            if own and first == ["spark", "source_dir"] and all(p.default is not p.empty for p in rest):
                found[name] = fn
    return found
