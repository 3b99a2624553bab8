"""Every query and job of :mod:`eventide.plans` by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from eventide.plans import app_events, carts, devices, hooks, json_jobs, line_inputs, orders, streams, text_inputs, traffic, users

_MODULES = [app_events, json_jobs, line_inputs, text_inputs, traffic, users, devices, orders, streams, carts, hooks]
_HELPERS = {"app_events", "locations", "parsed_events", "text_lines", "topic_values", "users", "topic_tokens", "kv_sink"}


def jobs() -> dict[str, Callable]:
    """Public functions taking ``(spark, data_dir, ...)`` and returning a DataFrame."""
    out: dict[str, Callable] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "start_", "update_")) or name in _HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out
