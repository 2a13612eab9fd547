"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lexmill.plans import books, mail, movies, news, profiling, search, stages, streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (books, movies, search, mail, news, streams, profiling, stages)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
