"""Registry of all jobs, keyed by name.

A job is a public function in a package's ``queries`` module. It takes a session and a directory of
input tables, and returns a DataFrame.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from runrate.learning import queries as learning
from runrate.metrics import queries as metrics
from runrate.models import queries as models
from runrate.plans import queries as plans
from runrate.quality import queries as quality
from runrate.streaming import queries as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (models, quality, plans, metrics, streaming, learning)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
