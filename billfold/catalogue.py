"""Registry of the named queries that the CLI can run on a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from billfold.audits import queries as audits
from billfold.documents import queries as documents
from billfold.incremental import queries as incremental
from billfold.jobs import queries as jobs
from billfold.learning import queries as learning
from billfold.model import queries as model
from billfold.plans import queries as plans
from billfold.reports import queries as reports
from billfold.streaming import queries as streaming
from billfold.vendors import queries as vendors

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    documents,
    plans,
    jobs,
    model,
    reports,
    audits,
    vendors,
    incremental,
    streaming,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return every public function of the packages' ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
