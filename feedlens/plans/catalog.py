"""Registry of all jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedlens.plans import (
    audience,
    comparisons,
    drilldown,
    exchange,
    experiment_metrics,
    experiment_reports,
    ingest,
    kpis,
    live,
    modelling,
    monitoring,
    reports,
    resampling,
    slices,
    split_checks,
    traffic,
    user_facts,
)

MODULES = (
    ingest,
    user_facts,
    slices,
    kpis,
    reports,
    audience,
    exchange,
    experiment_metrics,
    comparisons,
    resampling,
    split_checks,
    experiment_reports,
    traffic,
    monitoring,
    live,
    modelling,
    drilldown,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
