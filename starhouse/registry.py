"""Registry of all jobs that run on a directory of source tables, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame

from starhouse.analytics import jobs as analytics
from starhouse.gold import jobs as gold
from starhouse.incremental import jobs as incremental
from starhouse.models import jobs as models
from starhouse.quality import jobs as quality
from starhouse.silver import jobs as silver
from starhouse.streaming import jobs as streaming

# A job is a public function defined in a ``jobs`` module and annotated to return a DataFrame.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (silver, gold, quality, analytics, incremental, streaming, models)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and signature(function).return_annotation is DataFrame
}
