"""Registry of all jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wellstead.plans.loads import jobs as loads
from wellstead.plans.maps import jobs as maps
from wellstead.plans.production import jobs as production
from wellstead.plans.rates import jobs as rates
from wellstead.plans.registry import jobs as registry
from wellstead.plans.wells import jobs as wells
from wellstead.streaming import jobs as streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (loads, rates, registry, production, wells, maps, streams)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
