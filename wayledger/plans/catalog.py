"""Registry of jobs by name, built from the public functions of this package's job modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wayledger.plans.events import jobs as events
from wayledger.plans.journeys import jobs as journeys
from wayledger.plans.lifecycle import jobs as lifecycle
from wayledger.plans.loading import jobs as loading
from wayledger.plans.models import jobs as models
from wayledger.plans.monitoring import jobs as monitoring
from wayledger.plans.payments import jobs as payments
from wayledger.plans.quality import jobs as quality
from wayledger.plans.reservations import jobs as reservations
from wayledger.plans.streams import jobs as streams
from wayledger.plans.warehouse import jobs as warehouse

AREAS = (
    loading,
    warehouse,
    payments,
    reservations,
    quality,
    events,
    lifecycle,
    journeys,
    monitoring,
    models,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in AREAS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
