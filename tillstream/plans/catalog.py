"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import (
    audits,
    basics,
    core,
    ingestion,
    lateness,
    predictions,
    products,
    recovery,
    segments,
    shoppers,
    traffic,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    core,
    recovery,
    lateness,
    ingestion,
    audits,
    traffic,
    segments,
    shoppers,
    products,
    predictions,
    basics,
)

# Every public function defined in these modules is registered as a plan.
PLANS: dict[str, Plan] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def specification(name: str) -> str | None:
    """Return a plan's reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(PLANS[name]), f"{name.upper()}_SQL", None)
