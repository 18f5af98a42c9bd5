"""Registry of jobs that can be run by name, individually or concurrently on the same input."""

import inspect
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame

from tillstream.streaming import (
    carts,
    conversion,
    core,
    customers,
    ingest,
    lateness,
    products,
)
from tillstream.streaming.job import (
    JobBuilder,
    StreamJob,
    running,
    stop_between_batches,
)
from tillstream.streaming.sinks import ConsoleSink

_HEALTH_CHECK_SECONDS = 0.2


@dataclass(frozen=True)
class JobSpec:
    """A job's builder function and input source.

    :param printable: whether the job's micro-batches are its final output and can be sent to the
        console sink. Other jobs depend on their persisted tables to compute a result.
    """

    build: JobBuilder
    source: Literal["events", "ticks"] = "events"
    printable: bool = True

    def takes(self, option: str) -> bool:
        """Return whether the job builder has a parameter with the given name."""
        return option in inspect.signature(self.build).parameters


JOBS: Mapping[str, JobSpec] = {
    "rate_events": JobSpec(core.tick_events_job, "ticks"),
    "rate_purchases": JobSpec(core.tick_purchases_job, "ticks"),
    "file_events": JobSpec(core.pass_through_job),
    "event_type_totals": JobSpec(core.type_totals_job),
    "tumbling_event_counts": JobSpec(core.tumbling_counts_job),
    "sliding_event_counts": JobSpec(core.sliding_counts_job),
    "customer_segments": JobSpec(customers.window_segments_job),
    "segment_sizes_per_window": JobSpec(customers.segment_sizes_job),
    "user_sessions": JobSpec(customers.sessions_job),
    "approx_window_users": JobSpec(customers.window_users_job),
    "purchase_feed": JobSpec(products.purchase_feed_job),
    "category_window_revenue": JobSpec(products.category_revenue_job),
    "approx_purchase_prices": JobSpec(products.purchase_prices_job),
    "dedup_event_stream": JobSpec(ingest.dedup_job),
    "abandoned_cart_alerts": JobSpec(carts.cart_alerts_job),
    "clock_skew_guard": JobSpec(lateness.guarded_counts_job),
    "clock_skew_quarantine": JobSpec(lateness.clock_quarantine_job),
    "late_event_capture": JobSpec(lateness.late_events_job, printable=False),
    "window_counts_repair": JobSpec(lateness.repaired_counts_job, printable=False),
    "compact_event_archive": JobSpec(ingest.archive_job, printable=False),
    "user_totals_upsert": JobSpec(customers.user_totals_job, printable=False),
    "current_segment_upsert": JobSpec(customers.current_segment_job, printable=False),
    "segment_history": JobSpec(customers.segment_history_job, printable=False),
    "product_latest_upsert": JobSpec(products.product_facts_job, printable=False),
    "approx_category_reach": JobSpec(products.category_reach_job, printable=False),
    "trending_products": JobSpec(products.trending_job, printable=False),
    "open_cart_changes": JobSpec(carts.open_cart_changes_job, printable=False),
    "online_conversion_model": JobSpec(
        conversion.online_conversion_job, printable=False
    ),
}

TICK_JOBS = ("rate_events", "rate_purchases")
FILE_JOBS = (
    "file_events",
    "event_type_totals",
    "tumbling_event_counts",
    "sliding_event_counts",
    "customer_segments",
)


def build_jobs(
    job_names: Sequence[str],
    home: str,
    *,
    events: DataFrame | None = None,
    ticks: DataFrame | None = None,
    printing: bool = False,
    options: Mapping[str, object] | None = None,
) -> dict[str, StreamJob]:
    """Build the named jobs without starting them, each in its own subdirectory of ``home``.

    :param printing: print each batch to the console instead of storing it. This uses separate
        checkpoints, so a console run never causes the stored output to miss batches.
    :param options: arguments such as ``size`` or ``delay``, passed to each job that accepts them.
    """
    sources = {"events": events, "ticks": ticks}
    for name in job_names:
        if name not in JOBS:
            raise ValueError(f"unknown job {name!r}; choose from {', '.join(JOBS)}")
        if sources[JOBS[name].source] is None:
            raise ValueError(f"{name} needs a stream of {JOBS[name].source}")
        if printing and not JOBS[name].printable:
            raise ValueError(f"{name} keeps a table and has no batches to print")
    options = options or {}
    if unknown_options := [
        key for key in options if not any(JOBS[name].takes(key) for name in job_names)
    ]:
        raise ValueError(
            f"none of these jobs has the option {', '.join(unknown_options)}"
        )
    jobs = {}
    for name in job_names:
        spec = JOBS[name]
        kwargs = {key: value for key, value in options.items() if spec.takes(key)}
        job_dir = f"{home}/{name}-printed" if printing else f"{home}/{name}"
        job = spec.build(sources[spec.source], job_dir, **kwargs)
        jobs[name] = (
            job.sending_to(ConsoleSink(f"{name}, batch", truncate=False))
            if printing
            else job
        )
    return jobs


def run_until(
    jobs: Mapping[str, StreamJob],
    stop_event: threading.Event,
    trigger_interval: timedelta | None = None,
) -> None:
    """Run jobs concurrently until ``stop_event`` is set. If one fails, stop all and re-raise."""
    with running(jobs.values(), lambda job: job.start(trigger_interval)) as queries:
        while not stop_event.wait(_HEALTH_CHECK_SECONDS) and all(
            query.isActive for query in queries
        ):
            continue
        for query in queries:
            if (error := query.exception()) is not None:
                raise error
        stop_between_batches(queries)
