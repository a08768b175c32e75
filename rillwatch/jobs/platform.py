"""End-to-end pipeline: enrichment, neighbourhood alerting and archiving, connected by topics."""

from dataclasses import replace
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from rillwatch.jobs.alerting import start_neighborhood_alerts
from rillwatch.jobs.archiving import start_archiving
from rillwatch.jobs.enrichment import (
    DEFAULT_PARSING_CONFIG,
    ParsingConfig,
    start_enrichment,
)
from rillwatch.operators.neighborhood import DEFAULT_RULE, AlertRule
from rillwatch.sources.topics import EARLIEST
from rillwatch.streaming.runs import StreamRun, await_all


def start_platform(
    run: StreamRun,
    *,
    packets: str,
    updates: str,
    measurements: str,
    alerts: str,
    archive: str,
    quarantine: str,
    snapshot: str | None = None,
    conventions: ParsingConfig = DEFAULT_PARSING_CONFIG,
    rule: AlertRule = DEFAULT_RULE,
    fresh: bool = False,
) -> list[StreamingQuery]:
    """Start the three jobs that enrich packets, generate alerts and archive the results.

    Each job has its own checkpoint subfolder (``enrichment``, ``alerting``, ``archiving``) and can
    be restarted from it independently. Without a trigger the jobs run sequentially, so that each
    one reads the complete output of the previous one.
    """
    enrichment_job = partial(
        start_enrichment,
        run.child("enrichment"),
        packets=packets,
        updates=updates,
        quarantine=quarantine,
        snapshot=snapshot,
        conventions=conventions,
    )
    # Downstream jobs start from the earliest offsets so they miss nothing the first job ingests.
    downstream_run = replace(run, start=EARLIEST)
    shared_kwargs = {"alerts": alerts, "order_by_arrival_time": True}
    alerting_job = partial(
        start_neighborhood_alerts,
        downstream_run.child("alerting"),
        rule=rule,
        **shared_kwargs,
    )
    archiving_job = partial(
        start_archiving,
        downstream_run.child("archiving"),
        updates=updates,
        archive=archive,
        fresh=fresh,
        **shared_kwargs,
    )

    queries: list[StreamingQuery] = []
    for start_job in (enrichment_job, alerting_job, archiving_job):
        queries += start_job(measurements=measurements)
        if run.trigger is None:
            await_all(queries)
    return queries
