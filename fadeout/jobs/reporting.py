"""Daily reporting job, aggregated by date and subscription level."""

from dataclasses import replace

from pyspark.sql import DataFrame

from fadeout.operators.activity import daily_report
from fadeout.operators.events import clean_events, filter_to_arrival_days
from fadeout.sources.event_table import EventTable
from fadeout.sources.tables import VersionedTable


def run_report_job(
    events: EventTable | DataFrame,
    target: VersionedTable,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Refresh the daily report from ``events``, and return the stored result.

    ``arrivals`` holds the events added since the last run, and must be a subset of ``events``.
    If provided, only the affected dates are rewritten, and event table scans are pruned to those
    dates' partitions. Distinct user counts are not additive, so each date is fully recomputed.
    """
    report_table = replace(target, partition_by=("date",))
    is_table = isinstance(events, EventTable)
    if arrivals is None or not report_table.exists():
        report_df = daily_report(
            clean_events(events.scan(discover=True) if is_table else events)
        )
        report_table.overwrite(report_df.repartition("date"))
    else:
        arrivals = clean_events(arrivals)
        candidate_events = events.scan_around(arrivals) if is_table else events
        report_df = daily_report(
            filter_to_arrival_days(clean_events(candidate_events), arrivals)
        )
        report_table.replace_partitions(report_df.repartition("date"))
    return report_table.read().select(*report_df.columns)
