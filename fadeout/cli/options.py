"""Shared CLI options, and helpers that resolve them to tables and folders."""

import argparse
import importlib
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fadeout.jobs.live import LIVE_AGGREGATES
from fadeout.operators.events import clean_events
from fadeout.operators.pages import discover_pages
from fadeout.schema import DEFAULT_FEATURE_PAGES
from fadeout.sources.event_table import EventTable, scan_events
from fadeout.sources.workspace import Workspace
from fadeout.streaming.queries import AVAILABLE_NOW, TAP_SINKS

Arguments = argparse.Namespace


def moment(text: str) -> datetime:
    """Parse an ISO date or datetime, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def plan(text: str) -> Callable[[SparkSession, str], DataFrame]:
    """Resolve a "module.function" string to a function under ``fadeout.plans``."""
    module_name, _, function_name = text.partition(".")
    try:
        return getattr(
            importlib.import_module(f"fadeout.plans.{module_name}"), function_name
        )
    except (AttributeError, ModuleNotFoundError) as error:
        raise argparse.ArgumentTypeError(f"there is no plan {text!r}") from error


OPTIONS = {
    "--workspace": {
        "required": True,
        "help": "shared folder of tables, checkpoints and models",
    },
    "--table-prefix": {"default": "", "help": "for example a database and a dot"},
    "--table": {"default": "events", "help": "name of the workspace's event table"},
    "--feature-table": {"default": "features", "help": "name of the feature table"},
    "--checkpoint": {
        "help": "the ingest's checkpoint folder; by default one in the workspace"
    },
    "--files": {
        "required": True,
        "help": "folder of JSON-lines export files, plain or gzipped",
    },
    "--topic": {
        "required": True,
        "help": "kafka://host:port/name[?option=value], or a folder",
    },
    "--start": {
        "choices": ["earliest", "latest"],
        "default": "earliest",
        "help": "first run only",
    },
    "--max-per-trigger": {
        "type": int,
        "help": "most messages (Kafka: 200) or files at a time",
    },
    "--trigger": {
        "help": f"an interval such as '20 seconds', or '{AVAILABLE_NOW}' to drain once"
    },
    "--reset": {
        "action": "store_true",
        "help": "start the table and its checkpoint anew",
    },
    "--raw": {
        "action": "store_true",
        "help": "show the messages' text instead of parsed events",
    },
    "--sink": {
        "choices": TAP_SINKS,
        "default": "console",
        "help": "where the copy goes",
    },
    "--path": {"help": "folder for a sink other than the console"},
    "--events": {
        "help": "a catalog table or Parquet path to read instead of the workspace's"
    },
    "--dates": {
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "partitions, as yyyyMMdd",
    },
    "--all-pages": {
        "action": "store_true",
        "help": "use every page found, not the usual ones",
    },
    "--model": {"help": "model folder; by default 'model' in the workspace"},
    "--history": {
        "required": True,
        "help": "table or path of the events from before the stream",
    },
    "--rescore": {
        "action": "store_true",
        "help": "also score changed users with the saved model",
    },
    "--file-megabytes": {
        "type": int,
        "default": 256,
        "help": "size to compact files to",
    },
    "--cutoff": {
        "type": moment,
        "required": True,
        "help": "when the forecast starts, in UTC",
    },
    "--horizon-days": {
        "type": int,
        "default": 14,
        "help": "how far the forecast looks ahead",
    },
    "--data": {
        "required": True,
        "help": "dataset folder, as fadeout.sources.dataset describes it",
    },
    "aggregate": {"choices": LIVE_AGGREGATES, "help": "the table to keep"},
    "plan": {
        "type": plan,
        "help": "a function under fadeout.plans, such as cohorts.churn_rate",
    },
}


def get_event_table(workspace: Workspace, args: Arguments) -> EventTable:
    return EventTable(workspace.table(args.table))


def get_ingest_checkpoint(workspace: Workspace, args: Arguments) -> str:
    return args.checkpoint or workspace.checkpoint(f"ingest_{args.table}")


def resolve_event_source(workspace: Workspace, args: Arguments) -> EventTable | str:
    return args.events or get_event_table(workspace, args)


def read_stored_events(workspace: Workspace, args: Arguments) -> DataFrame:
    return scan_events(workspace.spark, resolve_event_source(workspace, args))


def resolve_model_folder(workspace: Workspace, args: Arguments) -> str:
    return args.model or workspace.path("model")


def discover_feature_pages(workspace: Workspace, args: Arguments) -> Sequence[str]:
    if not args.all_pages:
        return DEFAULT_FEATURE_PAGES
    return discover_pages(clean_events(read_stored_events(workspace, args)))
