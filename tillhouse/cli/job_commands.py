"""Commands to run individual jobs, inspect daily CSV deliveries and run streaming queries."""

import inspect
from argparse import Namespace
from datetime import date

from pyspark.sql.functions import col

from tillhouse.cli.options import (
    FILE_OPTIONS,
    OUTPUT_OPTIONS,
    SELECTION_OPTIONS,
    Command,
    UsageError,
    parse_file_mapping,
    parse_selection,
    output_result,
    option,
    get_docstring_summary,
)
from tillhouse.ingest import inspection
from tillhouse.ingest.inference import infer_types
from tillhouse.ingest.loader import read_deliveries
from tillhouse.jobs import discover_jobs
from tillhouse.models.selection import NO_FILTER
from tillhouse.schemas import RAW_SCHEMAS
from tillhouse.session import start_session
from tillhouse.sources.storage import join_path
from tillhouse.streaming.inbox import ITEM_STREAMS, STREAMS, create_stream
from tillhouse.streaming.runner import FILES_PER_BATCH, StreamRunner

_INSPECTION_REPORTS = {
    "types": lambda records: infer_types(records, "export_date").orderBy(
        *inspection.FILE, "position"
    ),
    "columns": inspection.check_columns,
    "drift": lambda records: inspection.detect_schema_drift(
        infer_types(records, "export_date")
    ),
    "rejects": lambda records: inspection.validate_records(records)
    .where("reason IS NOT NULL")
    .drop("layout"),
    "changed-orders": lambda records: inspection.diff_snapshots(
        records.where(col("table_name") == "orders"), RAW_SCHEMAS["orders"], "order_id"
    ),
}

# ``run`` options that are passed to the job as keyword arguments of the same name.
_JOB_PARAMETERS = {
    "target": option(
        "--target", "the folder in which the job keeps its tables", metavar="FOLDER"
    ),
    "n": option("--top", "how many categories to list", type=int, dest="n"),
    "cutoff": option(
        "--cutoff", "learn from the rows before this date", type=date.fromisoformat
    ),
    "as_of": option(
        "--as-of", "the last day whose load is due", type=date.fromisoformat
    ),
    "months": option(
        "--months",
        "one date in each month to reload",
        type=date.fromisoformat,
        nargs="+",
    ),
    "suite_folder": option(
        "--suite-folder", "a local folder of JSON rule suites", metavar="FOLDER"
    ),
    "strict": option(
        "--strict", "fail if any check fails", action="store_true", default=None
    ),
}


def _list_jobs(_given: Namespace) -> None:
    """List the jobs that can be run."""
    jobs = discover_jobs()
    width = max(map(len, jobs))
    for name, job in jobs.items():
        print(f"{name:{width}}  {get_docstring_summary(job).replace('``', '')}")


def _run(given: Namespace) -> None:
    """Run one job on an input folder, such as a warehouse's 'raw' folder."""
    job = discover_jobs().get(given.job)
    if job is None:
        raise UsageError(f"there is no job {given.job}; see 'tillhouse jobs'")
    job_kwargs = {
        name: getattr(given, name)
        for name in _JOB_PARAMETERS
        if getattr(given, name) is not None
    }
    if (selection := parse_selection(given)) != NO_FILTER:
        job_kwargs["selection"] = selection
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise UsageError(f"{given.job} takes no {' or '.join(sorted(unsupported))}")
    output_result(job(start_session(), given.data_dir, **job_kwargs), given)


def _inspect(given: Namespace) -> None:
    """Inspect the daily CSV folders without ingesting them."""
    output_result(
        _INSPECTION_REPORTS[given.report](
            read_deliveries(start_session(), given.root, parse_file_mapping(given))
        ),
        given,
    )


def _stream(given: Namespace) -> None:
    """Start or resume a streaming query that reads files from an inbox folder."""
    if given.name in ITEM_STREAMS and not given.data_dir:
        raise UsageError(f"the stream {given.name} needs --data-dir")
    table_path = join_path(given.folder, "table")
    checkpoint_path = join_path(given.folder, "checkpoint")
    stream = create_stream(
        start_session(),
        given.name,
        given.inbox,
        table_path,
        given.data_dir,
        given.files_per_batch,
    )
    stream.start(StreamRunner(checkpoint_path, given.interval)).awaitTermination()
    output_result(stream.read(), given)


_JOB_OPTIONS = (
    option("job", "the job's name"),
    option("data_dir", "the input folder"),
    *_JOB_PARAMETERS.values(),
)
_INSPECTION_OPTIONS = (
    option("report", "what to look for", choices=_INSPECTION_REPORTS),
    option("root", "the folder that holds one folder yyyy-mm-dd per day"),
)
_STREAM_OPTIONS = (
    option("name", "the stream", choices=STREAMS),
    option("inbox", "the folder in which files arrive, in one folder per table"),
    option("folder", "where the stream keeps its table and its progress"),
    option(
        "--data-dir",
        "an input folder with the tables that stand still",
        metavar="FOLDER",
    ),
    option(
        "--interval",
        "keep running, with a batch every '1 minute' or the like (default: catch up and end)",
    ),
    option(
        "--files-per-batch",
        "files per batch at most (default: %(default)s)",
        type=int,
        default=FILES_PER_BATCH,
    ),
)

COMMANDS = (
    Command(
        "inspect", _inspect, [*_INSPECTION_OPTIONS, *FILE_OPTIONS, *OUTPUT_OPTIONS]
    ),
    Command("stream", _stream, [*_STREAM_OPTIONS, *OUTPUT_OPTIONS]),
    Command("jobs", _list_jobs),
    Command("run", _run, [*_JOB_OPTIONS, *SELECTION_OPTIONS, *OUTPUT_OPTIONS]),
)
