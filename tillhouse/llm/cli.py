"""Command-line interface for the corpus operators."""

import inspect
from argparse import Namespace
from collections.abc import Sequence

from tillhouse.cli import dispatch
from tillhouse.cli.options import (
    OUTPUT_OPTIONS,
    Command,
    UsageError,
    output_result,
    option,
    get_docstring_summary,
)
from tillhouse.llm import jobs
from tillhouse.llm.web.derivatives import write_derivatives
from tillhouse.llm.web.warc import read_records
from tillhouse.session import start_session

_JOBS = {
    job.__name__: job
    for job in (
        jobs.html_extraction,
        jobs.language_id,
        jobs.quality_scores,
        jobs.exact_dedup,
        jobs.simhash_dedup,
        jobs.top_k_search,
        jobs.bpe_round_trip,
        jobs.sequence_packing,
        jobs.shuffled_shards,
    )
}

# Options of ``run`` that are passed to the job as keyword arguments of the same name.
_JOB_PARAMETERS = {
    "tokenizer_dir": option(
        "--tokenizer-dir", "the folder of vocabulary files", metavar="FOLDER"
    ),
    "output_dir": option(
        "--shard-dir",
        "the folder in which the shards stay",
        metavar="FOLDER",
        dest="output_dir",
    ),
}


def _list_jobs(_given: Namespace) -> None:
    """List the jobs that can be run."""
    width = max(map(len, _JOBS))
    for name, job in _JOBS.items():
        print(f"{name:{width}}  {get_docstring_summary(job)}")


def _run(given: Namespace) -> None:
    """Run one operator on a full table from an input directory."""
    job = _JOBS[given.job]
    job_kwargs = {
        name: getattr(given, name)
        for name in _JOB_PARAMETERS
        if getattr(given, name) is not None
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise UsageError(f"{given.job} takes no {' or '.join(sorted(unsupported))}")
    output_result(job(start_session(), given.data_dir, **job_kwargs), given)


def _derive(given: Namespace) -> None:
    """Write metadata and plain-text WARC files from crawl archives, and count records by type and problem."""
    index = write_derivatives(
        read_records(start_session(), given.archives), given.folder
    )
    output_result(
        index.groupBy("record_type", "problem")
        .count()
        .orderBy("record_type", "problem"),
        given,
    )


_JOB_OPTIONS = (
    option("job", "the job's name", choices=_JOBS),
    option("data_dir", "the input folder"),
)
_ARCHIVE_OPTIONS = (
    option("archives", "a WARC file or a folder of them"),
    option("folder", "a new folder for the results"),
)

COMMANDS = (
    Command("jobs", _list_jobs),
    Command("run", _run, [*_JOB_OPTIONS, *_JOB_PARAMETERS.values(), *OUTPUT_OPTIONS]),
    Command("derive", _derive, [*_ARCHIVE_OPTIONS, *OUTPUT_OPTIONS]),
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    return dispatch(
        "python -m tillhouse.llm",
        "Prepare a text corpus on Apache Spark.",
        COMMANDS,
        argv,
    )
