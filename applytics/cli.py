"""Run a job by name: ``python -m applytics <job> DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession

from applytics.catalog import discover_jobs
from applytics.operators.scorecard import Questions
from applytics.plans import dumps, loading, named_table, outside_files
from applytics.session import get_session
from applytics.sources.store import Store
from applytics.streaming import events, fetches, posts, uploads
from applytics.streaming.runner import read_landing_stream

# The commands that work on a user's files or on a store, rather than on a folder of tables.
FILE_JOBS = {
    job.__name__: job
    for job in (
        dumps.dump_records,
        dumps.dump_table,
        dumps.restore_table,
        loading.consolidate,
        named_table.sql,
        outside_files.load_lists,
        outside_files.load_uploads,
        outside_files.upload_history,
    )
}

# Stream -> the table whose files it watches.
STREAMS = {
    fetches.ingest_pages: "pull_pages",
    fetches.count_fetch_health: "pull_pages",
    posts.upsert_records: "raw_records",
    posts.maintain_scorecard: "raw_records",
    events.alert_on_scores: "raw_records",
    events.track_statuses: "raw_records",
    events.count_intake: "raw_records",
}

_PATH_HELP = {
    "data_dir": "the folder that holds <table>.parquet",
    "out_dir": "the store",
    "dataset": "the name of one of the store's datasets",
    "query": "a statement in Spark SQL",
    "path": "a JSON file, or a folder of them",
    "programs": "a text file with one canonical program name per line",
    "universities": "a text file with one canonical university name per line",
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("applytics").setLevel(logging.INFO)
    options.pop("run")(get_session(), **options)


def build_parser() -> argparse.ArgumentParser:
    """One command per job, with an option for each of its optional parameters, and one per stream."""
    parser = argparse.ArgumentParser(
        prog="applytics", description="Run a job on tables, or a stream on a folder."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, function: Callable, run: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(function).replace("``", "")
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(run=partial(run, function))
        return command

    def add_stream(
        stream: Callable, run: Callable, arrivals: str
    ) -> argparse.ArgumentParser:
        command = add_command(f"watch:{stream.__name__}", stream, run)
        command.add_argument("landing_dir", help=f"the folder in which {arrivals} land")
        command.add_argument("out_dir", help="the store to keep current")
        command.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep running, e.g. "1 minute"; default: drain once',
        )
        return command

    for name, job in sorted((discover_jobs() | FILE_JOBS).items()):
        command = add_command(name, job, _run_job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(command, parameter)
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result as Parquet to this new folder",
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print if nothing is saved",
        )
    for stream, table in STREAMS.items():
        command = add_stream(stream, _run_stream, f"Parquet files of {table}")
        command.add_argument(
            "--max-files", type=int, help="the most files in one micro-batch"
        )
    command = add_stream(uploads.standardize_arrivals, _run_upload_stream, "JSON files")
    for name in ("programs", "universities", "data_dir"):
        command.add_argument(
            f"--{name.replace('_', '-')}", metavar="PATH", help=_PATH_HELP[name]
        )
    return parser


def _run_job(
    job: Callable, spark: SparkSession, save: str | None, show: int, **options
) -> None:
    result = job(spark, **options)
    if save:
        result.write.parquet(save)
    else:
        result.show(show, truncate=60)


def _run_stream(
    stream: Callable,
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    every: str | None,
    max_files: int | None,
) -> None:
    arrivals = read_landing_stream(spark, landing_dir, STREAMS[stream], max_files)
    stream(arrivals, Store(spark, out_dir), every).awaitTermination()


def _run_upload_stream(
    stream: Callable,
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    every: str | None,
    **name_sources: str | None,
) -> None:
    standardizer = outside_files.own_standardizer(spark, **name_sources)
    stream(landing_dir, Store(spark, out_dir), standardizer, every).awaitTermination()


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    def questions(text: str) -> Questions:
        return Questions(**json.loads(text))

    default = parameter.default
    add = partial(
        command.add_argument, f"--{parameter.name.replace('_', '-')}", default=default
    )
    if default is parameter.empty:
        command.add_argument(parameter.name, help=_PATH_HELP[parameter.name])
    elif isinstance(default, bool):
        add(action=argparse.BooleanOptionalAction)
    elif isinstance(default, int | float | str):
        add(type=type(default), help="default: %(default)s")
    elif isinstance(default, Mapping):
        add(type=json.loads, metavar="JSON", help=f"default: {json.dumps(default)}")
    elif isinstance(default, Questions):
        add(
            type=questions,
            metavar="JSON",
            help='the fields to change, such as {"term": "Fall 2027"}',
        )
    elif parameter.annotation == "str | None":
        add(metavar="PATH", help=_PATH_HELP.get(parameter.name))
