"""Rank stocks on Spark. Each job is a subcommand; `JOB --help` says what it does."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date, datetime, time, timezone
from typing import Any

from tickerloom.catalog import JOBS
from tickerloom.errors import JobError
from tickerloom.session import build_session
from tickerloom.storage.sinks import write_table

log = logging.getLogger("tickerloom")


def utc_time(text: str) -> datetime:
    """Parse `now` or an ISO timestamp to naive UTC, assuming UTC if no offset is given."""
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc)
    return timestamp.replace(tzinfo=None, microsecond=0)


def words(text: str) -> tuple[str, ...]:
    """Parse a comma-separated list into lowercase words."""
    return tuple(word.strip().lower() for word in text.split(",") if word.strip())


def numbers(text: str) -> tuple[int, ...]:
    return tuple(map(int, words(text)))


# Maps each job argument or settings field to its CLI option: (flag, type, help text).
_OPTIONS: dict[str, tuple[str, Callable[[str], Any], str]] = {
    "run_at": ("--run-at", utc_time, "time of the run in ISO format, or 'now'"),
    "years": ("--years", int, "years of history"),
    "picks_per_side": ("--top", int, "picks per side"),
    "horizon": ("--horizon", int, "bars over which forward returns are taken"),
    "positive": (
        "--positive",
        words,
        "keywords of good news, with commas between them",
    ),
    "negative": ("--negative", words, "keywords of bad news, with commas between them"),
    "rounds": ("--rounds", int, "boosting rounds"),
    "rounds_per_pass": (
        "--rounds-per-pass",
        int,
        "rounds whose splits are chosen together",
    ),
    "pause_after": ("--pause-after", int, "rounds of the first sitting"),
    "max_depth": ("--max-depth", int, "levels of splits per tree"),
    "learning_rate": ("--learning-rate", float, "weight of each tree"),
    "min_leaf_rows": ("--min-leaf-rows", int, "fewest rows per leaf"),
    "files_per_batch": ("--files-per-batch", int, "most input files per batch"),
    "poll_seconds": (
        "--poll-seconds",
        int,
        "keep running, and look for new files this often",
    ),
    "closing_time": (
        "--closing-time",
        time.fromisoformat,
        "when the market closes, in UTC",
    ),
    "model_path": (
        "--model",
        str,
        "a trained model file to use instead of the tree table",
    ),
    "listing_path": ("--listing", str, "a listing to use instead of the data folder's"),
    "bars_dir": (
        "--bars",
        str,
        "an output folder whose stored bars replace the raw feed",
    ),
    "report_path": ("--json", str, "where to publish the JSON report"),
    "json_report": ("--json", bool, "also publish the JSON report"),
    "force_training": ("--train", bool, "train even if a saved model exists"),
    "first_date": ("--first-date", date.fromisoformat, "first run date to redo"),
    "last_date": ("--last-date", date.fromisoformat, "last run date to redo"),
    "redo": ("--redo", bool, "also redo the run dates that are finished"),
    "weeks": ("--weeks", int, "number of weekly models"),
    "n_folds": ("--folds", int, "number of time-ordered folds"),
    "patience": (
        "--patience",
        int,
        "rounds without a lower loss after which a trial ends",
    ),
    "quarters": ("--quarters", int, "number of quarters to test on"),
    "horizons": (
        "--horizons",
        numbers,
        "label horizons to compare, with commas between them",
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        job_kwargs = build_job_kwargs(options)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = JOBS[options.job](
            build_session(options.master), options.data_dir, **job_kwargs
        )
        if "output_dir" not in job_kwargs:
            result = write_table(result, f"{options.output_dir}/{options.job}")
    except JobError as error:
        log.error("%s", error)
        return 1
    if options.show:
        result.show(options.show, truncate=60)
    return 0


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job, exposing only the options that job accepts."""
    parser = ArgumentParser(prog="tickerloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output-dir", required=True, help="folder for the outputs"
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set one"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        _add_options(subparser, _get_job_defaults(job))
    return parser


def build_job_kwargs(options: Namespace) -> dict[str, Any]:
    """Convert parsed CLI options to the job's keyword arguments."""
    return _resolve_overrides(_get_job_defaults(JOBS[options.job]), vars(options))


def _get_job_defaults(job: Callable) -> dict[str, Any]:
    """Return the job's optional parameters and their defaults."""
    optional = (
        p
        for p in inspect.signature(job).parameters.values()
        if p.default is not p.empty
    )
    return {p.name: p.default for p in optional}


def _resolve_overrides(
    defaults: dict[str, Any], overrides: dict[str, Any]
) -> dict[str, Any]:
    """Return the overrides that match `defaults`, recursing into settings dataclasses."""
    values = {name: overrides[name] for name in defaults if name in overrides}
    for name, default in defaults.items():
        if is_dataclass(default):
            values[name] = replace(
                default, **_resolve_overrides(vars(default), overrides)
            )
    return values


def _add_options(parser: ArgumentParser, defaults: dict[str, Any]) -> None:
    for name, default in defaults.items():
        if is_dataclass(default):
            _add_options(parser, vars(default))
        elif name in _OPTIONS:
            flag, arg_type, help_text = _OPTIONS[name]
            if arg_type is bool:
                parser.add_argument(
                    flag, dest=name, action="store_true", help=help_text
                )
            else:
                help_text += "" if default is None else f" (default: {default})"
                parser.add_argument(
                    flag, dest=name, type=arg_type, default=default, help=help_text
                )
