"""Command-line interface to list jobs, run a job, or list superseded table versions."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace

from marketgauge.functions.scorecard import Scorecard
from marketgauge.jobs import GROUPS, JOBS, Job
from marketgauge.session import build_session
from marketgauge.sources.tables import output_table
from marketgauge.sources.versions import find_versioned_tables
from marketgauge.streaming.runner import Pace


class UsageError(Exception):
    """Raised when the arguments are invalid for the selected job."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv`` (default: ``sys.argv``)."""
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketgauge").setLevel(logging.INFO)
    try:
        args.command(args)
    except UsageError as error:
        parser.error(str(error))


def _parser() -> argparse.ArgumentParser:
    kv_kwargs = {
        "action": "append",
        "default": [],
        "type": _pair,
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(prog="marketgauge")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    list_cmd = subparsers.add_parser("list", help="describe the jobs and their options")
    list_cmd.set_defaults(command=_list_jobs)

    run_cmd = subparsers.add_parser("run", help="run one job")
    run_cmd.set_defaults(command=_run_job)
    run_cmd.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from the list command"
    )
    run_cmd.add_argument(
        "--source", required=True, help="folder of raw tables or of a core layer"
    )
    run_cmd.add_argument(
        "--output", help="folder for the result; without it nothing is kept"
    )
    run_cmd.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    run_cmd.add_argument(
        "--option", help="a job option, with its value as JSON or text", **kv_kwargs
    )
    run_cmd.add_argument("--conf", help="a Spark setting", **kv_kwargs)

    superseded_cmd = subparsers.add_parser(
        "superseded", help="list the versions no new reader needs"
    )
    superseded_cmd.set_defaults(command=_list_superseded)
    superseded_cmd.add_argument("folder", help="an output folder")
    superseded_cmd.add_argument("--conf", help="a Spark setting", **kv_kwargs)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    lines = []
    for group, jobs in GROUPS.items():
        lines.append(f"{group}:")
        for job in jobs:
            options = "".join(f" [{name}]" for name in job.__kwdefaults__ or {})
            lines += [
                f"  {job.__name__}{options}",
                f"      {job.__doc__.splitlines()[0]}",
            ]
    print("\n".join(lines))


def _run_job(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    options = {name: _parse_job_option(job, name, text) for name, text in args.option}
    output_parameter = inspect.signature(job).parameters.get("output_dir")
    if output_parameter and output_parameter.default is not None and not args.output:
        raise UsageError(f"{args.job} needs --output")

    spark = build_session(dict(args.conf))
    if output_parameter:
        result = job(spark, args.source, args.output, **options)
    else:
        result = job(spark, args.source, **options)
        if args.output:
            result = output_table(spark, args.output, args.job).replace(result)
    result.show(args.show, truncate=False)


def _list_superseded(args: argparse.Namespace) -> None:
    for table in find_versioned_tables(build_session(dict(args.conf)), args.folder):
        for path in table.superseded_paths():
            print(path)


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_job_option(job: Job, name: str, text: str) -> object:
    """Parse a job option. Scorecards and trigger configs take a JSON object of overrides."""
    defaults = job.__kwdefaults__ or {}
    if name not in defaults:
        raise UsageError(
            f"{job.__name__} has no option {name!r}; it has {sorted(defaults)}"
        )
    default = defaults[name]
    if isinstance(default, str | None):
        return text
    try:
        value = json.loads(text)
        if isinstance(default, Scorecard):
            return default.tuned(**value)
        return replace(default, **value) if isinstance(default, Pace) else value
    except (TypeError, ValueError) as error:
        raise UsageError(f"option {name}: {error}") from error
