"""Run any job from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import timedelta

from tickloom.catalog import JOBS, Jobs
from tickloom.plans import training
from tickloom.session import build_session
from tickloom.workspace import scratch_scope

TOO_LITTLE_DATA = 3


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Run a Spark job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and their settings")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--output-dir", help="where the job keeps its tables, checkpoints and models"
    )
    run_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet table instead of showing it",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting, such as strategy.threshold=0.6; spans are in seconds, lists are comma-separated",
    )
    return parser


def get_default_settings(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def parse_settings(job: Callable, overrides: Sequence[str]) -> dict[str, object]:
    """Return the job's default keyword arguments with the ``name=value`` overrides applied."""
    settings = get_default_settings(job)
    for override in overrides:
        name, _, text = override.partition("=")
        settings |= _apply_override(settings, name, text)
    return settings


def _apply_override(
    settings: dict[str, object], name: str, text: str
) -> dict[str, object]:
    key, _, subkey = name.partition(".")
    if key not in settings or bool(subkey) != is_dataclass(settings[key]):
        raise ValueError(f"no setting '{name}' among: {', '.join(settings) or 'none'}")
    current = settings[key]
    return {
        key: (
            replace(current, **_apply_override(vars(current), subkey, text))
            if subkey
            else _cast_like(current, text)
        )
    }


def _cast_like(current: object, text: str) -> object:
    if isinstance(current, bool):
        if text not in ("true", "false"):
            raise ValueError(f"'{text}' is neither true nor false")
        return text == "true"
    if isinstance(current, timedelta):
        return timedelta(seconds=float(text))
    if isinstance(current, tuple):
        return tuple(_cast_like(current[0], part) for part in text.split(","))
    return text if current is None else type(current)(text)


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(
                f"{name}({', '.join(get_default_settings(job))})\n    {inspect.getdoc(job).splitlines()[0]}"
            )
        return 0

    job = jobs[args.job]
    try:
        settings = parse_settings(job, args.set)
    except ValueError as exc:
        parser.error(str(exc))
    if args.output_dir and "output_dir" in settings:
        settings["output_dir"] = args.output_dir

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    with scratch_scope():
        result_df = job(build_session(), args.data_dir, **settings)
        if args.save:
            result_df.write.parquet(args.save)
        else:
            result_df.show(truncate=False)
        return (
            TOO_LITTLE_DATA
            if job.__module__ == training.__name__ and result_df.isEmpty()
            else 0
        )
