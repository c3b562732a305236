"""Run any job from the command line."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from quillwort import jobs
from quillwort.session import build_session


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public :mod:`quillwort.jobs` functions whose positional args are ``(spark, source)``."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if inspect.isfunction(member) and not name.startswith("_"):
                if inspect.getfullargspec(member).args == ["spark", "source"]:
                    jobs_by_name[name] = member
    return jobs_by_name


def main(
    argv: Sequence[str] | None = None,
    known: dict[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """List the jobs (from :func:`discover_jobs` by default), or run one and show or save it."""
    known = known or discover_jobs()
    parser = argparse.ArgumentParser(prog="quillwort", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=known, metavar="job")
    run_parser.add_argument("source", help="the folder of input tables")
    run_parser.add_argument("settings", nargs="*", type=_setting, metavar="name=value")
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet to a new folder"
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in known.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quillwort").setLevel(logging.INFO)
    result_df = known[args.job](build_session(), args.source, **dict(args.settings))
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)


def _setting(text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
