"""Command-line interface: ``python -m hearthstat JOB DATA_DIR OUTPUT_DIR [name=value ...]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hearthstat import plans, streaming
from hearthstat.runtime import build_session, temporary_results
from hearthstat.sources.store import TableStore

JOB_PARAMETERS = ["spark", "data_dir", "output_dir"]


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in ``plans`` and ``streaming`` that match the job signature, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:3] == JOB_PARAMETERS
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result to ``results/<job>``, and show the first rows."""
    jobs = find_jobs()
    parser = argparse.ArgumentParser(
        prog="hearthstat",
        description="Run a job, store its result under results/ in the output folder, and show the first rows.",
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}: {jobs[name].__doc__.splitlines()[0]}" for name in sorted(jobs)
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "output_dir", help="the folder of stored tables, exports and reports"
    )
    parser.add_argument(
        "options",
        nargs="*",
        type=_option,
        metavar="name=value",
        help="a job option; JSON or text",
    )
    args = parser.parse_args(argv)
    job, options = jobs[args.job], dict(args.options)
    valid_options = list(inspect.signature(job).parameters)[len(JOB_PARAMETERS) :]
    if unknown := sorted(set(options) - set(valid_options)):
        parser.error(
            f"{args.job} has no option {', '.join(unknown)}; it has: {', '.join(valid_options) or 'none'}"
        )

    spark = build_session()
    with temporary_results(spark):
        result = job(spark, args.data_dir, args.output_dir, **options)
        TableStore(spark, args.output_dir).replace(f"results/{args.job}", result).show()


def _option(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
