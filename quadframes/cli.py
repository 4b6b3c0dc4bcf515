"""Command-line interface for running jobs by name."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from quadframes import jobs
from quadframes.session import build_session
from quadframes.sources.tables import table_location
from quadframes.sources.versions import publish_table

Job = Callable[..., DataFrame]


class _TableLocations(dict):
    """Mapping of table names to explicit locations, falling back to a base directory."""

    def __init__(self, base_dir: str | None, overrides: Sequence[tuple[str, str]]):
        super().__init__(overrides)
        self._folder = base_dir

    def __missing__(self, name: str) -> str:
        if self._folder is None:
            raise SystemExit(
                f"the job reads {name}: give --tables or --table {name}=LOCATION"
            )
        return table_location(self._folder, name)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all job modules, keyed by name."""
    jobs_by_name = {}
    for _, module_name, _ in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        if not module_name.endswith(("_sql", ".inputs")):
            jobs_by_name |= get_module_jobs(importlib.import_module(module_name))
    return dict(sorted(jobs_by_name.items()))


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _value(text: str) -> Any:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _build_parser(known: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quadframes", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in known.items():
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        command.add_argument(
            "--tables", metavar="FOLDER", help="a folder of <name>.parquet tables"
        )
        command.add_argument(
            "--table",
            metavar="NAME=LOCATION",
            type=_assignment,
            action="append",
            default=[],
            help="one table that lies elsewhere, such as the output of another job",
        )
        command.add_argument(
            "--output", metavar="LOCATION", help="where to publish the result"
        )
        for parameter, default in (job.__kwdefaults__ or {}).items():
            command.add_argument(
                f"--{parameter.replace('_', '-')}",
                type=str if job.__annotations__[parameter] is str else _value,
                default=default,
                help="default: %(default)s",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, known: dict[str, Job] | None = None
) -> None:
    """Run the selected job and publish its result to ``--output``, or show the first rows."""
    options = vars(_build_parser(known or get_all_jobs()).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    tables = _TableLocations(options.pop("tables"), options.pop("table"))
    job_writes_output = "output" in inspect.signature(job).parameters
    if job_writes_output:
        options["output"] = output
    result = job(build_session(job.__name__), tables, **options)
    if output is None:
        result.show(truncate=60)
    elif not job_writes_output:
        publish_table(output, "result", result)
