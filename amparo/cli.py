"""The command line: ``python -m amparo JOB --data FOLDER [--output-dir FOLDER] ...``.

Each job's options are its function's optional parameters.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from amparo.jobs import JOBS
from amparo.plans.transfer.databases import migrate_database, push_registry
from amparo.plans.transfer.extracts import create_registry, extract_database
from amparo.session import build_session
from amparo.sources.outputs import Output

# Jobs only need a data directory. The other commands create one or require a populated database.
_OTHER_COMMANDS = (create_registry, extract_database, migrate_database, push_registry)
COMMANDS = JOBS | {command.__name__: command for command in _OTHER_COMMANDS}


def _add_job_parser(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parameters = inspect.signature(job).parameters
    if "data_dir" in parameters:
        parser.add_argument(
            "--data",
            dest="data_dir",
            action="append",
            required=True,
            metavar="FOLDER",
            help="where the tables are; if repeated, the first folder that has a table wins",
        )
    parser.add_argument(
        "--result-dir", help="publish the returned rows here, as the table 'result'"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many returned rows to print"
    )
    for parameter in parameters.values():
        default = parameter.default
        if default is not parameter.empty:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=default,
                type=int if parameter.annotation in (int, int | None) else str,
                nargs="+" if isinstance(default, tuple) else None,
                required=parameter.name == "output_dir",
                help=None if default is None else "default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="amparo", description="Run a job on the registry."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in COMMANDS.items():
        _add_job_parser(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, result_dir, num_rows = (
        options.pop(key) for key in ("job", "result_dir", "show")
    )
    spark = build_session(f"amparo {job_name}")
    result_df = COMMANDS[job_name](spark, **options)
    if result_dir:
        result_df = (
            Output(spark, result_dir).publish({"result": result_df}).read("result")
        )
    if num_rows:
        result_df.show(num_rows)
