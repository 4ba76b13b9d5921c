"""Run a job from the command line: ``python -m tabsift JOB --data-dir DIR [--out-dir DIR] ...``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from tabsift.catalog import jobs
from tabsift.session import build_session
from tabsift.workspace import write_table


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job, show its first rows, and write its output to ``--result`` if set."""
    options = vars(_build_parser(offered or jobs()).parse_args(argv))
    job, master, result_path = (
        options.pop(name) for name in ("job", "master", "result")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabsift").setLevel(logging.INFO)
    result = job(build_session(f"tabsift {job.__name__}", master), **options)
    (write_table(result, result_path) if result_path else result).show()


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tabsift", description="Prepare, explore and segment tables on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in offered.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="the tables' folder or JDBC address"
        )
        subparser.add_argument(
            "--result", help="a new path to write the returned table to"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    kwargs = (
        {"action": "store_true"}
        if arg_type is bool
        else {"type": _get_type_converter(arg_type)}
    )
    if typing.get_origin(parameter.annotation) is tuple:
        kwargs["nargs"] = "*"
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )


def _get_type_converter(arg_type: type) -> Callable[[str], object]:
    def number(text: str) -> float:
        """Parse a number, preserving integers because they appear in bin labels."""
        return int(text) if text.lstrip("-").isdigit() else float(text)

    return number if arg_type is float else arg_type


if __name__ == "__main__":
    main()
