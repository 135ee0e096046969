"""Command-line interface: ``python -m rostrum JOB --input FOLDER --output FOLDER``."""

import argparse
import ast
import inspect
from collections.abc import Sequence

from rostrum.catalog import COMMANDS, get_job_description
from rostrum.session import build_session
from rostrum.sources.inputs import Source
from rostrum.sources.reports import Reports


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its output as Parquet to ``result``, alongside the job's reports."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = COMMANDS[args.job]
    parameters = inspect.signature(job).parameters

    job_kwargs = dict(args.set)
    tunable_names = [
        name
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
    if unknown_names := job_kwargs.keys() - tunable_names:
        parser.error(
            f"{args.job} has no parameter {min(unknown_names)}; it takes: {', '.join(tunable_names) or 'none'}"
        )
    for name in tunable_names:
        if (
            parameters[name].default is inspect.Parameter.empty
            and name not in job_kwargs
        ):
            parser.error(f"{args.job} needs --set {name}=VALUE")
    if "output" in parameters:
        job_kwargs["output"] = args.output

    spark = build_session(f"rostrum {args.job}", args.master, dict(args.conf))
    source = Source(
        args.input, args.corpus, args.multiline_csv, args.exports, args.greek_lists
    )
    result = Reports(spark, args.output).table(
        "result", job(spark, source, **job_kwargs)
    )
    if args.show:
        result.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rostrum",
        description="Analyse a corpus of dated, attributed speeches with Spark.",
        epilog="jobs:\n"
        + "\n".join(f"  {name:<34} {get_job_description(name)}" for name in COMMANDS),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=COMMANDS, metavar="JOB", help="one of the jobs listed below")
    add(
        "--input",
        required=True,
        help="folder with the input tables, as <name>.parquet or <name>.csv",
    )
    add(
        "--output",
        required=True,
        help="folder for the result, the reports and any state",
    )
    add(
        "--corpus",
        help="speeches kept elsewhere: Parquet, headered CSV or table:<catalog name>",
    )
    add(
        "--multiline-csv",
        action="store_true",
        help="the corpus's CSV records span lines and double their quotes",
    )
    add(
        "--exports",
        help="folder of export files to load, instead of the table export_lines",
    )
    add(
        "--greek-lists",
        action="store_true",
        help="use the built-in lists for those that the input lacks",
    )
    add(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    add(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print some rows of the result",
    )
    add("--master", help="Spark master; by default that of spark-submit")
    add(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = _parse_setting(text)
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        if "/" in value:
            return name, value
        raise argparse.ArgumentTypeError(
            f"expected a Python literal such as 50, or a path, not {value!r}"
        ) from None
