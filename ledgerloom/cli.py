"""Command-line interface: ``ledgerloom JOB INPUT_DIR [options]``. Options are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal, InvalidOperation

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from ledgerloom import __version__
from ledgerloom.catalog import JOBS, Job
from ledgerloom.controls.checks import ControlFailure
from ledgerloom.session import build_session
from ledgerloom.sources.storage import exists
from ledgerloom.sources.warehouse import IncompleteTableError

logger = logging.getLogger(__name__)

# RFC 4180 CSV, with values written verbatim (no whitespace trimming).
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Input and usage errors, which are logged without a traceback.
_HANDLED_ERRORS = (
    ControlFailure,
    IncompleteTableError,
    FileExistsError,
    FileNotFoundError,
    ValueError,
    AnalysisException,
)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None


def _text_or_none(text: str) -> str | None:
    return text or None


def _get_type_converter(default: object) -> Callable[[str], object]:
    return {int: int, float: float, Decimal: _parse_decimal}.get(
        type(default), _text_or_none
    )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    result_group = parser.add_argument_group("result")
    result_group.add_argument(
        "--output",
        metavar="DIR",
        help="write the whole result to this folder, which must be new",
    )
    result_group.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="of --output",
    )
    result_group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print if there is no --output",
    )
    result_group.add_argument(
        "--explain", action="store_true", help="also print the plan of the result"
    )
    spark_group = parser.add_argument_group("Spark")
    spark_group.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    spark_group.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    return parser


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Run a job on Apache Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    common_parser = _build_common_parser()
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=description, parents=[common_parser]
        )
        input_dir_param, *options = _get_job_parameters(job)
        subparser.add_argument(input_dir_param.name)
        for option in options:
            flag = "--" + option.name.replace("_", "-")
            if isinstance(option.default, bool):
                subparser.add_argument(
                    flag, action=argparse.BooleanOptionalAction, default=option.default
                )
            else:
                help_text = None if option.default is None else "default: %(default)s"
                subparser.add_argument(
                    flag,
                    type=_get_type_converter(option.default),
                    default=option.default,
                    help=help_text,
                )
    return parser


def write_result(result: DataFrame, output_dir: str, file_format: str) -> None:
    """Write a job's result to a new directory. For CSV, which has no array type, arrays are serialised as JSON."""
    if file_format == "csv":
        json_columns = {
            name: to_json(name)
            for name, data_type in result.dtypes
            if data_type.startswith("array")
        }
        result.withColumns(json_columns).write.options(**_CSV_OPTIONS).csv(output_dir)
    else:
        result.write.format(file_format).save(output_dir)


def _run_job(job: Job, args: argparse.Namespace) -> None:
    spark = build_session(args.master, dict(args.conf))
    if args.output and exists(spark, args.output):
        raise FileExistsError(f"{args.output} exists already")
    result = job(
        spark,
        **{
            parameter.name: getattr(args, parameter.name)
            for parameter in _get_job_parameters(job)
        },
    )
    if args.explain:
        result.explain("formatted")
    if args.output:
        write_result(result, args.output, args.format)
    else:
        result.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run one job and return the exit code: 0 on success, 1 on invalid input or a failed control."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    try:
        _run_job(jobs[args.job], args)
    except _HANDLED_ERRORS as error:
        logger.error("%s stopped: %s", args.job, error)
        return 1
    return 0
