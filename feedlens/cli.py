"""Command-line interface: ``python -m feedlens JOB --data DIR [options]``.

Options are generated from each job's keyword-only parameters, so the two stay in sync. To support
scheduled runs, the run date and time default to the current UTC time and ``--output`` is required.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from feedlens.operators.bands import BandRule
from feedlens.periods import Period, as_utc
from feedlens.plans.catalog import JOBS
from feedlens.session import build_session

_PARAMETER_TYPES = {"text": str, "int": int, "float": float, "date": date.fromisoformat}


def _parse_period(text: str) -> Period:
    first_day, _, last_day = text.partition("..")
    return Period.of_days(
        date.fromisoformat(first_day), date.fromisoformat(last_day or first_day)
    )


def _parse_group_pair(text: str) -> tuple[int, int]:
    control, treatment = text.split(":")
    return int(control), int(treatment)


def _rule(text: str) -> BandRule:
    width, length = text.split(":")
    return BandRule(float(width), int(length))


def _parse_sql_parameter(text: str) -> tuple[str, object]:
    declaration, value = text.split("=", 1)
    name, _, type_name = declaration.partition(":")
    return name, _PARAMETER_TYPES[type_name or "text"](value)


def _make_list_parser(parse_item: Callable[[str], object]) -> Callable[[str], tuple]:
    return lambda text: tuple(map(parse_item, text.split(",")))


class _ArgumentType(NamedTuple):
    parse: Callable[[str], object]
    form: str

    def __call__(self, text: str) -> object:
        try:
            return self.parse(text)
        except (ValueError, KeyError) as error:
            raise argparse.ArgumentTypeError(
                f"expected {self.form} ({error})"
            ) from error


_SQL_PARAMETERS = Mapping[str, object] | None
_ARGUMENT_TYPES = {
    str: _ArgumentType(str, "TEXT"),
    str | None: _ArgumentType(str, "TEXT"),
    int: _ArgumentType(int, "N"),
    int | None: _ArgumentType(int, "N"),
    float: _ArgumentType(float, "X"),
    date: _ArgumentType(date.fromisoformat, "YYYY-MM-DD"),
    datetime: _ArgumentType(
        lambda text: as_utc(datetime.fromisoformat(text)), "YYYY-MM-DDTHH:MM"
    ),
    Period: _ArgumentType(_parse_period, "FIRST_DAY..LAST_DAY"),
    BandRule: _ArgumentType(_rule, "WIDTH:LENGTH"),
    tuple[int, int]: _ArgumentType(_parse_group_pair, "CONTROL:OTHER"),
    tuple[tuple[int, int], ...]: _ArgumentType(
        _make_list_parser(_parse_group_pair), "CONTROL:OTHER,..."
    ),
    tuple[int, ...]: _ArgumentType(_make_list_parser(int), "N,..."),
    tuple[str, ...]: _ArgumentType(_make_list_parser(str), "NAME,..."),
    tuple[date, ...]: _ArgumentType(
        _make_list_parser(date.fromisoformat), "YYYY-MM-DD,..."
    ),
    _SQL_PARAMETERS: _ArgumentType(_parse_sql_parameter, "NAME[:int|float|date]=VALUE"),
}


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    now = datetime.now(UTC).replace(microsecond=0)
    time_defaults = {"run_time": now, "run_date": now.date()}
    for name, param in inspect.signature(job).parameters.items():
        if param.kind is not param.KEYWORD_ONLY:
            continue
        flag = "--" + name.replace("_", "-")
        if name == "output":
            parser.add_argument(
                flag, required=True, metavar="DIR", help="for the job's tables"
            )
            continue
        if param.annotation is bool:
            parser.add_argument(flag, action="store_true")
            continue
        arg_type = _ARGUMENT_TYPES[param.annotation]
        default = time_defaults.get(name, param.default)
        parser.add_argument(
            flag,
            type=arg_type,
            metavar=arg_type.form,
            nargs="+" if param.annotation == _SQL_PARAMETERS else None,
            default=default,
            help=None if default is None else "default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedlens", description="Run one job over the logs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.split("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.add_argument(
            "--data", required=True, metavar="DIR", help="or catalog:DATABASE"
        )
        subparser.add_argument(
            "--master", metavar="URL", help="if not started by spark-submit"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--save", metavar="NEW_DIR", help="write the result as Parquet"
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, data, master, show_rows, save_dir = map(
        options.pop, ("job", "data", "master", "show", "save")
    )
    if options.get("parameters"):
        options["parameters"] = dict(options["parameters"])
    spark = build_session(f"feedlens {job}", master)
    result_df = JOBS[job](spark, data, **options)
    if save_dir:
        result_df.write.parquet(save_dir)
        result_df = spark.read.parquet(save_dir)
    if show_rows:
        result_df.show(show_rows, truncate=False)
