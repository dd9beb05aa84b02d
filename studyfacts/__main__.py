"""Run a job from the command line: ``python -m studyfacts JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from studyfacts.jobs import Jobs, get_all_jobs
from studyfacts.plans.reports import REPORTS
from studyfacts.session import build_session, resolve_model, get_configured_model
from studyfacts.sources.reports import Order, to_sorted_lines

log = logging.getLogger("studyfacts")

# Job parameters with one of these type annotations are exposed as CLI options.
_ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "float": {"type": float},
    "str": {"type": str},
    "Sequence[str]": {"nargs": "+"},
    "bool": {"action": argparse.BooleanOptionalAction},
}


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="studyfacts", description="Run one job and show or save its result."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted((jobs or get_all_jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if type_kwargs := _ARGPARSE_KWARGS_BY_TYPE.get(
                parameter.annotation.removesuffix(" | None")
            ):
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    **type_kwargs,
                    default=parameter.default,
                    help="default: %(default)s",
                )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; otherwise it is shown",
        )
        subparser.add_argument(
            "--rows", type=int, help="show only so many of the sorted rows"
        )
        subparser.add_argument("--master", help="Spark master, such as local[8]")
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    max_rows = options.pop("rows")
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = build_session(
        options.pop("master"),
        dict(setting.partition("=")[::2] for setting in options.pop("conf")),
    )
    if model_param := inspect.signature(job).parameters.get("model"):
        options["model"] = get_configured_model(spark) or resolve_model(
            spark, model_param.default
        )
        log.info("the model is: %s", options["model"].name)
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        lines_df = to_sorted_lines(
            result_df, REPORTS.get(job) or _order_by_first_column(result_df)
        )
        for (line,) in (
            lines_df if max_rows is None else lines_df.limit(max_rows + 1)
        ).toLocalIterator():
            print(line)


def _order_by_first_column(df: DataFrame) -> Order:
    field = df.schema[0]
    return (
        Order(number=field.name)
        if isinstance(field.dataType, NumericType)
        else Order(texts=[field.name])
    )


if __name__ == "__main__":
    main()
