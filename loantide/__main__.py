"""Command line: run the whole study, or one job over a data folder."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from loantide.models.search import SEARCHES
from loantide.plans.study import FORMS, Source, Study
from loantide.runtime import build_session
from loantide.scope import NEWS_PERIOD, PREDICTORS, SEED, STATES, Period


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args.command(build_session(), args)


def _run_study(spark: SparkSession, args: argparse.Namespace) -> None:
    study = Study(
        spark,
        args.output,
        args.series,
        loans=args.loans and Source(args.loans, args.loans_form),
        news=args.news and Source(args.news, args.news_form),
        states=args.states,
        news_period=Period(args.first_day, args.last_day),
        recompute_tone=not args.reload_tone,
        recompute_loans=not args.reload_loans,
        strict=args.strict,
        seed=args.seed,
        repetitions=args.repetitions,
        predictors=args.predictors,
        searches=args.searches,
        unpacked=args.unpacked,
        unpack=not args.no_unpack,
    )
    report = study.run().report()
    report.show(report.count(), truncate=False)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.job(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _resolve_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"loantide.queries.{module_name}"), function_name)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"loantide.queries has no job {name!r}"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loantide", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    study = subparsers.add_parser(
        "study", help="run the whole study and print its report"
    )
    study.set_defaults(command=_run_study)
    study.add_argument(
        "--output", required=True, help="folder for the stages and results"
    )
    study.add_argument(
        "--series", required=True, help="Parquet table of the states' series"
    )
    for source in ("loans", "news"):
        study.add_argument(f"--{source}", help=f"path of the raw {source}")
        study.add_argument(f"--{source}-form", choices=FORMS, default="table")
    study.add_argument("--states", nargs="+", default=STATES, metavar="CODE")
    study.add_argument(
        "--first-day", type=date.fromisoformat, default=NEWS_PERIOD.first
    )
    study.add_argument("--last-day", type=date.fromisoformat, default=NEWS_PERIOD.last)
    study.add_argument(
        "--reload-tone", action="store_true", help="use the saved tone stage"
    )
    study.add_argument(
        "--reload-loans", action="store_true", help="use the saved loan stage"
    )
    study.add_argument("--strict", action="store_true", help="stop on a bad news line")
    study.add_argument("--seed", type=int, default=SEED)
    study.add_argument(
        "--repetitions", type=int, default=1, help="holdout splits per search"
    )
    study.add_argument("--predictors", nargs="+", choices=PREDICTORS, metavar="NAME")
    study.add_argument(
        "--searches", nargs="*", choices=SEARCHES, default=list(SEARCHES)
    )
    study.add_argument("--unpacked", help="lasting folder for the files of archives")
    study.add_argument(
        "--no-unpack", action="store_true", help="read that folder, no archive"
    )

    job = subparsers.add_parser(
        "job", help="run one job over a folder of staged tables"
    )
    job.set_defaults(command=_run_job)
    job.add_argument("job", type=_resolve_job, help="such as news.monthly_state_tone")
    job.add_argument("data_dir")
    job.add_argument(
        "--output", help="new folder for the result; without it, rows are printed"
    )
    return parser


if __name__ == "__main__":
    main()
