"""Command line: run one corpus job over a data folder."""

import argparse
from collections.abc import Sequence

from loantide.llm import queries
from loantide.runtime import build_session

JOBS = (
    queries.url_verdicts,
    queries.exact_copies,
    queries.near_copy_components,
    queries.benchmark_overlap,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.lattice_scores,
    queries.token_counts,
    queries.packed_pieces,
    queries.token_shard_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and write or print its result."""
    args = _build_parser().parse_args(argv)
    result = args.job(build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loantide.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=(job.__doc__ or "").replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder of documents, labels, benchmark and pages"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; else rows are printed"
        )
    return parser


if __name__ == "__main__":
    main()
