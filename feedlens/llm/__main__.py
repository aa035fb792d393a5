"""Command-line interface: ``python -m feedlens.llm JOB --data DIR --save NEW_DIR``."""

import argparse
from collections.abc import Sequence

from feedlens.llm import jobs
from feedlens.session import build_session

JOBS = (
    jobs.page_texts,
    jobs.document_languages,
    jobs.distinct_lines,
    jobs.repeated_passages,
    jobs.near_duplicates,
    jobs.benchmark_overlap,
    jobs.similar_embeddings,
    jobs.packed_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="feedlens.llm", description="Run one job over a corpus."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, metavar="DIR", help="the input tables"
        )
        subparser.add_argument(
            "--save", required=True, metavar="NEW_DIR", help="for the result"
        )
        subparser.add_argument(
            "--master", metavar="URL", help="if not started by spark-submit"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session(f"feedlens {args.job.__name__}", args.master)
    args.job(spark, args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
