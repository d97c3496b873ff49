"""Run one corpus job and save its result: ``python -m tillhouse.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillhouse.llm import jobs
from tillhouse.session import build_session

JOBS = (
    jobs.toxicity_scores,
    jobs.document_languages,
    jobs.exact_copies,
    jobs.simhash_components,
    jobs.embedding_components,
    jobs.file_licenses,
    jobs.ngram_scores,
    jobs.bpe_digests,
    jobs.tokens_by_context_limit,
    jobs.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "tillhouse.llm", description="Run a job over a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        job_parser.add_argument("data", help="the data folder")
        job_parser.add_argument(
            "output", help="a new folder for the result, as Parquet"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
