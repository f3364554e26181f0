"""Run a corpus job on a data directory and write the result to a new Parquet directory."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelrank.llm import queries
from reelrank.runtime import build_session

_JOBS = (
    queries.archived_pages,
    queries.page_texts,
    queries.document_quality,
    queries.document_likelihoods,
    queries.exact_copies,
    queries.near_copies,
    queries.document_fingerprints,
    queries.document_pieces,
    queries.packed_documents,
    queries.mixed_shards,
    queries.spelling_variants,
    queries.whitened_embeddings,
    queries.toxic_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelrank.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data")
        subparser.add_argument("output")
    options = parser.parse_args(argv)
    options.job(
        SparkSession.getActiveSession() or build_session(), options.data
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
