"""Apply one corpus operator to the tables in a data directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from gatehouse.llm import queries
from gatehouse.session import build_session
from gatehouse.store.scratch import scratch_space

COMMANDS = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.document_licences,
    queries.near_duplicate_components,
    queries.benchmark_contamination,
    queries.document_fingerprints,
    queries.document_token_counts,
    queries.source_mix,
    queries.shard_manifest,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gatehouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in COMMANDS:
        description = inspect.getdoc(query)
        query_parser = subparsers.add_parser(
            query.__name__, help=description.splitlines()[0], description=description
        )
        query_parser.set_defaults(query=query)
        query_parser.add_argument("data_dir", help="the folder of the input tables")
        query_parser.add_argument("output_dir", help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = build_session()
    with scratch_space(spark):
        options.query(spark, options.data_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
