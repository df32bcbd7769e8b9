"""Run one corpus operator with production settings and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from navlake.llm import queries
from navlake.session import get_session

JOBS = (
    queries.repeated_bytes_report,
    queries.fingerprint_neighbours,
    queries.quality_scores,
    queries.source_mix_report,
    queries.embedding_duplicates,
    queries.deduplicated_lines,
    queries.text_duplicates,
    queries.piece_round_trip,
    queries.personal_data_report,
    queries.token_store_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="navlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder of tables, as <name>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(get_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
