"""Apply an operator to a folder of datasets, and write its result as Parquet."""

import argparse

from tillstream.llm import queries
from tillstream.session import build_session

QUERIES = (
    queries.jaccard_join,
    queries.html_extraction,
    queries.top_k_search,
    queries.warc_round_trip,
    queries.substring_dedup,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.piece_encoding,
    queries.benchmark_leaks,
    queries.token_counts,
)


def main(argv: list[str] | None = None) -> None:
    """Run the query named on the command line."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m tillstream.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="the folder that holds the datasets"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(args.query), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
