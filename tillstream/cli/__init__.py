"""Run the retail sales jobs from the command line."""

import argparse
import logging
from collections.abc import Sequence

from tillstream.cli import batch, messages, streams
from tillstream.cli.options import Command
from tillstream.session import build_session, get_listing_settings, tuned


def get_commands() -> list[Command]:
    """Return all commands in the order they appear in the help output."""
    members = (
        member
        for module in (streams, batch, messages)
        for member in vars(module).values()
    )
    return [member for member in members if isinstance(member, Command)]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillstream", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, options, run in get_commands():
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for add_option in options:
            add_option(subparser)
        subparser.add_argument(
            "--output", help="write any result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="or show this many of its rows"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    spark = build_session(getattr(args, "job_name", "tillstream"))
    with tuned(spark, get_listing_settings(spark)):
        result = args.run(spark, args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
