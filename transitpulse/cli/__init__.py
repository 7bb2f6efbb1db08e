"""Command-line interface. Run `python -m transitpulse COMMAND --help` for usage."""

import argparse
import logging
from collections.abc import Sequence

from transitpulse.cli import batch, streams
from transitpulse.cli.options import Invocation, add_options
from transitpulse.settings import MissingSetting


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="transitpulse", description="Jobs for real-time public-transport feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        add_options(subparser, command.options)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected command, exiting with a usage error if a required setting is missing."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("transitpulse").setLevel(logging.INFO)
    try:
        args.run(Invocation(args))
    except MissingSetting as error:
        parser.error(str(error))
    return 0
