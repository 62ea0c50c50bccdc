"""Command-line interface: `python -m daylake COMMAND`."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from daylake.cli.arguments import build_parser
from daylake.errors import DaylakeError
from daylake.session import get_spark

log = logging.getLogger("daylake")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = options.command(get_spark(options.master), options)
    except DaylakeError as error:
        log.error("%s", error)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.rows, truncate=False)
    return 0
