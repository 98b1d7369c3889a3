"""Command-line interface: `python -m quarterbook.llm <query> <data_dir> [--save <output_dir>]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from quarterbook.llm import queries
from quarterbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="quarterbook.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("data_dir", help="folder with the input tables")
            subparser.add_argument(
                "--save", help="write the whole result as Parquet to this new folder"
            )
            subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    result_df = options.query(build_session(), options.data_dir)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
