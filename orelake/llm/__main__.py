"""Apply one corpus operator to an entire snapshot table and write the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from orelake.llm.queries import QUERIES
from orelake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("python -m orelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        help_text = query.__doc__.partition("\n")[0]
        subparser = subparsers.add_parser(
            query.__name__, help=help_text, description=query.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("output_dir", help="a new folder")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    result = options.query(build_session("orelake-corpus"), options.data_dir)
    result.write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
