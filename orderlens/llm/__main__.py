"""Run a corpus query over a folder of tables."""

from argparse import ArgumentParser
from collections.abc import Sequence

from orderlens.llm.queries import QUERIES
from orderlens.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its full result as Parquet, or show the first rows."""
    parser = ArgumentParser(prog="python -m orderlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; else 20 rows are shown"
        )
    args = parser.parse_args(argv)
    result = args.query(build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
