"""Command-line interface: one subcommand per named query, with its arguments as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pixelferry.functions.codec_jar import JAR_CONFIG_KEY, build_jar
from pixelferry.operators.catalog import Search
from pixelferry.plans import Query, get_all_queries
from pixelferry.session import build_session


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Query] | None = None
) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    options = vars(_build_parser(queries or get_all_queries()).parse_args(argv))
    if "jar" in options:
        options["jar"].write_bytes(build_jar())
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("pixelferry").setLevel(logging.INFO)
    query = options.pop("query")
    result_path = options.pop("result")
    result = query(build_session(), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)


def _build_parser(queries: Mapping[str, Query]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pixelferry")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, query in queries.items():
        doc = inspect.getdoc(query)
        _add_query_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc),
            query,
        )
    build_parser = subparsers.add_parser(
        "build_codec", help=f"Write the jar that {JAR_CONFIG_KEY} can name."
    )
    build_parser.add_argument("jar", type=Path)
    return parser


def _add_query_arguments(parser: argparse.ArgumentParser, query: Query) -> None:
    parser.set_defaults(query=query)
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument(
        "--result", help="a new folder for the result, instead of showing it"
    )
    for name, default in (query.__kwdefaults__ or {}).items():
        is_multi_value = isinstance(default, tuple)
        arg_type = type(default[0] if is_multi_value else default)
        parser.add_argument(
            "--" + name.replace("_", "-"),
            type={
                type(None): str,
                datetime: _parse_timestamp,
                Search: _parse_search,
            }.get(arg_type, arg_type),
            nargs="+" if is_multi_value else None,
            default=default,
            help="where the job writes" if name == "output" else "default: %(default)s",
        )


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _parse_search(text: str) -> Search:
    """Parse a ``TAG,TERM`` string. Either part may be empty."""
    tag, _, term = text.partition(",")
    return Search(tag or None, term or None)
