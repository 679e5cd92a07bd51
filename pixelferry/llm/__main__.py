"""Command-line entry point: ``python -m pixelferry.llm QUERY DATA_DIR``."""

from pixelferry.cli import main
from pixelferry.llm import queries
from pixelferry.plans import discover_queries

if __name__ == "__main__":
    main(queries=discover_queries(queries))
