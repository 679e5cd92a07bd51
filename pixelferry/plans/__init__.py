"""Named queries over a folder of tables, each a function of ``(spark, data_dir)``.

A query only chooses its tables and its result columns; the work lies in ``operators`` and
``jobs``. One that writes takes an ``output``, by default a new folder in the cluster's shared
folder. Where SQL can state the result, it lies beside the query as ``<name>.sql``.
"""

from __future__ import annotations

import importlib
import inspect
import logging
import re
from collections.abc import Callable
from datetime import datetime, timezone
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from pixelferry.session import new_work_folder

logger = logging.getLogger(__name__)

Query = Callable[..., DataFrame]

# Where the incremental queries divide old rows from new ones, unless they are told otherwise.
DEFAULT_CUTOFF = datetime(2025, 3, 1, tzinfo=timezone.utc)

_QUERY_PACKAGES = ("store", "hub", "bundles", "catalog")


def get_all_queries() -> dict[str, Query]:
    """Every named query, by its name."""
    return discover_queries(
        *(
            importlib.import_module(f"{__name__}.{area}.queries")
            for area in _QUERY_PACKAGES
        )
    )


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """The public functions that some modules define, by their names."""
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def load_reference_sql(query: Query) -> str | None:
    """DuckDB SQL that gives the same rows as a query, if there is any.

    In the file, ``$name`` stands for the text of ``name.sql`` in the same folder.
    """
    folder = Path(inspect.getfile(query)).parent

    def expand(name: str) -> str:
        text = (folder / f"{name}.sql").read_text(encoding="utf-8")
        return re.sub(r"\$([a-z_]+)", lambda included: expand(included[1]), text)

    return (
        expand(query.__name__) if (folder / f"{query.__name__}.sql").exists() else None
    )


def resolve_output_path(spark: SparkSession, output: str | None, purpose: str) -> str:
    """The caller's output location, or else a new one in the shared folder."""
    output = output or new_work_folder(spark, purpose)
    logger.info("writing to %s", output)
    return output
