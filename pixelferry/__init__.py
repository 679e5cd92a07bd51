"""Prepare, enrich, audit and move image datasets with Spark.

Datasets are transferred between a *hub*, which holds nested rows of encoded images, and a curation
*store*, which holds normalized tables of images, labels and quality issues.
"""

import sys

from pyspark import cloudpickle

from pixelferry.jobs.class_folders import import_class_folders
from pixelferry.jobs.export import ExportOptions, export_bundles, export_many
from pixelferry.jobs.issue_feedback import attach_issues
from pixelferry.jobs.load import load_archives, read_loaded_store
from pixelferry.jobs.prepare import prepare_dataset, prepare_datasets, prepare_images
from pixelferry.jobs.publish import fetch_dataset, publish
from pixelferry.model import DatasetSpec, Hub, Store
from pixelferry.operators.catalog import Search, current_entries, search
from pixelferry.operators.enrichment import enrich
from pixelferry.session import build_session
from pixelferry.sinks.tar_shards import ShardSize
from pixelferry.sources.hub_folders import read_flat_shards, read_hub_folders
from pixelferry.sources.hub_frames import hub_from_frames, union_splits
from pixelferry.sources.published import read_published
from pixelferry.sources.tables import read_hub, read_store, read_table

__all__ = [
    "DatasetSpec",
    "ExportOptions",
    "Hub",
    "Search",
    "ShardSize",
    "Store",
    "attach_issues",
    "build_session",
    "current_entries",
    "enrich",
    "export_bundles",
    "export_many",
    "fetch_dataset",
    "hub_from_frames",
    "load_archives",
    "prepare_dataset",
    "prepare_datasets",
    "prepare_images",
    "publish",
    "read_flat_shards",
    "read_hub",
    "read_hub_folders",
    "read_loaded_store",
    "read_published",
    "read_store",
    "read_table",
    "search",
    "union_splits",
]

# Pickle by value so that the few functions that run in Python workers are serialized with the task,
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
