"""Upsert incoming CSV files into master tables with Spark."""

import sys

from pyspark import cloudpickle

from feedfold.feeds import Feed, FeedRegistry, Layout
from feedfold.operators.upsert import MissingKeyError, keep_last, union_by_name, upsert
from feedfold.plans.file_merge import MergeResult, merge_file
from feedfold.plans.rebuild import MasterRebuild
from feedfold.plans.service import Backlog, MergeService
from feedfold.session import build_session
from feedfold.sinks.ledger import Ledger
from feedfold.sinks.versioned import VersionedFolder
from feedfold.sources.csv_files import MalformedCsvError, read_csv

__all__ = [
    "Backlog",
    "Feed",
    "FeedRegistry",
    "Layout",
    "Ledger",
    "MalformedCsvError",
    "MasterRebuild",
    "MergeResult",
    "MergeService",
    "MissingKeyError",
    "VersionedFolder",
    "build_session",
    "keep_last",
    "merge_file",
    "read_csv",
    "union_by_name",
    "upsert",
]

# Pickle the package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
