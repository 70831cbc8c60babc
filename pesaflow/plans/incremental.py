"""Scheduled batch load that only takes feed files not loaded before.

State lives next to the table: each run writes its rows and quarantine into a
``run_id=`` partition of its own, lists its files in the ``_loaded_files`` log and
then publishes itself. Readers keep only published runs that build on one
another. So a run that is stopped leaves nothing visible, and of two overlapping
runs only one counts; the next run takes what is missing. A file that does not
have its feed's layout is held back and reported until it is corrected. A run
that finds no new files writes nothing.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import providers as reg
from ..frames import literal_frame
from ..sources.tables import misfits, normalize_transactions
from ..schemas import feed_schema
from ..storage import accepted_versions, publish
from .ingest import TXN_COLUMNS, TXN_QUARANTINE_COLUMNS, ingest_transactions_frame, write_ingested_transactions

log = logging.getLogger(__name__)

_LOG_SCHEMA = "run_id string, provider string, file string"
_LOG_FIELDS = [("run_id", "string"), ("provider", "string"), ("file", "string")]


@dataclass(frozen=True)
class IncrementalRun:
    run_id: str | None
    files_loaded: int
    files_held_back: int = 0


def _log_path(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/_loaded_files"


def _table_root(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/transactions"


def _run_path(warehouse: str, run_id: str) -> str:
    return f"{_table_root(warehouse)}/run_id={run_id}"


def _published_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ids of the runs that count, one row each."""
    return literal_frame(spark, [("run_id", "string")], [(run,) for run in accepted_versions(spark, warehouse)])


def loaded_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per loaded file and the published run that loaded it."""
    try:
        return spark.read.schema(_LOG_SCHEMA).json(_log_path(warehouse)).join(_published_runs(spark, warehouse), "run_id")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return literal_frame(spark, _LOG_FIELDS, [])
        raise


def list_files(spark: SparkSession, label: str, path: str) -> DataFrame | None:
    """The data files under a folder or glob with a label: ``provider`` and ``file``; no content is read."""
    try:
        files = spark.read.format("binaryFile").load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return files.select(F.lit(label).alias("provider"), F.col("path").alias("file"))


def load_new_files(spark: SparkSession, sources: Mapping[str, str], warehouse: str) -> IncrementalRun:
    """Load the feed files under ``sources`` (provider label to folder or glob) not loaded yet.

    The listing is compared with the log in Spark, so only the names of new
    files reach the Spark driver, not the whole history.
    """
    listings = [df for label, path in sources.items() if (df := list_files(spark, label, path)) is not None]
    if not listings:
        return IncrementalRun(None, 0)
    candidates = reduce(DataFrame.unionByName, listings)
    runs = accepted_versions(spark, warehouse)
    fresh = candidates.join(loaded_files(spark, warehouse).select("file"), "file", "left_anti").collect()
    new: dict[str, list[str]] = {}
    for row in fresh:
        new.setdefault(row["provider"], []).append(row["file"])
    held_back = 0
    for label, files in list(new.items()):
        wrong = {w["file"]: w["problem"] for w in misfits(spark, files, feed_schema(reg.by_label(label))).collect()}
        for file, problem in wrong.items():
            log.warning("held back %s: %s", file, problem)
        held_back += len(wrong)
        new[label] = sorted(f for f in files if f not in wrong)
    new = {label: files for label, files in new.items() if files}
    if not new:
        return IncrementalRun(None, 0, held_back)
    run_id = f"r{uuid.uuid4().hex}"
    parts = []
    for label, files in new.items():
        normalized = normalize_transactions(spark.read.schema(feed_schema(reg.by_label(label))).parquet(*files), label)
        parts.append(normalized.select(F.lit(label).alias("provider"), *normalized.columns))
    ingested = ingest_transactions_frame(reduce(DataFrame.unionByName, parts))
    write_ingested_transactions(ingested, _run_path(warehouse, run_id))
    entries = [(run_id, label, f) for label, files in new.items() for f in files]
    spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append").json(_log_path(warehouse))
    publish(spark, warehouse, run_id, runs[-1] if runs else None)
    return IncrementalRun(run_id, len(entries), held_back)


def read_incremental_table(spark: SparkSession, warehouse: str, part: str = "table") -> DataFrame | None:
    """Rows of all committed runs (``part`` is ``table`` or ``quarantine``); ``None`` before the first run."""
    if not accepted_versions(spark, warehouse):
        return None
    status = "loaded" if part == "table" else "quarantined"
    rows = spark.read.parquet(_table_root(warehouse)).where(F.col("status") == F.lit(status)).join(_published_runs(spark, warehouse), "run_id")
    if part == "table":
        return rows.withColumn("day", F.col("day").cast("date")).select(*TXN_COLUMNS)
    return rows.select(*TXN_QUARANTINE_COLUMNS)
